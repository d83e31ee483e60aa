"""Malformed numbers and trailing text are turned away; all records are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from storepulse.functions.records import integer_millis, is_json_object
from storepulse.functions.timefmt import strict_date
from storepulse.plans.collector import quarantine, stamp_and_route
from storepulse.plans.logs import typed_messages
from storepulse.plans.orders import with_order_reason

BROKEN = ['{"mid":"a","dt":1},0', '{"mid":"a","dt":1}{"mid":"b","dt":2}', '{"mid":"a","dt":1},0],[1', '{"mid":"a","dt":1}],[1', '{"mid":"a","mid":"b","dt":1}', '[{"mid":"a","dt":1}]', '{"mid":"a","dt":1} x', "", "1", "null"]
WHOLE = ['{"mid":"a","dt":1}', ' \n{"mid":"a","dt":1}\n ', '{"mid":"a","dt":1,"ext":{"x":[1,{}]}}']


def test_only_one_whole_object_is_a_record(spark):
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(BROKEN + WHOLE)] + [(99, None)], "k int, v string")
    found = {r["v"] for r in rows.where(is_json_object(F.col("v"))).collect()}
    assert found == set(WHOLE)


def test_broken_messages_and_posts_are_rejected(spark):
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(BROKEN + WHOLE)], "msg_id long, value string")
    reasons = {r["msg_id"]: r["reason"] for r in typed_messages(rows.withColumn("topic", F.lit("startup"))).collect()}
    assert [reasons[k] for k in range(len(reasons))] == ["bad_json"] * len(BROKEN) + [None] * len(WHOLE)
    posts = rows.select(F.col("msg_id").alias("post_id"), F.timestamp_millis(F.lit(5)).alias("received_at"), F.col("value").alias("body"))
    assert stamp_and_route(posts).count() == len(WHOLE) and quarantine(posts).count() == len(BROKEN)


def test_a_line_break_behind_a_number_counts(spark):
    row = spark.range(1).select(integer_millis(F.lit("123\n")).alias("dt"), strict_date(F.lit("2025-03-04\n")).alias("day")).first()
    assert row["dt"] is None and row["day"] is None
    amounts = ["12.5", "12.5\n", "12345678901234567", "0.001", "1e3"]
    orders = spark.createDataFrame([("2025-03-04 10:00:00", a) for a in amounts], "create_time string, total_amount string")
    found = {r["total_amount"]: r["reason"] for r in with_order_reason(orders).collect()}
    assert found == {"12.5": None, "12.5\n": "bad_amount", "12345678901234567": "bad_amount", "0.001": None, "1e3": "bad_amount"}
