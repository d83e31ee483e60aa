"""Operators and plan properties: keyed upserts, day boundaries, routing, paging, plans."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from storepulse.operators.hours import fill_hours
from storepulse.operators.ranking import rank_rows
from storepulse.operators.upsert import key_bucket, read_upserted, upsert
from storepulse.plans import changes, logs, search
from storepulse.plans.collector import stamp_and_route


def _ms(y, mo, d, h=0, mi=0, s=0, us=0):
    return int(dt.datetime(y, mo, d, h, mi, s, us, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _messages(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, topic string, value string")


def test_stamping_routes_on_exact_type(spark):
    # Bodies made up for the test.
    posts = spark.createDataFrame(
        [(1, dt.datetime(2020, 2, 25, 10), '{"type":"startup","dt":1}'), (2, dt.datetime(2020, 2, 25, 10), '{"type":"x"}'),
         (3, dt.datetime(2020, 2, 25, 10), "{}"), (4, dt.datetime(2020, 2, 25, 10), '{"type":"Startup"}')],
        "post_id long, received_at timestamp, body string",
    )
    got = {r["post_id"]: (r["topic"], r["dt"]) for r in stamp_and_route(posts).collect()}
    ms = _ms(2020, 2, 25, 10)
    assert got == {1: ("startup", ms), 2: ("event", ms), 3: ("event", ms), 4: ("event", ms)}


def test_change_routing(spark):
    """Order insert of 2 rows, order update, user update, user delete and another table: 2 orders and 1 user."""
    # Change entries made up for the test.

    def image(**kv):
        return [{"name": k, "value": v} for k, v in kv.items()]

    entries = [
        (1, "ROWDATA", "shopdb", "order_info", "INSERT", [{"before": None, "after": image(id="1")}, {"before": None, "after": image(id="2")}]),
        (2, "ROWDATA", "shopdb", "order_info", "UPDATE", [{"before": image(id="1"), "after": image(id="1")}]),
        (3, "ROWDATA", "shopdb", "user_info", "UPDATE", [{"before": image(id="9"), "after": image(id="9", gender=None)}]),
        (4, "ROWDATA", "shopdb", "user_info", "DELETE", [{"before": image(id="9"), "after": None}]),
        (5, "ROWDATA", "shopdb", "cart_info", "INSERT", [{"before": None, "after": image(id="5")}]),
        (6, "TRANSACTIONEND", "shopdb", None, None, []),
        (1, "ROWDATA", "shopdb", "order_info", "INSERT", [{"before": None, "after": image(id="1")}, {"before": None, "after": image(id="2")}]),
    ]
    schema = (
        "seq long, entry_type string, db_name string, table_name string, op string, "
        "rows array<struct<before: array<struct<name: string, value: string>>, after: array<struct<name: string, value: string>>>>"
    )
    df = spark.createDataFrame(entries, schema).withColumn("ts", F.current_timestamp())
    got = sorted((r["seq"], r["row_pos"], r["topic"], r["value"]) for r in changes.captured_rows(df).collect())
    assert got == [(1, 0, "order", '{"id":"1"}'), (1, 1, "order", '{"id":"2"}'), (3, 0, "user", '{"id":"9","gender":null}')]


def test_pages_of_five_hits(spark):
    hits = spark.createDataFrame([(f"d{i}", 1.0 / (i + 1)) for i in range(5)], "doc_id string, score double")
    ranked = search.with_rank(hits).collect()
    positions = {r["doc_id"]: r["rank"] for r in ranked}
    pages = [[d for d, p in positions.items() if (n - 1) * 2 < p <= n * 2] for n in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [2, 2, 1, 0] and positions["d0"] == 1


def test_fill_hours_zero_fills(spark):
    series = spark.createDataFrame([("03", 5)], "hour string, n long")
    rows = fill_hours(series, "hour", ["n"], 0).collect()
    assert len(rows) == 24 and sum(r["n"] for r in rows) == 5


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    table = f"{scratch}/upsert-{uuid.uuid4().hex}"
    schema = "k string, v long, seq long, day string"
    first = spark.createDataFrame([("a", 1, 5, "d1"), ("b", 2, 1, "d1")], schema)
    older = spark.createDataFrame([("a", 9, 3, "d1"), ("c", 3, 1, "d2")], schema)
    for batch in (first, older, first, older):
        upsert(batch, table, ["k"], ["seq"], "day", "last")
    got = sorted(tuple(r) for r in read_upserted(spark, table, first.schema).collect())
    assert got == [("a", 1, 5, "d1"), ("b", 2, 1, "d1"), ("c", 3, 1, "d2")]


def test_key_bucket_is_stable(spark):
    df = spark.createDataFrame([("x",), ("y",)], "id string")
    a = df.select(key_bucket(["id"])).collect()
    b = df.select(key_bucket(["id"])).collect()
    assert a == b and all(0 <= r[0] < 64 for r in a)


def test_rank_rows_handles_ties_by_id(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0)], "doc_id string, s double")
    got = {r["doc_id"]: r["rank"] for r in rank_rows(df.withColumn("neg", -F.col("s")), ["neg", "doc_id"]).collect()}
    assert got == {"c": 1, "a": 2, "b": 3}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_filters(df) -> str:
    """The data filters of every file scan in the plan (as the scan applies them)."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if "FileSourceScan" in leaf.getClass().getName():
            found.append(leaf.dataFilters().toString())
    return " ".join(found)


def test_record_parsed_once_per_message(spark, small_dir):
    plan = _plan(logs.launches(spark, small_dir))
    assert plan.count("from_json(") == 1


def test_scan_day_reads_one_partition(spark, scratch):
    from storepulse.sources.tables import scan_day

    table = f"{scratch}/days-{uuid.uuid4().hex}"
    spark.createDataFrame([("2025-03-04", 1), ("2025-03-05", 2)], "log_date string, n long").write.partitionBy(
        "log_date"
    ).parquet(table)
    day = scan_day(spark, table, "2025-03-05", schema="n long, log_date string")
    assert [r["n"] for r in day.collect()] == [2]
    leaves = day._jdf.queryExecution().sparkPlan().collectLeaves()
    assert "2025-03-05" in leaves.apply(0).partitionFilters().toString()
