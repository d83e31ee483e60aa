"""Batch loads into keyed tables: idempotent reruns and the late-data backfill."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.operators.upsert import read_upserted
from storepulse.plans import  loads
from storepulse.plans.logs import launches


def _path(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex}"


def test_order_store_and_rejects(spark, odd_dir, scratch):
    from storepulse.plans import orders

    table, rejects = _path(scratch, "orders"), _path(scratch, "order-rejects")
    loads.store_order_table(spark, odd_dir, table, rejects)
    want = orders.order_table_load(spark, odd_dir)
    got = read_upserted(spark, table, T.StructType(list(want.schema.fields)).add("reason", T.StringType())).where("reason is null")
    assert got.select(*want.columns).exceptAll(want).count() == 0 and got.count() == want.count()
    assert spark.read.parquet(rejects).count() == orders.order_rejects(spark, odd_dir).count()


def test_order_store_follows_the_newest_image(spark, scratch):
    """An order that is rejected or moves to another day leaves its old day, and an old load brings nothing back."""
    from storepulse.plans import orders

    def load(images):
        rows = spark.createDataFrame(images, "seq long, row_pos int, ts timestamp, id string, create_time string, total_amount string")
        full = rows.select("seq", "ts", "row_pos", *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in orders.ORDER_FIELDS])
        loads.merge_orders(orders.masked_orders(orders.with_order_reason(full)), table)

    table, at = _path(scratch, "orders"), datetime(2025, 3, 5)
    old = [(1, 0, at, i, "2025-03-05 10:00:00", "5.00") for i in ("kept", "moved", "spoilt")]
    new = [(2, 0, at, "moved", "2025-03-06 11:00:00", "7.00"), (2, 1, at, "spoilt", "2025-03-05 10:00:00", "x")]
    for images, expected in ((old, [15, None]), (new, [5, 7]), (old, [5, 7]), (new, [5, 7])):
        load(images)
        amounts = [orders.stored_gmv_total(spark, table, day).first()["order_amount"] for day in ("2025-03-05", "2025-03-06")]
        assert amounts == expected


def test_document_store_replaces_and_adds(spark, scratch):
    """The same id replaces, no id adds, and a repeated load changes nothing."""
    table = _path(scratch, "documents")
    docs = spark.createDataFrame([("1", 1, "a"), ("1", 2, "b"), (None, 1, "c"), (None, 1, "c")], "doc_id string, ts long, body string")
    for _ in range(2):
        loads.store_documents(docs, table, ["ts"], "first")
        assert sorted(r["body"] for r in spark.read.parquet(table).collect()) == ["b", "c", "c"]
    loads.store_documents(docs.where("doc_id is null"), table, ["ts"], "second")
    assert spark.read.parquet(table).count() == 5


def test_sale_store_equals_batch(spark, small_dir, scratch):
    from storepulse.plans import sales

    table = _path(scratch, "sales")
    for _ in range(2):
        loads.store_sale_documents(spark, small_dir, table)
    want = sales.sale_details(spark, small_dir)
    got = read_upserted(spark, table, want.schema)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_broker_messages_have_lasting_ids(spark):
    from storepulse.sources.streams import broker_messages

    raw = spark.createDataFrame([("log", b"{}", p, o, datetime(2025, 3, 5)) for p in (0, 1) for o in (0, 1)], "topic string, value binary, partition int, offset long, timestamp timestamp")
    ids = [r["msg_id"] for r in broker_messages(raw).collect()]
    assert ids == sorted(set(ids)) and len(ids) == 4


def test_fold_change_log_twice(spark, scratch):
    from storepulse.operators.upsert import store_batch

    log, table = _path(scratch, "log"), _path(scratch, "folded")
    schema = "k string, v long, seq long, day string"
    store_batch(spark.createDataFrame([("a", 1, 2, "d1"), ("b", 2, 1, "d2")], schema), log, 0, ["k"], ["seq"])
    store_batch(spark.createDataFrame([("a", 7, 1, "d1"), ("b", 3, 5, "d2")], schema), log, 1, ["k"], ["seq"])
    for _ in range(2):
        loads.fold_change_log(spark, log, schema, ["k"], ["seq"], table, "day")
    got = sorted(tuple(r) for r in read_upserted(spark, table, T.StructType.fromDDL(schema)).collect())
    assert got == [("a", 1, 2, "d1"), ("b", 3, 5, "d2")]


def test_rejects_and_topics_outputs(spark, odd_dir, scratch):
    from storepulse.plans import changes, logs

    parsed = logs.parse_log_messages(spark, odd_dir)
    rejects_path = _path(scratch, "log-rejects")
    loads.write_rejects(logs.rejected_messages(parsed), rejects_path)
    rejects = spark.read.parquet(rejects_path)
    assert rejects.count() == parsed.where(F.col("reason").isNotNull()).count() > 0
    assert set(rejects.columns) == {"msg_id", "kind", "reason"}

    topics_path = _path(scratch, "topics")
    rows = changes.capture_order_changes(spark, odd_dir)
    changes.publish_topics(rows, topics_path)
    published = spark.read.parquet(topics_path)
    assert {r["topic"] for r in published.select("topic").distinct().collect()} == {"order", "detail", "user"}
    assert published.count() == rows.count()
