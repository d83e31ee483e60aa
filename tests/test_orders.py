"""Change capture, orders, users, revenue and daily reports, against DuckDB."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storepulse.functions.orders import mask_phone
from storepulse.functions.people import age_years
from storepulse.functions.timefmt import epoch_millis
from storepulse.plans import changes, orders, users
from storepulse.plans.sql import reference_sql
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_capture_matches_statement(spark, request, folder):
    """Captured JSON is compared as parsed objects; key order and spacing are free."""
    data_dir = request.getfixturevalue(folder)
    got = changes.capture_order_changes(spark, data_dir).collect()
    want = duckdb_rows(reference_sql("capture_order_changes"), data_dir)
    norm_got = sorted((r["seq"], r["row_pos"], r["topic"], json.dumps(json.loads(r["value"]), sort_keys=True)) for r in got)
    norm_want = sorted((r[0], r[1], r[2], json.dumps(json.loads(r[4]), sort_keys=True)) for r in want)
    assert norm_got == norm_want and len(norm_got) > 0


def test_mask_phone_examples(spark):
    df = spark.createDataFrame([("13800001234",), ("12345",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(mask_phone(F.col("t"))).collect()]
    assert got == ["138****1234", "123****", "****", None]


def test_age_turns_over_early(spark):
    df = spark.createDataFrame([("2000-03-01",), ("0000-00-00",), (None,), ("2000-02-30",)], "b string")
    row = lambda as_of: [r[0] for r in df.select(age_years(F.col("b"), epoch_millis(as_of))).collect()]
    assert row("2020-02-24") == [19, None, None, None]
    assert row("2020-02-25") == [20, None, None, None]


def test_hourly_sums_equal_total(spark, medium_dir):
    total = orders.gmv_total(spark, medium_dir).first()["order_amount"]
    hourly = orders.gmv_hourly(spark, medium_dir).agg(F.sum("order_amount")).first()[0]
    assert total == hourly


def test_accepted_plus_rejected_equal_distinct_ids(spark, odd_dir):
    accepted = orders.order_table_load(spark, odd_dir).count()
    rejected = orders.order_rejects(spark, odd_dir).count()
    ids = changes.order_images(spark, odd_dir).select("id").distinct().count()
    assert accepted + rejected == ids


def test_snapshot_after_last_change_equals_dimension(spark, odd_dir):
    late = users.user_dimension_as_of(spark, odd_dir, "2030-01-01 00:00:00")
    assert late.exceptAll(users.user_dimension(spark, odd_dir)).count() == 0
    assert users.user_dimension(spark, odd_dir).exceptAll(late).count() == 0


def test_later_snapshot_never_loses_an_id(spark, odd_dir):
    early = users.user_dimension_as_of(spark, odd_dir, "2025-03-05 00:00:00").select("id")
    late = users.user_dimension_as_of(spark, odd_dir, "2025-03-08 00:00:00").select("id")
    assert early.exceptAll(late).count() == 0 and late.count() >= early.count()


def test_status_timeline(spark):
    """First moves count, unchanged statuses and repeated entries don't."""

    def image(status):
        return [{"name": "id", "value": "7"}, {"name": "order_status", "value": status}]

    # Change entries made up for the test: sequence number, second, status before and after.
    steps = [(1, 0, None, "1001"), (2, 5, "1001", "1002"), (3, 6, "1002", "1002"), (4, 9, "1002", "1004"), (5, 11, "1001", "1002"), (2, 5, "1001", "1002")]
    rows = [
        (seq, dt.datetime(2025, 3, 5, 10, 0, second), "ROWDATA", "shopdb", "order_info", "UPDATE" if old else "INSERT",
         [{"before": image(old) if old else None, "after": image(new)}])
        for seq, second, old, new in steps
    ]
    part = "array<struct<name: string, value: string>>"
    schema = f"seq long, ts timestamp, entry_type string, db_name string, table_name string, op string, rows array<struct<before: {part}, after: {part}>>"
    row = orders.status_timeline(spark.createDataFrame(rows, schema)).first()
    assert (row["placed_at"].second, row["at_1002"].second, row["at_1003"], row["at_1004"].second) == (0, 5, None, 9)
    assert (row["wait_1002_ms"], row["wait_1003_ms"], row["wait_1004_ms"]) == (5000, None, None)
