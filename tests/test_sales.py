"""Order-line joins and the wide sale rows, against DuckDB and worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.plans import sales

CASES = {
    "order_detail_interval_join": sales.order_detail_interval_join,
    "order_line_reconciliation": sales.order_line_reconciliation,
    "sale_details": sales.sale_details,
    "top_products_daily": sales.top_products_daily,
}


def _ts(h, m, s):
    return dt.datetime(2020, 2, 25, h, m, s)


def test_interval_bounds_are_inclusive(spark):
    orders = spark.createDataFrame([("1", _ts(10, 0, 0))], "id string, order_ts timestamp")
    lines = spark.createDataFrame(
        [("a", "1", _ts(9, 58, 0)), ("b", "1", _ts(10, 0, 0)), ("c", "1", _ts(10, 5, 0)),
         ("d", "1", _ts(10, 5, 1)), ("e", "2", _ts(10, 0, 0))],
        "order_detail_id string, order_id string, line_ts timestamp",
    )
    got = sorted(r[0] for r in sales.interval_join(orders, lines).select("order_detail_id").collect())
    assert got == ["a", "b", "c"]


def test_buyers_from_the_user_table(spark):
    """A buyer is found whenever its row was written; an unknown one keeps the sale."""
    pairs = spark.createDataFrame([("1-a", "u9"), ("1-b", "u1")], "doc_id string, user_id string")
    users = spark.createDataFrame([("u1", "F", "2", "2000-01-01")], "id string, gender string, user_level string, birthday string")
    got = {r["doc_id"]: (r["user_gender"], r["user_level"], r["user_known"]) for r in sales.with_buyers(pairs, users, 0).collect()}
    assert got == {"1-a": (None, None, False), "1-b": ("F", "2", True)}


def test_user_known_at_pair_time(spark):
    pairs = spark.createDataFrame(
        [("1-a", "u1", _ts(10, 0, 0), 1, 0, 1, 0)],
        "doc_id string, user_id string, pair_ts timestamp, order_seq long, order_pos int, line_seq long, line_pos int",
    )
    users = spark.createDataFrame(
        [("u1", "F", "1", "2000-01-01", 1, 0, _ts(9, 0, 0)), ("u1", "M", "2", "2000-01-01", 2, 0, _ts(11, 0, 0))],
        "id string, gender string, user_level string, birthday string, seq long, row_pos int, ts timestamp",
    )
    row = sales.latest_enriched(pairs, users, 0).first()
    assert (row["user_gender"], row["user_level"], row["user_known"]) == ("F", "1", True)


def test_larger_bound_gives_superset(spark, medium_dir):
    small = sales.order_detail_interval_join(spark, medium_dir, 60_000)
    large = sales.order_detail_interval_join(spark, medium_dir, 300_000)
    assert small.exceptAll(large).count() == 0


def test_matched_and_order_only_cover_orders(spark, odd_dir):
    rec = sales.order_line_reconciliation(spark, odd_dir)
    covered = rec.where(F.col("status").isin("matched", "order_only")).select("order_id").distinct().count()
    orders, _ = sales.latest_orders_and_lines(sales.read_changes(spark, odd_dir))
    assert covered == orders.count()
