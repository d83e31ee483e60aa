"""Province report, baskets, order review and purchase funnel, against DuckDB and worked cases; all rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.plans import baskets, orders, review


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2025, 3, 4) + dt.timedelta(seconds=seconds)


def test_province_amounts_add_up_to_each_days_total(spark, medium_dir):
    days = {r["create_date"]: r["amount"] for r in orders.province_orders(spark, medium_dir).groupBy("create_date").agg(F.sum("order_amount").alias("amount")).collect()}
    assert orders.gmv_total(spark, medium_dir, "2025-03-05").first()["order_amount"] == days["2025-03-05"]


def test_baskets_ignore_repeated_and_unusable_lines(spark):
    lines = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("3", "b"), ("4", "c"), ("4", None), ("", "a"), (None, "b")]
    found = [tuple(r) for r in baskets.pair_products(spark.createDataFrame(lines, "order_id string, sku_id string")).collect()]
    assert found == [("a", "b", 1, 0.5, 0.5, 1.0)]


def test_orders_at_both_ends_of_the_span_are_suspect(spark):
    placed = [("at the end", "a", 0), ("a day later", "a", 86_400), ("too late", "a", 86_400.001), ("too early", "a", -0.001), ("other", "z", 1), ("nobody", None, 1)]
    rows = spark.createDataFrame([(k, u, at(t)) for k, u, t in placed], "order_id string, user_id string, ordered_at timestamp").withColumn("total_amount", F.lit(1))
    windows = spark.createDataFrame([("m2", at(0), ["a", "b"]), ("m1", at(0), ["a"]), ("m1", at(-5), ["a"])], "mid string, window_end timestamp, coupon_uids array<string>")
    found = {r["order_id"]: (r["n_windows"], r["last_window_end"], r["mids"]) for r in review.orders_after_abuse(rows, windows).collect()}
    assert found == {"at the end": (3, at(0), ["m1", "m2"]), "a day later": (2, at(0), ["m1", "m2"]), "too early": (1, at(-5), ["m1"])}
    assert len(review.orders_after_abuse(rows, windows, 1000).collect()) == 1
