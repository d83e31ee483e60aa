"""Order review: orders of buyers who took part in coupon abuse shortly before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.timefmt import MS_PER_DAY
from storepulse.plans.alerts import abusive, rule_events, window_summaries
from storepulse.plans.changes import read_changes
from storepulse.plans.channels import MICROS_PER_HOUR
from storepulse.plans.logs import events
from storepulse.plans.orders import accepted_fields


def orders_after_abuse(orders: DataFrame, windows: DataFrame, span_ms: int = MS_PER_DAY) -> DataFrame:
    """Orders whose buyer is among the ``coupon_uids`` of a window that ended at most ``span_ms`` before; see ``suspect_orders``.

    Windows are gathered by account, device and hour, of which each has as many as
    there are slides in an hour.  An order looks up the hours of its span, so a
    busy account is spread over tasks by the hour.
    """
    hour = lambda micros: F.floor(micros / MICROS_PER_HOUR)
    ends = windows.select(F.explode("coupon_uids").alias("user_id"), "mid", F.unix_micros("window_end").alias("end"))
    hourly = ends.groupBy("user_id", "mid", hour(F.col("end")).alias("hour")).agg(F.collect_list("end").alias("ends"))
    to = F.unix_micros("ordered_at")
    since = to - span_ms * 1000
    looked = orders.where("user_id is not null").select("*", F.explode(F.sequence(hour(since), hour(to))).alias("hour"))
    met = looked.join(hourly, ["user_id", "hour"]).withColumn("ends", F.filter("ends", lambda e: e.between(since, to))).where(F.size("ends") > 0)
    return met.groupBy("order_id", "user_id", "total_amount", "ordered_at").agg(
        F.sum(F.size("ends")).alias("n_windows"), F.timestamp_micros(F.max(F.array_max("ends"))).alias("last_window_end"), F.array_sort(F.collect_set("mid")).alias("mids")
    )


def suspect_orders(spark: SparkSession, data_dir: str, span_ms: int = MS_PER_DAY) -> DataFrame:
    """Accepted orders to check before they ship, with the abusive windows, their last end and the devices that speak against them."""
    orders = accepted_fields(read_changes(spark, data_dir), "id", "user_id").select(F.col("id").alias("order_id"), "user_id", "total_amount", "ordered_at")
    return orders_after_abuse(orders, abusive(window_summaries(rule_events(events(spark, data_dir)))), span_ms)
