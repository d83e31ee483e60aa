"""Coupon-abuse rings: devices and accounts that abusive coupon claims connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.components import connected_components
from storepulse.plans.alerts import abusive, rule_events, window_summaries
from storepulse.plans.logs import events

#: In front of a node's id; devices sort first, so a ring's smallest node is a device.
DEVICE, ACCOUNT = "0", "1"


def rings_from(links: DataFrame) -> DataFrame:
    """Rings of a table that links devices (``mid``) with accounts (``uid``)."""
    node = connected_components(links.select(F.concat(F.lit(DEVICE), "mid").alias("src"), F.concat(F.lit(ACCOUNT), "uid").alias("dst")))
    device = F.col("node").startswith(DEVICE)
    members = node.select(F.when(device, "device").otherwise("account").alias("kind"), F.substring("node", 2, 1 << 30).alias("member"), F.substring("component", 2, 1 << 30).alias("ring"))
    sizes = members.groupBy("ring").agg(F.count_if(F.col("kind") == "device").alias("n_devices"), F.count_if(F.col("kind") == "account").alias("n_accounts"))
    return members.join(sizes, "ring").select("kind", "member", "ring", "n_devices", "n_accounts")


def coupon_abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device and account in abusive coupon windows, with its ring and the ring's size.

    A device is linked with each account that claimed coupons on it in a window
    that breaks the abuse rule; a ring is everything such links connect, named
    after its smallest device.
    """
    flagged = abusive(window_summaries(rule_events(events(spark, data_dir))))
    return rings_from(flagged.select("mid", F.explode("coupon_uids").alias("uid")).distinct())
