"""Products that are ordered together, and how much more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.plans.changes import LINE_TABLE, images, read_changes
from storepulse.session import cut_lineage


def pair_products(lines: DataFrame) -> DataFrame:
    """Every two products that share a basket (``order_id``, ``sku_id``), with shares and lift; see ``products_bought_together``."""
    held = cut_lineage(lines.where("order_id <> '' and sku_id <> ''").select("order_id", "sku_id").distinct())
    total = held.agg(F.count_distinct("order_id").alias("n")).scalar()
    other = held.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = held.withColumnRenamed("sku_id", "sku_a").join(other, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("n_orders"))
    counts = held.groupBy("sku_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("sku_id").alias(f"sku_{side}"), F.col("n").alias(f"n_{side}")), f"sku_{side}")
    both, n_a, n_b = (F.col(c).cast("double") for c in ("n_orders", "n_a", "n_b"))
    # Written so that it is the same to the last digit with the products swapped.
    lift = both * total / (n_a * n_b)
    return pairs.select("sku_a", "sku_b", "n_orders", (both / n_a).alias("share_a"), (both / n_b).alias("share_b"), lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per two products of a common order: orders with both, their share of each one's orders, and the lift.

    A basket is the set of products on an order's captured lines; later changes
    of a line don't matter.  A lift above 1 says that orders with one product
    hold the other more often than orders in general do.
    """
    return pair_products(images(read_changes(spark, data_dir), LINE_TABLE, ("INSERT",), ["order_id", "sku_id"]))
