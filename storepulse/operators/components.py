"""Connected components of a link table, as joins and groupings.

Alternates two steps until the links no longer change: each node hands its
larger neighbours, then its smaller ones, to the smallest node it knows.  Links
shrink to one per node, pointing at the smallest node of its component.
Minima combine before the shuffle and a busy node's links are joined, never
gathered, so one very large component needs no large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (src, dst).

    Nodes linked only with themselves, and nodes without a link, are not in the
    result; null ends link nothing.
    """
    links = cut_lineage(
        links.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    seen = _state(links)
    while seen[0]:
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        larger = both.where("dst > src").join(nearest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        lowest = larger.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = larger.join(lowest, "src").select(
            F.explode(F.array(F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")), F.struct("src", F.col("low").alias("dst")))).alias("link")
        )
        links = cut_lineage(smaller.select("link.*").where("src <> dst").distinct())
        now = _state(links)
        if now == seen:
            break
        seen = now
    nodes = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.union(links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())
