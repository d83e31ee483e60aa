"""Exact 1-based positions in a total order, optionally within groups.

A ``row_number()`` window puts a whole group (or, with no groups, the whole
input) into one task.  Here the rows are sorted over all tasks and numbered
where they lie; each task's share of a group then starts where the shares
before it end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import cut_lineage


def rank_rows(df: DataFrame, order_keys: Sequence[str], group_keys: Sequence[str] = (), out: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``out``: the 1-based position of each row by ascending ``order_keys`` within ``group_keys``.

    ``order_keys`` must be non-null and, together with ``group_keys``, give a
    strict total order (end them with a unique id); callers negate numeric
    keys to sort them descending.  ``kind`` is the type of ``out``.
    """
    # The id numbers a task's rows in order, with the task in the bits from 33 on.
    # It is written down, since a task that runs again could number others.
    placed = cut_lineage(df.orderBy(*group_keys, *order_keys).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    shares = placed.groupBy(*group_keys, "_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*group_keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = shares.select(*group_keys, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    joined = placed.join(shifts, [*group_keys, "_task"])
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_at") + F.col("_shift")).cast(kind).alias(out))
