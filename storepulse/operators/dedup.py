"""Keep one row per key: the earliest or the latest by an ordering.

Both run as one grouped aggregate with ``min_by``/``max_by`` on a struct of
the row, so map-side partial aggregation collapses a hot key to one row per
input partition before the shuffle; no window over a whole key group is
needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*payload)
    by = F.struct(*order)
    chosen = (F.max_by if latest else F.min_by)(row, by).alias("_row")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col("_row").getField(c).alias(c) for c in payload]).select(
        *df.columns
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple for each ``keys`` value."""
    return _pick(df, keys, order, latest=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple for each ``keys`` value (last write wins)."""
    return _pick(df, keys, order, latest=True)
