"""Search several stored collections as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_collections(collections: dict[str, DataFrame]) -> DataFrame:
    """Union named collections, tagging each row with its ``collection``.

    Columns missing from a collection are null, so collections with different
    shapes can be searched together.
    """
    tagged = [df.withColumn("collection", F.lit(name)) for name, df in collections.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
