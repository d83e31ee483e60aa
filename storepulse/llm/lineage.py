"""Join with tables that are sent to every executor, in parts where they are large."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a table that is sent to every executor at once.
BROADCAST_BYTES = 16 << 20


def join_broadcast(rows: DataFrame, table: DataFrame, key: str, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Inner join of very many ``rows`` with a ``table`` that should be small, without a shuffle of the rows.

    The table's size is measured.  Above ``limit`` it is split by key, and the
    rows are read once for each part, so no executor holds more than one part.
    """
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    parts = max(1, math.ceil(size / limit))
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    return reduce(DataFrame.union, [rows.join(F.broadcast(table.where(part == k) if parts > 1 else table), key) for k in range(parts)])
