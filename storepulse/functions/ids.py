"""Document ids of the stored collections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alert_id(mid: Column, ts_ms: Column, per_ms: int = 60_000) -> Column:
    """Device, ``-``, and the ``per_ms`` bucket of the alert time: one id per device-minute."""
    return F.concat_ws("-", mid, F.floor(ts_ms / F.lit(per_ms)).cast("string"))


def sale_id(order_id: Column, detail_id: Column) -> Column:
    """Order id, ``-``, order line id."""
    return F.concat_ws("-", order_id, detail_id)
