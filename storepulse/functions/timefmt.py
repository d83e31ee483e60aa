"""Epoch and calendar helpers that do not depend on the session time zone.

Days and hours are computed from epoch arithmetic, so a job gives the same
UTC dates whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_YEAR_365 = 365 * MS_PER_DAY


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date (DateType) of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_of_millis(ms: Column) -> Column:
    """UTC date of epoch milliseconds as ``yyyy-MM-dd`` text."""
    return utc_date_of_millis(ms).cast("string")


def utc_hour_of_millis(ms: Column) -> Column:
    """Two-digit UTC hour of epoch milliseconds."""
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def millis_of_timestamp(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (with or without zone)."""
    return F.unix_millis(ts.cast("timestamp"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC date of a timestamp as ``yyyy-MM-dd`` text."""
    return utc_day_of_millis(millis_of_timestamp(ts))


def epoch_millis(value: str | _dt.datetime) -> int:
    """Epoch milliseconds of a UTC instant given as text or datetime.

    Text may be ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; naive values are UTC.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp() * 1000)


def previous_day(day: str) -> str:
    """The calendar day before ``yyyy-MM-dd``."""
    return (_dt.date.fromisoformat(day) - _dt.timedelta(days=1)).isoformat()


def strict_date(text: Column) -> Column:
    """``text`` as a date when it is exactly ``yyyy-MM-dd`` and a real calendar day, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
