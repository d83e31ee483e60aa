"""Buyer demographics: age in whole 365-day years, age bands and share percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.timefmt import MS_PER_DAY, MS_PER_YEAR_365, strict_date

# Age band labels: under 20, 20 to 29, 30 and over.
BAND_UNDER_20 = "under_20"
BAND_20_TO_29 = "20_to_29"
BAND_30_AND_OVER = "30_and_over"
AGE_BANDS = [BAND_UNDER_20, BAND_20_TO_29, BAND_30_AND_OVER]


def age_years(birthday: Column, as_of_ms: int) -> Column:
    """Whole 365-day years from ``birthday`` at 00:00 UTC to ``as_of_ms``.

    Counting 365-day years reaches a birthday a few days early in later years.
    Null when the birthday is not a real ``yyyy-MM-dd`` date.
    """
    born_ms = F.unix_date(strict_date(birthday)).cast("bigint") * F.lit(MS_PER_DAY)
    return F.floor((F.lit(as_of_ms) - born_ms) / F.lit(MS_PER_YEAR_365)).cast("int")


def age_band(age: Column) -> Column:
    return (
        F.when(age < 20, F.lit(BAND_UNDER_20))
        .when(age < 30, F.lit(BAND_20_TO_29))
        .when(age >= 30, F.lit(BAND_30_AND_OVER))
    )


def percent_truncated(n: Column, total: Column) -> Column:
    """Share of ``n`` in ``total`` with one decimal, truncated; null when total is 0."""
    return F.floor(n * F.lit(1000) / F.nullif(total, F.lit(0))) / F.lit(10.0)


def percent_remainder(n: Column, total: Column) -> Column:
    """100 minus the truncated share of ``n``, computed in tenths to stay exact."""
    return (F.lit(1000) - F.floor(n * F.lit(1000) / F.nullif(total, F.lit(0)))) / F.lit(10.0)
