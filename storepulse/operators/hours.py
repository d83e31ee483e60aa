"""Align hourly series on all 24 hours of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hours_frame(spark: SparkSession, name: str = "hour") -> DataFrame:
    """The 24 two-digit hours ``00`` to ``23``."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias(name))


def fill_hours(series: DataFrame, hour_col: str, value_cols: list[str], zero) -> DataFrame:
    """Left-align ``series`` on the 24 hours, filling missing values with ``zero``.

    ``series`` holds at most one row per hour, so the join input is tiny.
    """
    spark = series.sparkSession
    hours = hours_frame(spark, hour_col)
    joined = hours.join(F.broadcast(series), hour_col, "left")
    return joined.select(hour_col, *[F.coalesce(F.col(c), F.lit(zero).cast(series.schema[c].dataType)).alias(c) for c in value_cols]).orderBy(hour_col)
