"""Batch access to the input tables.

Each input is one Parquet dataset named after the table inside a data folder.
Callers name the columns they need so that the scan reads only those
(column pruning reaches the Parquet reader as ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one input table, optionally projecting to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def scan_day(spark: SparkSession, table_path: str, day: str, day_col: str = "log_date", schema=None) -> DataFrame:
    """One day of a day-partitioned result table; the filter prunes to that partition.

    ``schema`` (DDL or StructType) keeps the day column as text instead of a
    guessed date type.
    """
    from pyspark.sql import functions as F

    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path)
    return df.where(F.col(day_col).cast("string") == day)
