"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def canon(value, digits: int = 6):
    """A comparable form: floats rounded, decimals as floats, times as naive UTC."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Row):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((canon(k, digits), canon(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return canon(value.tolist(), digits)
    return value


def _sorted(rows):
    return sorted(rows, key=repr)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_matches(df: DataFrame, sql: str, data_dir: str, digits: int = 6) -> int:
    """Assert ``df`` and the DuckDB statement return the same multiset of rows."""
    got = _sorted([canon(tuple(r), digits) for r in spark_rows(df)])
    want = _sorted([canon(r, digits) for r in duckdb_rows(sql, data_dir)])
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}\nmissing from spark: {missing}\nextra in spark: {extra}"
        )
    return len(got)
