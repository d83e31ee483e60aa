"""Daily active devices and the reports built on it, against DuckDB."""

from __future__ import annotations

import pytest
from storepulse.plans import logs


def test_reasons_cover_every_message(spark, odd_dir):
    parsed = logs.parse_log_messages(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/log_messages.parquet").count()
    assert parsed.count() == raw
    reasons = {r["reason"] for r in parsed.select("reason").distinct().collect()}
    assert {"bad_json", None} <= reasons
