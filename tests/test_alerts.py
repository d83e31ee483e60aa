"""Coupon-abuse windows and alerts, against DuckDB and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest


def _ms(h, m, s):
    return int(dt.datetime(2020, 2, 25, h, m, s, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_stream_keeps_an_event_once_however_many_windows_hold_it(spark, scratch):
    """Three accounts claim coupons within a slide, one claim is delivered twice; the messages are made up for the test."""
    import json
    import uuid

    from storepulse.operators.upsert import read_latest
    from storepulse.sources.streams import read_landing_stream
    from storepulse.streaming.jobs import start_coupon_alerts

    run = f"{scratch}/alerts-{uuid.uuid4().hex}"
    schema = spark.createDataFrame([], "topic string, value string").schema

    def load(*records: dict) -> list:
        spark.createDataFrame([("event", json.dumps(r)) for r in records], schema).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        query = start_coupon_alerts(read_landing_stream(spark, f"{run}/landing", schema), f"{run}/alerts", f"{run}/checkpoint")
        query.awaitTermination()
        return query.recentProgress

    minute = 1_741_046_400_000
    claims = [{"mid": "a", "uid": f"u{i}", "evid": "coupon", "itemid": 7, "dt": minute + 10_000 + i} for i in range(3)]
    progress = load(*claims, claims[0])
    assert sum(state.numRowsTotal for state in progress[-1].stateOperators) == 1
    for beat in (1, 2):
        load({"type": "heartbeat", "dt": 4_102_444_800_000 + beat})
    alerts = read_latest(spark, f"{run}/alerts", "doc_id string, uids array<string>, events array<string>, ts long", ["doc_id"], ["ts"]).collect()
    assert [(r["uids"], r["events"], r["ts"]) for r in alerts] == [(["u0", "u1", "u2"], ["coupon"] * 3, minute + 40_000)]
