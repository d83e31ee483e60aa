"""The live dashboard over several starts, with late, moved and repeated rows; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from storepulse.sources.streams import read_landing_stream
from storepulse.streaming.dashboard import read_dashboard, start_dashboard

MESSAGE = "msg_id long, topic string, value string"
ENTRY = "seq long, ts timestamp, entry_type string, db_name string, table_name string, op string, rows array<struct<before: array<struct<name: string, value: string>>, after: array<struct<name: string, value: string>>>>"
START = int(dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc).timestamp() * 1000)


def launch(mid, hours: float):
    return 1, "startup", json.dumps({"mid": mid, "dt": START + int(hours * 3_600_000)})


def order(seq: int, key, time: str, amount: str):
    image = [("id", key), ("create_time", time), ("total_amount", amount)]
    return seq, dt.datetime(2025, 3, 4), "ROWDATA", "shopdb", "order_info", "INSERT", [(None, image)]


def test_table_follows_late_moved_and_repeated_rows(spark, scratch):
    run = f"{scratch}/dashboard-{uuid.uuid4().hex}"
    schemas = [spark.createDataFrame([], s).schema for s in (MESSAGE, ENTRY)]

    def load(messages: list, entries: list) -> tuple[dict, list]:
        for name, rows, schema in zip(("messages", "entries"), (messages, entries), schemas, strict=True):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{run}/{name}")
        sources = [read_landing_stream(spark, f"{run}/{name}", schema) for name, schema in zip(("messages", "entries"), schemas, strict=True)]
        query = start_dashboard(*sources, f"{run}/table", f"{run}/checkpoint")
        query.awaitTermination()
        rows = read_dashboard(spark, f"{run}/table").collect()
        assert len(rows) == 24 * len({r["day"] for r in rows})
        cells = {(r["day"][-2:], r["hour"]): (r["dau"], r["new_mid"], float(r["order_amount"])) for r in rows}
        counted = [p.observedMetrics["dashboard"]["device_days"] for p in query.recentProgress if p.observedMetrics]
        return {k: v for k, v in cells.items() if any(v)}, counted

    first = [launch("a", 30), launch("a", 31), launch("b", 30.5), launch("", 1), (1, "startup", "{oops")]
    orders = [order(5, "1", "2025-03-04 09:00:00", "12.5"), order(6, "2", "2025-03-07 99:00:00", "1"), order(7, None, "2025-03-04 09:59:59", "1"), order(8, "", "2025-03-04 09:59:59", "-2.25")]
    cells, counted = load(first, orders)
    assert cells == {("05", "06"): (2, 2, 0.0), ("04", "09"): (0, 0, 11.25)} and sum(counted) == 2
    # Delivered again: nothing changes.
    again, counted = load(first, orders)
    assert again == cells and sum(counted) == 0
    # A late launch makes a device new on an earlier day; later images move one order and reject another.
    cells, counted = load([launch("a", 2), launch("b", 29)], [order(9, "1", "2025-03-06 10:00:00", "3"), order(4, "1", "2025-03-01 10:00:00", "7"), order(10, "2", "2025-03-07", "1")])
    assert cells == {("04", "02"): (1, 1, 0.0), ("05", "06"): (1, 0, 0.0), ("05", "05"): (1, 1, 0.0), ("04", "09"): (0, 0, -1.25), ("06", "10"): (0, 0, 3.0)}
    assert sum(counted) == 1
    assert {r["day"] for r in read_dashboard(spark, f"{run}/table").collect()} == {"2025-03-04", "2025-03-05", "2025-03-06"}
