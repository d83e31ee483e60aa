"""Keyed stream tables over a long replay, with stops while they are compacted; all rows are made up for the test."""

from __future__ import annotations

import os
import random
import uuid

import pytest

from storepulse.operators import upsert

SCHEMA = "k int, v int, at int"


def test_table_stays_small_and_survives_stops(spark, scratch, monkeypatch):
    path, rng, want, sizes, stops = f"{scratch}/table-{uuid.uuid4().hex}", random.Random(1), {}, [], []
    whole = upsert._write_slot

    def stopped(rows, folder, batch_id):
        if "/base/" in folder and batch_id not in stops:
            stops.append(batch_id)
            # What a job leaves that was stopped while it wrote: rows, but no sign that they are all there.
            whole(rows.limit(1), folder, batch_id)
            os.remove(f"{folder}/_SUCCESS")
            raise RuntimeError("stopped")
        whole(rows, folder, batch_id)

    monkeypatch.setattr(upsert, "_write_slot", stopped)
    read = lambda: {r["k"]: (r["v"], r["at"]) for r in upsert.read_latest(spark, path, SCHEMA, ["k"], ["at"]).collect()}
    assert read() == {}
    for batch_id in range(14):
        rows = [(k, rng.randrange(100), batch_id) for k in rng.sample(range(8), 3)] if batch_id != 4 else []
        want |= {k: (v, at) for k, v, at in rows}
        batch = spark.createDataFrame(rows, SCHEMA).coalesce(1)
        store = lambda: upsert.store_batch(batch, path, batch_id, ["k"], ["at"], compact_every=3)
        if batch_id % 3 == 2:
            with pytest.raises(RuntimeError):
                store()
            assert read() == want
            store()
        store()  # a batch that runs again changes nothing
        assert read() == want
        sizes.append(len(upsert.table_parts(spark, path)))
    assert stops == [2, 5, 8, 11] and max(sizes) <= 3
    stored = spark.read.option("recursiveFileLookup", "true").schema(SCHEMA).parquet(path).count()
    assert stored <= 2 * 8 + 6 * 3


def test_rows_from_before_a_batch(spark, scratch):
    """A batch that runs again finds the table as it was before, also once it has been compacted."""
    path = f"{scratch}/table-{uuid.uuid4().hex}"
    before = lambda batch_id: {r["k"]: r["v"] for r in upsert.read_latest(spark, path, SCHEMA, ["k"], ["at"], before=batch_id).collect()}
    for batch_id in range(4):
        batch = spark.createDataFrame([(batch_id % 2, 10 * batch_id, batch_id)], SCHEMA).coalesce(1)
        upsert.store_batch(batch, path, batch_id, ["k"], ["at"], compact_every=2)
        assert before(batch_id) == [{}, {0: 0}, {0: 0, 1: 10}, {0: 20, 1: 10}][batch_id]
        assert [r["v"] for r in upsert.read_batch(spark, path, SCHEMA, batch_id).collect()] == [10 * batch_id]
