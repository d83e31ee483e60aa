"""Replica, attribution, sessions, rings, sale cube and user history, against DuckDB and worked cases; all rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid

import pytest
from pyspark.sql import functions as F
from storepulse.plans import cube, loads, replica, rings, users


ENTRY = "seq long, ts timestamp, entry_type string, db_name string, table_name string, op string, rows array<struct<before: array<struct<name: string, value: string>>, after: array<struct<name: string, value: string>>>>"


def entry(seq: int, op: str, *changed, table: str = "sku_info"):
    image = lambda columns: None if columns is None else [(k, v) for k, v in columns]
    return seq, dt.datetime(2025, 3, 4, 0, 0, seq), "ROWDATA", "shopdb", table, op, [(image(a), image(b)) for a, b in changed]


def sku(key, name="x"):
    return [("id", key), ("name", name)]


def test_replica_follows_the_log_over_several_loads(spark, scratch):
    first = [
        entry(1, "INSERT", (None, sku("1")), (None, sku("2")), (None, sku("3"))),
        entry(2, "UPDATE", (sku("1"), sku("2", "was 1")), (sku("2"), sku("1", "was 2"))),
        entry(3, "DELETE", (sku("3"), None)),
        entry(4, "INSERT", (None, sku(None)), (None, [("name", "no id")]), (None, [*sku("9"), ("name", "twice")])),
        entry(5, "INSERT", (None, [("id", "1"), ("consignee_tel", "13812345678"), ("note", None)]), table="order_info"),
    ]
    second = [entry(6, "UPDATE", (sku("1"), sku("4", "moved"))), entry(7, "DELETE", (sku("2"), None)), entry(8, "DELETE", (sku("77"), None))]
    path = f"{scratch}/replica-{uuid.uuid4().hex}"
    load = lambda entries: replica.apply_changes(spark.createDataFrame(entries, ENTRY), path)
    state = lambda: {(r["table_name"], r["id"]): (r["image"].get("name", r["image"]), r["seq"]) for r in replica.read_replica(spark, path).collect()}

    assert replica.read_replica(spark, path).count() == 0
    assert load(first + first[:2]) == 5
    order = ({"id": "1", "consignee_tel": "138****5678", "note": None}, 5)
    # The second change of entry 2 takes id 2 away again, which the first one had just given.
    after_first = {("sku_info", "1"): ("was 2", 2), ("order_info", "1"): order}
    assert state() == after_first
    assert load(first) == 5 and state() == after_first
    assert load(second + first) == 8 and state() == {("sku_info", "4"): ("moved", 6), ("order_info", "1"): order}
    assert load(second) == 8 and len(state()) == 2
    # Replaced and deleted rows have left storage.
    assert spark.read.option("recursiveFileLookup", "true").schema("id string").parquet(f"{path}/tables").count() == 2
    assert sorted(r["reason"] for r in spark.read.parquet(f"{path}/quarantine").collect()) == ["no_id", "no_id", "repeated_column"]


def test_a_load_that_was_stopped_runs_again(spark, scratch, monkeypatch):
    path = f"{scratch}/replica-{uuid.uuid4().hex}"
    entries = spark.createDataFrame([entry(1, "INSERT", (None, sku("1"))), entry(2, "INSERT", (None, sku("1")), table="a/b"), entry(3, "DELETE", (sku("1"), None))], ENTRY)
    whole, calls = replica.merge_partitions, []

    def stopped(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return whole(*args)

    monkeypatch.setattr(replica, "merge_partitions", stopped)
    with pytest.raises(RuntimeError):
        replica.apply_changes(entries, path)
    assert replica.apply_changes(entries, path) == 3
    assert [(r["table_name"], r["id"]) for r in replica.read_replica(spark, path).collect()] == [("a/b", "1")]


def test_rings_equal_a_search_over_made_up_chains(spark):
    rng = random.Random(2)
    links = {(f"m{k}", f"u{k + s}") for k in range(60) for s in (0, 1) if k % 20} | {(f"m{rng.randrange(100, 160)}", f"u{rng.randrange(100, 160)}") for _ in range(50)} | {("same", "same")}
    group = {("device", m): {("device", m)} for m, _ in links} | {("account", u): {("account", u)} for _, u in links}
    for m, u in links:
        joined = group["device", m] | group["account", u]
        for member in joined:
            group[member] = joined
    want = {(kind, name, min(n for k, n in ring if k == "device"), sum(k == "device" for k, _ in ring), sum(k == "account" for k, _ in ring)) for (kind, name), ring in group.items()}
    found = rings.rings_from(spark.createDataFrame(sorted(links), "mid string, uid string")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_cube_subtotals_add_up(spark, medium_dir):
    rows = cube.sale_cube(spark, medium_dir).collect()
    whole = next(r for r in rows if set(r[:4]) == {"all"})
    for k in range(4):
        part = [r for r in rows if r[k] != "all" and all(r[j] == "all" for j in range(4) if j != k)]
        assert sum(r["n_lines"] for r in part) == whole["n_lines"] and sum(r["amount"] for r in part) == pytest.approx(whole["amount"])


def test_a_sale_meets_one_version_of_its_buyer(spark, odd_dir):
    history = users.user_history(spark, odd_dir)
    for moment in ("2025-03-04 00:00:00", "2025-03-06 12:00:00"):
        at = F.lit(moment).cast("timestamp")
        held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("id", "gender", "seq")
        snapshot = users.user_dimension_as_of(spark, odd_dir, moment).where("id is not null").select("id", "gender", "seq")
        assert held.count() == snapshot.count() and held.exceptAll(snapshot).count() == 0


def test_stored_history_ends_replaced_versions(spark, odd_dir, scratch):
    path, images = f"{scratch}/history-{uuid.uuid4().hex}", users.user_images(spark, odd_dir)
    for part in (images.where("ts < '2025-03-05'"), images.where("ts >= '2025-03-05'"), images.where("ts >= '2025-03-05'")):
        loads.store_user_history(part, path)
    want = users.user_history(spark, odd_dir)
    stored = spark.read.parquet(path).select(*want.columns)
    assert stored.count() == want.count() and stored.exceptAll(want).count() == 0
