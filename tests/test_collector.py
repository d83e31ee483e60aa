"""Collector: stamping, routing, quarantine and the archive writer."""

from __future__ import annotations

import datetime as dt
import json
import os

from storepulse.plans import collector


def test_collect_covers_every_post(spark, medium_dir):
    posts = spark.read.parquet(f"{medium_dir}/collector_posts.parquet")
    rows = collector.collect_app_logs(spark, medium_dir)
    bad = collector.quarantine(posts)
    assert rows.count() + bad.count() == posts.count()
    assert rows.join(bad, "post_id").count() == 0


def test_value_is_body_plus_receipt_time(spark, odd_dir):
    """Brute-force check: parse each body in Python and compare with the stamped value."""
    posts = {r["post_id"]: r for r in spark.read.parquet(f"{odd_dir}/collector_posts.parquet").collect()}
    for r in collector.collect_app_logs(spark, odd_dir).collect():
        post = posts[r["post_id"]]
        body = json.loads(post["body"])
        assert isinstance(body, dict)
        received = post["received_at"].replace(tzinfo=dt.timezone.utc) if post["received_at"].tzinfo is None else post["received_at"]
        ms = int(received.timestamp() * 1000)
        expected = dict(body, dt=ms)
        assert json.loads(r["value"]) == expected
        assert r["dt"] == ms
        assert r["topic"] == ("startup" if body.get("type") == "startup" else "event")
        assert r["log_date"] == received.astimezone(dt.timezone.utc).date().isoformat()


def test_unparsable_bodies_quarantined(spark):
    # Bodies made up for the test.
    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 3, 1, 0, 0), '{"type":"startup","dt":"5"}'), (2, dt.datetime(2025, 3, 3), "{oops"),
         (3, dt.datetime(2025, 3, 3), ""), (4, dt.datetime(2025, 3, 3), "[1,2]"), (5, dt.datetime(2025, 3, 3), '{"type":null}')],
        "post_id long, received_at timestamp, body string",
    )
    kept = {r["post_id"]: r["topic"] for r in collector.stamp_and_route(df).collect()}
    assert kept == {1: "startup", 5: "event"}
    reasons = {r["post_id"]: r["reason"] for r in collector.quarantine(df).collect()}
    assert reasons == {2: "bad_json", 3: "empty", 4: "not_object"}


def test_archive_rerun_replaces_day(spark, small_dir, scratch):
    out = os.path.join(scratch, "collect-out")
    posts = spark.read.parquet(f"{small_dir}/collector_posts.parquet")
    records = collector.stamp_and_route(posts)
    collector.write_collected(records, collector.quarantine(posts), out)
    collector.write_collected(records, collector.quarantine(posts), out)
    lines = spark.read.text(f"{out}/archive")
    assert lines.count() == records.count()


def test_malformed_bodies_go_to_the_quarantine(spark):
    """Bodies made up for the test: a repeated key, text after the object, an object after a line break."""
    bodies = ['{"a":1,"a":2}', '{"a":1} junk', '\n{"a":1}']
    posts = spark.createDataFrame([(i, dt.datetime(2025, 3, 5), b) for i, b in enumerate(bodies)], "post_id long, received_at timestamp, body string")
    assert [r["post_id"] for r in collector.stamp_and_route(posts).collect()] == [2]
    assert {r["post_id"]: r["reason"] for r in collector.quarantine(posts).collect()} == {0: "bad_json", 1: "bad_json"}
