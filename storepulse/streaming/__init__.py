"""Continuous versions of the jobs on Structured Streaming.

Every job takes a streaming DataFrame of raw messages or change entries, an
output location and a checkpoint location, and returns the started
``StreamingQuery``.  With no trigger given a job catches up on all available
input and stops (``availableNow``); pass ``processing_time`` to run live.
Outputs are written per micro-batch id (``operators.upsert.store_batch``),
compacted now and then, and read as the latest row per key (``read_latest``), or go to Spark's
exactly-once file sink, so a batch replayed after a failure or restart writes
the same result again instead of adding to it, and a batch's cost follows its
own size rather than the table's.
"""
