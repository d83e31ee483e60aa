"""Streaming sources: the broker topics and the change log as streams.

With a Kafka connector on the classpath, ``read_broker_stream`` subscribes to
topics; without one (as in tests), messages land as Parquet files in a
folder and are read in arrival order, a bounded number of files per
micro-batch.  Both give the same columns downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landing_stream(
    spark: SparkSession, landing_path: str, schema: T.StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """Stream Parquet files as they land in ``landing_path``, oldest first."""
    return (
        spark.readStream.format("parquet")
        .schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_path)
    )


def read_broker_stream(spark: SparkSession, servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to broker topics; see ``broker_messages`` for the columns."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
    )
    return broker_messages(raw)


def broker_messages(raw: DataFrame) -> DataFrame:
    """Broker records as log messages: ``msg_id``, ``topic``, ``value``, ``partition_no``, ``partition_offset`` and ``arrived_at``.

    ``msg_id`` is made of partition and offset, so a record read again keeps
    its id; within a topic no two records share one.
    """
    return raw.selectExpr(
        "shiftleft(CAST(partition AS BIGINT), 40) + offset AS msg_id",
        "topic",
        "CAST(value AS STRING) AS value",
        "partition AS partition_no",
        "offset AS partition_offset",
        "timestamp AS arrived_at",
    )
