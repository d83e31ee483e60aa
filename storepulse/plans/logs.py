"""App log messages: parsing, launch and event extraction, raw archive.

Broker messages carry one JSON log record each.  ``parse_log_messages``
types every message and gives a reason for the unusable ones; ``launches``
and ``events`` are the usable startup and event records the jobs build on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.records import (
    EVENT_ONLY_KEYS,
    STARTUP_ONLY_KEYS,
    integer_millis,
    is_json_object,
    parse_object,
)
from storepulse.functions.timefmt import utc_day_of_millis, utc_day_of_timestamp, utc_hour_of_millis
from storepulse.sources import read_table

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"

REASON_BAD_JSON = "bad_json"
REASON_BAD_DT = "bad_dt"

LAUNCH_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "vs", "log_hour", "dt", "msg_id"]
PARSED_COLUMNS = [
    "msg_id", "kind", "reason", "type", "mid", "uid", "appid", "os", "area", "ch", "vs",
    "evid", "pgid", "npgid", "itemid", "dt", "log_date", "log_hour",
]


def with_record(messages: DataFrame) -> DataFrame:
    """Add ``rec`` (the parsed record), ``is_object`` and ``dt`` (epoch ms or null).

    The record is produced by a generator over a one-element array, so it is
    parsed exactly once per message: the optimizer cannot push filters on its
    fields below the generator, where it would inline (and repeat) the parse.
    """
    parsed = messages.select("*", F.inline(F.array(F.struct(parse_object(F.col("value")).alias("rec"), is_json_object(F.col("value")).alias("is_object")))))
    return parsed.withColumn("dt", F.when(F.col("is_object"), integer_millis(F.col("rec.dt"))))


def with_reason(messages: DataFrame) -> DataFrame:
    """Parse messages and add ``reason``: ``bad_json``, ``bad_dt`` or null for usable ones."""
    reason = (
        F.when(~F.col("is_object"), F.lit(REASON_BAD_JSON))
        .when(F.col("dt").isNull(), F.lit(REASON_BAD_DT))
    )
    return with_record(messages).withColumn("reason", reason)


def typed_messages(messages: DataFrame) -> DataFrame:
    """One typed row per message, with ``reason`` set for unusable ones.

    Input columns: ``msg_id``, ``topic``, ``value``.  Fields are text; those a
    record kind does not carry are null (``ch``, ``vs`` for events; ``evid``,
    ``pgid``, ``npgid``, ``itemid`` for launches), as are all fields of
    rejected messages.
    """
    df = with_reason(messages)
    ok = F.col("reason").isNull()

    def field(name: str) -> Column:
        keep = ok
        if name in STARTUP_ONLY_KEYS:
            keep = keep & (F.col("topic") != EVENT_TOPIC)
        if name in EVENT_ONLY_KEYS:
            keep = keep & (F.col("topic") != STARTUP_TOPIC)
        return F.when(keep, F.col("rec").getField(name)).alias(name)

    dt = F.when(ok, F.col("dt"))
    return df.select(
        "msg_id",
        F.col("topic").alias("kind"),
        "reason",
        *[field(k) for k in ["type", "mid", "uid", "appid", "os", "area", "ch", "vs", "evid", "pgid", "npgid", "itemid"]],
        dt.alias("dt"),
        utc_day_of_millis(dt).alias("log_date"),
        utc_hour_of_millis(dt).alias("log_hour"),
    )


def parse_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker message typed as a launch or event record, with a reject reason.

    ``reason`` is ``bad_json`` when the value is not a JSON object and
    ``bad_dt`` when its ``dt`` is not an integer; the reasons' counts sum to
    the message count.
    """
    messages = read_table(spark, data_dir, "log_messages", "msg_id", "topic", "value")
    return typed_messages(messages)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """The rejects output of ``parse_log_messages``: message id, kind and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("msg_id", "kind", "reason")


def usable_records(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object with a non-empty text ``mid`` and an integer ``dt``."""
    df = with_record(messages)
    mid = F.col("rec.mid")
    return df.where(F.col("is_object") & F.col("dt").isNotNull() & mid.isNotNull() & (mid != ""))


def launches_from(messages: DataFrame) -> DataFrame:
    """Usable launch records from broker messages (``msg_id``, ``topic``, ``value``)."""
    df = usable_records(messages.where(F.col("topic") == STARTUP_TOPIC))
    return df.select(
        utc_day_of_millis(F.col("dt")).alias("log_date"),
        *[F.col("rec").getField(k).alias(k) for k in ["mid", "uid", "appid", "area", "os", "ch", "vs"]],
        utc_hour_of_millis(F.col("dt")).alias("log_hour"),
        "dt",
        "msg_id",
        *[c for c in messages.columns if c not in ("msg_id", "topic", "value")],
    )


def launches(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Usable launches: startup-topic records with a device and an integer time.

    ``extra`` names further message columns to carry, such as ``arrived_at``.
    """
    messages = read_table(spark, data_dir, "log_messages", "msg_id", "topic", "value", *extra)
    return launches_from(messages)


def events_from(messages: DataFrame) -> DataFrame:
    """Usable event records, identical values counted once.

    Columns: ``mid``, ``uid``, ``evid``, ``itemid`` (text) and ``dt`` (epoch ms).
    """
    df = usable_records(messages.where(F.col("topic") == EVENT_TOPIC))
    # Grouping on every projected column keeps the exact-copy check on the raw
    # value while the aggregate stays a hash aggregate with partial combining.
    return (
        df.select(
            "value",
            F.col("rec.mid").alias("mid"),
            F.col("rec.uid").alias("uid"),
            F.col("rec.evid").alias("evid"),
            F.col("rec.itemid").alias("itemid"),
            "dt",
        )
        .distinct()
        .drop("value")
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable event records of the event topic, identical values once."""
    messages = read_table(spark, data_dir, "log_messages", "msg_id", "topic", "value")
    return events_from(messages)


def archive_lines(messages: DataFrame) -> DataFrame:
    """One raw archive line per message, filed under the record's UTC day.

    The day is that of ``dt`` for a JSON object with an integer ``dt``, else
    that of the broker arrival time.
    """
    df = with_record(messages)
    day = F.coalesce(utc_day_of_millis(F.col("dt")), utc_day_of_timestamp(F.col("arrived_at")))
    return df.select(day.alias("log_date"), "msg_id", F.col("value").alias("line"))


def archive_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received log record as an unchanged text line with its archive day."""
    messages = read_table(spark, data_dir, "log_messages", "msg_id", "arrived_at", "value")
    return archive_lines(messages)


def write_archive(lines: DataFrame, path: str) -> None:
    """Write one text folder per ``log_date``, one line per message.

    Only the days present in ``lines`` are replaced, so a rerun rewrites a
    day's folder instead of adding lines to it.
    """
    # Each task writes its own file for a day, so that no task has to hold a whole day.
    lines.select("log_date", "line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").text(path)
