"""Log collector: stamp posted log bodies with the receipt time, route them to
the startup or event topic, archive them by day, quarantine unparsable ones.

A body is parsed as a map of JSON values (``variant``), so nested objects,
arrays, booleans and numbers survive untouched; only ``dt`` is replaced by the
server receipt time in epoch milliseconds, since client clocks are not
trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.records import is_json_object
from storepulse.functions.timefmt import millis_of_timestamp, utc_day_of_timestamp
from storepulse.plans.logs import EVENT_TOPIC, STARTUP_TOPIC, write_archive
from storepulse.sources import read_table

COLLECTED_COLUMNS = ["post_id", "topic", "dt", "log_date", "value"]


def _body_map(body: Column) -> Column:
    return F.when(is_json_object(body), F.from_json(body, "map<string,variant>"))


def stamp_and_route(posts: DataFrame) -> DataFrame:
    """Stamped records of posts whose body is a JSON object (``post_id``, ``received_at``, ``body``)."""
    dt = millis_of_timestamp(F.col("received_at"))
    # Parsed once, in a generator, so filters on the map never repeat the parse.
    parsed = posts.select(
        "post_id", "received_at", dt.alias("dt"), F.inline(F.array(F.struct(_body_map(F.col("body")).alias("m"))))
    )
    kept = parsed.where(F.col("m").isNotNull())
    stamped = F.map_concat(
        F.map_filter("m", lambda k, v: k != "dt"),
        F.create_map(F.lit("dt"), F.parse_json(F.col("dt").cast("string"))),
    )
    kind = F.try_variant_get(F.col("m").getItem("type"), "$", "string")
    topic = F.when(F.coalesce(kind == STARTUP_TOPIC, F.lit(False)), F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC))
    return kept.select(
        "post_id",
        topic.alias("topic"),
        "dt",
        utc_day_of_timestamp(F.col("received_at")).alias("log_date"),
        F.to_json(stamped).alias("value"),
    )


def quarantine(posts: DataFrame) -> DataFrame:
    """Posts whose body is not a JSON object, with a reason."""
    bad = posts.where(_body_map(F.col("body")).isNull())
    reason = (
        F.when(F.trim(F.coalesce(F.col("body"), F.lit(""))) == "", F.lit("empty"))
        .when(F.try_parse_json(F.col("body")).isNotNull() & ~F.col("body").rlike(r"^\s*\{"), F.lit("not_object"))
        .otherwise(F.lit("bad_json"))
    )
    return bad.select("post_id", "received_at", reason.alias("reason"))


def collect_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector job: stamped, routed records of every parsable post."""
    posts = read_table(spark, data_dir, "collector_posts", "post_id", "received_at", "body")
    return stamp_and_route(posts)


def write_collected(records: DataFrame, rejects: DataFrame, out_dir: str) -> None:
    """Publish records per topic, archive them per day and write the quarantine.

    Overwrite semantics keyed on the input make a rerun replace, not repeat,
    what an earlier run wrote.
    """
    records.select("post_id", "topic", "dt", "value").write.mode("overwrite").partitionBy("topic").parquet(
        f"{out_dir}/topics"
    )
    write_archive(records.select("log_date", F.col("value").alias("line")), f"{out_dir}/archive")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
