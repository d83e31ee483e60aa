"""Batch loads: write job results into their keyed tables and reject outputs.

Every load is a keyed merge (``operators.upsert``), so running it again, or
on input that repeats rows, leaves the table unchanged, and a load of older
data never overwrites newer rows.  Each takes the destination folder; merges are
staged under the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.timefmt import MS_PER_DAY
from storepulse.operators.upsert import key_bucket, merge_partitions, read_upserted, upsert
from storepulse.plans import alerts as alert_plans
from storepulse.plans import channels as channel_plans
from storepulse.plans import dau as dau_plans
from storepulse.plans import orders as order_plans
from storepulse.plans import sales as sale_plans
from storepulse.plans import users as user_plans
from storepulse.plans.changes import read_changes
from storepulse.plans.dau import DAY_KEYS, FIRST_ORDER
from storepulse.plans.logs import LAUNCH_COLUMNS, launches
from storepulse.session import hadoop_exists

#: Partition of the stored order table for orders without a usable day.
NO_DAY = "none"


def load_daily_active_devices(spark: SparkSession, data_dir: str, table_path: str) -> int:
    """Merge the device-day table into ``table_path`` (partitioned by ``log_date``; earliest launch wins)."""
    rows = dau_plans.daily_active_devices(spark, data_dir)
    return upsert(rows, table_path, DAY_KEYS, FIRST_ORDER, "log_date", "first")


def backfill_late_device_days(spark: SparkSession, data_dir: str, table_path: str, lateness_ms: int = MS_PER_DAY) -> int:
    """Rewrite device-days a bounded-lateness stream got wrong with their true first launch.

    Only the affected ``(log_date, mid)`` rows are merged, and since the
    earliest launch wins the merge can only correct the table.
    """
    affected = dau_plans.dau_late_backfill(spark, data_dir, lateness_ms).select(*DAY_KEYS, F.col("msg_id_full").alias("msg_id"))
    full = launches(spark, data_dir).select(*LAUNCH_COLUMNS).join(affected, [*DAY_KEYS, "msg_id"], "left_semi")
    return upsert(full, table_path, DAY_KEYS, FIRST_ORDER, "log_date", "first")


def store_documents(docs: DataFrame, table_path: str, order: Sequence[str], load_id: str, id_column: str = "doc_id") -> None:
    """Put documents in a store: one with a known id replaces the stored one, one without an id is added.

    Of several documents with one id the last by ``order`` stays.  Documents
    without an id lie in a partition named after ``load_id``, so a repeated load
    replaces what it added before; each load needs an id of its own.
    """
    bucket = F.concat(F.lit("id-"), key_bucket([id_column]).cast("string"))
    upsert(docs.where(F.col(id_column).isNotNull()).withColumn("bucket", bucket), table_path, [id_column], order, "bucket", "last")
    added = docs.where(F.col(id_column).isNull()).withColumn("bucket", F.lit(f"load-{load_id}"))
    added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_path)


def store_alert_documents(spark: SparkSession, data_dir: str, table_path: str, load_id: str = "alerts") -> None:
    """Store coupon alerts as documents keyed by ``doc_id``; the latest window wins."""
    store_documents(alert_plans.coupon_abuse_alerts(spark, data_dir), table_path, ["ts"], load_id)


def store_sale_documents(spark: SparkSession, data_dir: str, table_path: str, load_id: str = "sales") -> None:
    """Store sale rows as documents keyed by ``doc_id``; the latest order line wins."""
    rows = sale_plans.sale_rows(read_changes(spark, data_dir), columns=[*sale_plans.SALE_COLUMNS, *sale_plans.SALE_POSITION])
    store_documents(rows, table_path, sale_plans.SALE_POSITION, load_id)


def store_user_dimension(spark: SparkSession, data_dir: str, table_path: str) -> int:
    """Store the user lookup table keyed by ``id`` (larger log position wins), bucketed by id."""
    users = user_plans.user_images(spark, data_dir).withColumn("bucket", key_bucket(["id"]))
    return upsert(users, table_path, ["id"], ["seq", "row_pos"], "bucket", "last")


def store_order_table(spark: SparkSession, data_dir: str, table_path: str, rejects_path: str) -> int:
    """Store the newest image of each order in ``create_date`` partitions and write the rejects.

    Rows with a ``reason`` are not valid orders: the newest image was rejected,
    or the order has moved to another day.  They stay as markers, so that
    neither an earlier accepted image nor a repeated old load brings the order
    back.  Readers take rows without a reason.
    """
    n = merge_orders(order_plans.masked_orders(order_plans.checked_orders(spark, data_dir)), table_path)
    write_rejects(order_plans.order_rejects(spark, data_dir), rejects_path)
    return n


def merge_orders(newest: DataFrame, table_path: str) -> int:
    """Merge one image per order, as ``masked_orders`` gives them, into the stored order table."""
    spark, newest = newest.sparkSession, newest.withColumn("create_date", F.coalesce("create_date", F.lit(NO_DAY)))
    if hadoop_exists(spark, table_path):
        stored = read_upserted(spark, table_path, newest.select("id", "seq", "row_pos", "create_date").schema)
        newest = _with_moves(newest, stored)
    return upsert(newest, table_path, ["id", "create_date"], ["seq", "row_pos"], "create_date", "last")


def _with_moves(newest: DataFrame, stored: DataFrame) -> DataFrame:
    """Leave out images older than the stored ones, and mark orders stored under another day as moved."""
    position = F.struct("seq", "row_pos")
    known = stored.groupBy("id").agg(F.max(position).alias("known"))
    newest = newest.join(known, "id", "left").where(F.col("known").isNull() | (position >= F.col("known"))).drop("known")
    now = newest.select("id", F.col("seq").alias("now_seq"), F.col("row_pos").alias("now_pos"), F.col("create_date").alias("now_date"))
    moved = stored.join(now, "id").where((F.col("create_date") != F.col("now_date")) & (position < F.struct("now_seq", "now_pos"))).select(
        "id", "create_date", F.col("now_seq").alias("seq"), F.col("now_pos").alias("row_pos"), F.lit("moved").alias("reason")
    )
    return newest.unionByName(moved, allowMissingColumns=True)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write a rejects output (rows with their reason), replacing what an earlier run wrote."""
    rejects.write.mode("overwrite").parquet(path)


def fold_change_log(
    spark: SparkSession,
    log_path: str,
    schema,
    keys,
    order,
    table_path: str,
    partition_col: str,
    keep: str = "last",
) -> int:
    """Fold a stream's per-batch change log into a partitioned table.

    Readers of a busy stream's output can read the folded table, which a
    periodic batch run keeps up to date; folding the same log twice changes
    nothing because both the log reading and the merge keep one row per key.
    """
    from storepulse.operators.upsert import read_latest

    return upsert(read_latest(spark, log_path, schema, keys, order, keep), table_path, keys, order, partition_col, keep)


def store_user_history(images: DataFrame, table_path: str) -> int:
    """Add user images (as ``plans.users`` reads them) to the stored history; they end the versions that they replace."""
    new = images.where(F.col("id").isNotNull()).withColumnRenamed("ts", "valid_from")
    new = new.withColumn("valid_to", F.lit(None).cast("timestamp")).withColumn("bucket", key_bucket(["id"]))

    def merge(rows: DataFrame) -> DataFrame:
        return user_plans.user_versions(rows.drop("valid_to").withColumnRenamed("valid_from", "ts")).select(*new.columns)

    return merge_partitions(new, table_path, "bucket", merge)


def store_channel_revenue(spark: SparkSession, data_dir: str, table_path: str) -> None:
    """Write orders and their amount per channel, a folder for each creation day; days that are written again are replaced."""
    revenue = channel_plans.daily_channel_revenue(spark, data_dir)
    revenue.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("create_date").parquet(table_path)
