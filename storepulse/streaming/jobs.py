"""The streaming jobs: device-days, coupon alerts, change capture, users,
orders, sales and the log collector."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators.dedup import first_per_key, last_per_key
from storepulse.operators.upsert import append_batch, read_latest, store_batch
from storepulse.plans.alerts import COUPON, ITEM_VIEW, WINDOW_LENGTH, WINDOW_SLIDE, abusive, alert_documents, throttle
from storepulse.plans.changes import (
    LINE_TABLE,
    ORDER_FIELDS,
    ORDER_TABLE,
    USER_FIELDS,
    USER_TABLE,
    captured_entries,
    images,
)
from storepulse.plans.collector import quarantine, stamp_and_route
from storepulse.plans.dau import DAY_KEYS, FIRST_ORDER
from storepulse.plans.logs import LAUNCH_COLUMNS, EVENT_TOPIC, launches_from, with_record
from storepulse.plans.orders import latest_orders, masked_orders, with_order_reason
from storepulse.plans.sales import JOIN_WITHIN_MS, SALE_POSITION, sale_pairs, with_buyers
from storepulse.functions.timefmt import epoch_millis
from storepulse.session import task_slots



def _start(df: DataFrame, checkpoint_path: str, processing_time: str | None, mode: str, batch_fn: Callable | None = None, **sink) -> StreamingQuery:
    """Start a query whose state is split into as many partitions as the cluster has task slots.

    The state partition count is fixed in the checkpoint at the first start; it
    is taken from ``spark.sql.shuffle.partitions`` then, so that setting is
    pointed at the task-slot count just for the start.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions(spark)))
    try:
        return _writer(df, checkpoint_path, processing_time, mode, batch_fn, **sink).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def state_partitions(spark) -> int:
    """State partitions for new stream checkpoints: the cluster's task slots."""
    return task_slots(spark)


def _writer(df: DataFrame, checkpoint_path: str, processing_time: str | None, mode: str, batch_fn: Callable | None = None, **sink):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        fmt = sink.pop("format")
        partition_by = sink.pop("partition_by", None)
        writer = writer.format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for k, v in sink.items():
            writer = writer.option(k, v)
    return writer


def _store(table_path: str, keys, order, keep: str):
    """A foreachBatch writer: the batch reduced per key, added to a keyed stream table."""
    pick = last_per_key if keep == "last" else first_per_key

    def write(batch: DataFrame, batch_id: int) -> None:
        store_batch(pick(batch, keys, order), table_path, batch_id, keys, order, keep)

    return write


def start_daily_active_devices(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    lateness: str = "3 days",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep each device's first launch of each UTC day, across micro-batches and restarts.

    A watermarked aggregation keeps the running earliest launch per device-day
    (state for a day is dropped once the watermark passes it) and emits the
    device-days each micro-batch changed; the table is ``read_latest`` with the
    earliest launch winning, so a batch costs what it changed.  How many device-days
    a micro-batch was the first to see is counted while it is written; ``batch_counts``
    reads these figures.
    """
    rows = launches_from(messages.select("msg_id", "topic", "value")).withColumn(
        "event_time", F.timestamp_millis(F.col("dt"))
    )
    payload = [c for c in LAUNCH_COLUMNS if c not in DAY_KEYS]
    # A micro-batch has one current time, also when it is run again.
    now = F.current_timestamp()
    first = (
        rows.withWatermark("event_time", lateness)
        .withColumn("now", now)
        .groupBy(F.window("event_time", "1 day").alias("day"), *DAY_KEYS)
        .agg(F.min_by(F.struct(*payload), F.struct(*FIRST_ORDER)).alias("r"), F.min("now").alias("seen"))
        .select(*DAY_KEYS, *[F.col("r").getField(c).alias(c) for c in payload], (F.col("seen") == now).alias("new"))
        .select(*LAUNCH_COLUMNS, "new")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = Observation()
        rows = batch.observe(counted, F.count_if("new").alias("device_days")).select(*LAUNCH_COLUMNS)
        store_batch(rows, table_path, batch_id, DAY_KEYS, FIRST_ORDER, "first")
        count = batch.sparkSession.createDataFrame([(counted.get["device_days"],)], "device_days bigint")
        append_batch(count.coalesce(1), f"{table_path}/counts", batch_id)

    return _start(first, checkpoint_path, processing_time, "update", write)


def batch_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``(batch_id, device_days)``: the device-days that each micro-batch was the first to see."""
    return spark.read.schema("device_days bigint, batch_id bigint").parquet(f"{table_path}/counts").select("batch_id", "device_days")


def rule_windows(events: DataFrame) -> DataFrame:
    """What the coupon rule reads of each window, from a stream of coupon claims and item views.

    Windows overlap, so events are first summed up by slide, of which a window is
    made, and only closed slides go on to their windows.  State then has each event
    once for the days that the stream waits for late ones, not once per window.
    Copies of a message share its time and so its slide, where a claim's digest
    counts once.
    """
    claimed = lambda column: F.collect_set(F.when(F.col("evid") == COUPON, column))
    slides = events.groupBy("mid", F.window("event_time", WINDOW_SLIDE).alias("slide")).agg(
        claimed(F.col("uid")).alias("uids"), claimed(F.col("itemid")).alias("items"),
        F.size(claimed(F.md5("value"))).alias("claims"), (F.count_if(F.col("evid") == ITEM_VIEW) > 0).alias("viewed"),
    )
    united = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_list(column))))
    windows = slides.groupBy("mid", F.window("slide", WINDOW_LENGTH, WINDOW_SLIDE).alias("w")).agg(
        united("uids").alias("coupon_uids"), united("items").alias("coupon_items"), F.sum("claims").alias("coupon_events"), F.max("viewed").alias("viewed")
    )
    return windows.select("mid", F.col("w.end").alias("window_end"), "coupon_uids", "coupon_items", "coupon_events", "viewed")


def start_coupon_alerts(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    lateness: str = "3 days",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Coupon alerts on event time: each window is emitted once the watermark closes it.

    Emitting only closed windows means a later item view can still veto a
    window before it alerts.  The watermark is taken before validity filters,
    so idle-topic heartbeats also advance it; only coupon claims and item views
    (all the rule reads) go on to the windows.  Alert documents are read
    latest-per-``doc_id`` (by ``ts``), which gives one per device-minute, the latest
    window winning.
    """
    parsed = with_record(messages.where(F.col("topic") == EVENT_TOPIC).select("value"))
    timed = parsed.withColumn("event_time", F.timestamp_millis(F.col("dt"))).withWatermark("event_time", lateness)
    mid = F.col("rec.mid")
    # Written against event_time so the optimizer keeps it above the watermark:
    # records without a device (heartbeats) still move event time forward.
    rule_event = F.col("rec.evid").isin(COUPON, ITEM_VIEW)
    usable = timed.where(
        F.when(
            F.col("event_time").isNotNull(), F.col("is_object") & mid.isNotNull() & (mid != "") & rule_event
        ).otherwise(False)
    )
    events = usable.select(
        "value", mid.alias("mid"), F.col("rec.uid").alias("uid"), F.col("rec.evid").alias("evid"), F.col("rec.itemid").alias("itemid"), "event_time"
    )
    summaries = rule_windows(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_batch(throttle(alert_documents(abusive(batch))), table_path, batch_id, ["doc_id"], ["ts"])

    return _start(summaries, checkpoint_path, processing_time, "append", write)


def deduplicated_entries(changes: DataFrame, lateness: str, table: str | None = None) -> DataFrame:
    """Change entries with redeliveries dropped: each ``seq`` once within the lateness; only those of ``table``, if one is named.

    Copies share ``seq`` and ``ts``; a copy arriving after the watermark has
    passed its ``ts`` is late and dropped too.
    """
    timed = changes.withWatermark("ts", lateness)
    if table is not None:
        # Written against ts so the optimizer keeps it above the watermark: entries
        # of other tables still move event time forward, but take no state.
        timed = timed.where(F.when(F.col("ts").isNotNull(), F.col("table_name") == table).otherwise(False))
    return timed.dropDuplicatesWithinWatermark(["seq"])


def start_change_capture(
    changes: DataFrame,
    out_path: str,
    checkpoint_path: str,
    lateness: str = "1 day",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish kept row changes as JSON, one folder per topic (exactly-once file sink)."""
    rows = captured_entries(deduplicated_entries(changes, lateness))
    return _start(
        rows, checkpoint_path, processing_time, "append",
        format="parquet", partition_by=["topic"], path=out_path,
    )


def start_user_dimension(
    changes: DataFrame, table_path: str, checkpoint_path: str, processing_time: str | None = None
) -> StreamingQuery:
    """Maintain the user table: images appended per batch, read latest per id by log position."""
    users = images(changes, USER_TABLE, ("INSERT", "UPDATE"), USER_FIELDS)
    write = _store(table_path, ["id"], ["seq", "row_pos"], "last")
    return _start(users, checkpoint_path, processing_time, "update", write)


def start_order_table(
    changes: DataFrame, table_path: str, rejects_path: str, checkpoint_path: str, processing_time: str | None = None
) -> StreamingQuery:
    """Maintain the order table: cleaned orders with masked phones, appended per batch and read latest per id.

    A rejected order is stored with its ``reason``, so that it replaces an
    accepted one of the same id; each batch's rejects also go to ``rejects_path``.
    """
    orders = images(changes, ORDER_TABLE, ("INSERT",), ORDER_FIELDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = masked_orders(with_order_reason(latest_orders(batch))).persist()
        try:
            store_batch(stored, table_path, batch_id, ["id"], ["seq", "row_pos"])
            rejects = stored.where(F.col("reason").isNotNull()).select("seq", "row_pos", "ts", "id", "reason")
            append_batch(rejects, rejects_path, batch_id)
        finally:
            stored.unpersist()

    return _start(orders, checkpoint_path, processing_time, "update", write)


def start_sale_details(
    changes: DataFrame,
    users_path: str,
    sales_path: str,
    checkpoint_path: str,
    within_ms: int = JOIN_WITHIN_MS,
    lateness: str = "5 minutes",
    age_as_of: str | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Join orders and lines as they arrive, enrich with users, append sale documents.

    Orders and lines wait for each other in the stream-stream join's state for
    ``within_ms`` of event time beyond the watermark, then are dropped.  User
    images travel in the same micro-batch, so each batch first appends them to
    the user log and then looks up its buyers (latest image per id, read only
    for the ids the batch needs).  Documents are read latest per ``doc_id``.
    Ages are as of ``age_as_of`` or, without it, of the time the batch runs.
    """
    entries = lambda table: deduplicated_entries(changes, lateness, table)
    orders = images(entries(ORDER_TABLE), ORDER_TABLE, ("INSERT",), ["id", "order_status", "create_time", "user_id"])
    lines = images(entries(LINE_TABLE), LINE_TABLE, ("INSERT",), ["id", "order_id", "sku_id", "sku_name", "order_price"])
    pairs = sale_pairs(orders, lines, within_ms).withColumn("kind", F.lit("sale"))
    users = images(entries(USER_TABLE), USER_TABLE, ("INSERT", "UPDATE"), USER_FIELDS).withColumn("kind", F.lit("user"))
    both = pairs.unionByName(users.withColumnRenamed("id", "u_id_raw"), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            user_rows = batch.where(F.col("kind") == "user").select(
                F.col("u_id_raw").alias("id"), *[c for c in USER_FIELDS if c != "id"], "seq", "row_pos", "ts"
            )
            # Users first, so this batch's sales see this batch's user changes.
            store_batch(last_per_key(user_rows, ["id"], ["seq", "row_pos"]), users_path, batch_id, ["id"], ["seq", "row_pos"])
            sale = batch.where(F.col("kind") == "sale").select(*pairs.columns).drop("kind")
            buyers = sale.select(F.col("user_id").alias("id")).distinct()
            known = read_latest(batch.sparkSession, users_path, user_rows.schema, ["id"], ["seq", "row_pos"]).join(
                buyers, "id", "left_semi"
            )
            as_of_ms = epoch_millis(age_as_of) if age_as_of else int(time.time() * 1000)
            enriched = with_buyers(sale, known, as_of_ms).drop("pair_ts")
            store_batch(last_per_key(enriched, ["doc_id"], SALE_POSITION), sales_path, batch_id, ["doc_id"], SALE_POSITION)
        finally:
            batch.unpersist()

    return _start(both, checkpoint_path, processing_time, "append", write)


def start_collector(
    posts: DataFrame, out_path: str, checkpoint_path: str, processing_time: str | None = None
) -> StreamingQuery:
    """Stamp, route, archive and quarantine posts as they arrive.

    Each micro-batch writes its records under ``topic=…/batch_id=…``, its
    archive lines under ``log_date=…/batch_id=…`` and its quarantine under
    ``batch_id=…``; a replayed batch replaces only its own folders, so a record
    is never published or archived twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = stamp_and_route(batch).withColumn("batch_id", F.lit(batch_id))
            # Only this batch's (topic or day, batch) folders are replaced on replay.
            records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "batch_id").parquet(f"{out_path}/records")
            records.select("log_date", "batch_id", F.col("value").alias("line")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "log_date", "batch_id"
            ).text(f"{out_path}/archive")
            quarantine(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "batch_id"
            ).parquet(f"{out_path}/quarantine")
        finally:
            batch.unpersist()

    return _start(posts.select("post_id", "received_at", "body"), checkpoint_path, processing_time, "append", write)
