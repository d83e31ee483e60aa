"""The live dashboard: active devices, new devices and order amount by hour, kept current as logs and changes arrive.

Everything that the dashboard counts is a claim: a device-day, a device or an
order claims an hour.  Of all claims for one thing the first by rank holds: the
earliest launch, or the latest image of an order.  The stream's state keeps the
claim that holds, so a micro-batch yields only the claims that are new.  They are
added to a stored table, in which the claims that they outdo are looked up, and
the dashboard changes by what the ones take away and the others add.  Copies
change nothing, and a launch may arrive however late.  The state and the table of
claims therefore have an entry for every device-day, device and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.orders import AMOUNT_TYPE, amount_cents, create_date, create_hour
from storepulse.functions.timefmt import utc_hour_of_millis
from storepulse.operators.upsert import read_batch, read_latest, read_version, store_batch, store_version
from storepulse.plans.changes import ORDER_TABLE, images
from storepulse.plans.logs import launches_from
from storepulse.plans.orders import with_order_reason
from storepulse.streaming.jobs import _start

DEVICE_DAY, DEVICE, ORDER = "device_day", "device", "order"
CLAIM_KEYS, CLAIM_ORDER = ["kind", "key"], ["rank", "tie"]
CLAIM_TYPE = "kind string, key string, rank long, tie long, day string, hour string, cents long"
CELL_TYPE = f"day string, hour string, dau long, new_mid long, n_orders long, order_amount {AMOUNT_TYPE}"
#: Name of the metrics in a micro-batch's progress report.
PROGRESS = "dashboard"


def launch_claims(messages: DataFrame) -> DataFrame:
    """Every launch claims its hour for the device's day and for the device."""
    rows = launches_from(messages.select("msg_id", "topic", "value"))
    kinds = F.array(F.struct(F.lit(DEVICE_DAY).alias("kind"), F.concat("log_date", "mid").alias("key")), F.struct(F.lit(DEVICE).alias("kind"), F.col("mid").alias("key")))
    claims = rows.select(F.inline(kinds), "dt", "log_date")
    return claims.select("kind", "key", F.col("dt").alias("rank"), F.lit(0).cast("long").alias("tie"), F.col("log_date").alias("day"), utc_hour_of_millis(F.col("dt")).alias("hour"), F.lit(0).cast("long").alias("cents"))


def order_claims(changes: DataFrame) -> DataFrame:
    """Every image of an order claims the order's creation hour, later images first; a rejected one claims no hour."""
    rows = with_order_reason(images(changes, ORDER_TABLE, ("INSERT",), ["id", "create_time", "total_amount"]))
    accepted, time = F.col("reason").isNull(), F.col("create_time")
    claimed = [
        F.when(accepted, create_date(time)).otherwise("").alias("day"), F.when(accepted, create_hour(time)).otherwise("").alias("hour"),
        F.when(accepted, amount_cents(F.col("total_amount")) * 100).otherwise(0).cast("long").alias("cents"),
    ]
    # Orders without an id count as one order, apart from one whose id is empty.
    key = F.coalesce(F.concat(F.lit("id "), "id"), F.lit(""))
    return rows.select(F.lit(ORDER).alias("kind"), key.alias("key"), (-F.col("seq")).alias("rank"), (-F.col("row_pos")).cast("long").alias("tie"), *claimed)


def new_claims(claims: DataFrame) -> DataFrame:
    """The claims that hold since this micro-batch; ``first`` says that nothing was claimed for the key before."""
    # A micro-batch has one current time, also when it is run again.  Of equal claims the oldest holds.
    now = F.current_timestamp()
    held = F.min(F.struct("rank", "tie", "now", "day", "hour", "cents")).alias("held")
    kept = claims.withColumn("now", now).groupBy(*CLAIM_KEYS).agg(held, F.min("now").alias("seen")).where(F.col("held.now") == now)
    return kept.select(*CLAIM_KEYS, *[f"held.{c}" for c in (*CLAIM_ORDER, "day", "hour", "cents")], (F.col("seen") == now).alias("first"))


def changed_cells(changes: DataFrame) -> DataFrame:
    """Changes summed by day and hour, in the columns of the stored table."""
    count = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    return changes.groupBy("day", "hour").agg(
        count(DEVICE_DAY).alias("dau"), count(DEVICE).alias("new_mid"), count(ORDER).alias("n_orders"),
        (F.sum(F.col("cents").cast("decimal(28,0)")) / 100).cast(AMOUNT_TYPE).alias("order_amount"),
    )


def start_dashboard(messages: DataFrame, changes: DataFrame, table_path: str, checkpoint_path: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep the dashboard table at ``table_path`` current from log messages and the shop's change log.

    The table has a row per hour, so each micro-batch writes it anew from the
    version before it; a batch that runs again gives the same version.  Each
    progress report of the query names, under ``dashboard``, the launches of its
    micro-batch that were a device's first known ones of a day (``device_days``).
    """
    claims = launch_claims(messages).unionByName(order_claims(changes))
    held = new_claims(claims)
    held = held.observe(PROGRESS, F.count_if((F.col("kind") == DEVICE_DAY) & F.col("first")).alias("device_days"))
    claims_path = f"{table_path}/claims"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_batch(batch.drop("first"), claims_path, batch_id, CLAIM_KEYS, CLAIM_ORDER, "first")
        added = read_batch(spark, claims_path, CLAIM_TYPE, batch_id)
        outdone = read_latest(spark, claims_path, CLAIM_TYPE, CLAIM_KEYS, CLAIM_ORDER, "first", before=batch_id)
        outdone = outdone.join(added.select(*CLAIM_KEYS), CLAIM_KEYS, "left_semi")
        signed = lambda rows, sign: rows.where("day <> ''").select("kind", "day", "hour", F.lit(sign).alias("n"), (F.col("cents") * sign).alias("cents"))
        changes = signed(added, 1).unionByName(signed(outdone, -1))
        before = read_version(spark, table_path, CELL_TYPE, batch_id)
        cells = before.unionByName(changed_cells(changes)).groupBy("day", "hour")
        sums = [F.sum(c).alias(c) for c in ("dau", "new_mid", "n_orders")]
        store_version(cells.agg(*sums, F.sum("order_amount").cast(AMOUNT_TYPE).alias("order_amount")).coalesce(1), table_path, batch_id)

    return _start(held, checkpoint_path, processing_time, "update", write)


def read_dashboard(spark: SparkSession, table_path: str) -> DataFrame:
    """The dashboard as it stands: 24 hours for every day with a launch or an accepted order, 0 where nothing happened."""
    cells = read_version(spark, table_path, CELL_TYPE)
    days = cells.groupBy("day").agg(F.sum(F.col("dau") + F.col("n_orders")).alias("n")).where("n > 0")
    hours = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select("day", F.lpad(F.col("h").cast("string"), 2, "0").alias("hour"))
    shown = [F.coalesce(c, F.lit(0).cast(cells.schema[c].dataType)).alias(c) for c in ("dau", "new_mid", "order_amount")]
    return hours.join(cells, ["day", "hour"], "left").select("day", "hour", *shown)
