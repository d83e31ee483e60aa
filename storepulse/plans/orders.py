"""Orders: the order table job and gross revenue (GMV) reports.

Orders are the after images of order inserts; per ``id`` the image with the
largest ``(seq, row_pos)`` wins, which also makes redelivered entries harmless.
An order is accepted when its ``create_time`` has a date, a space and an hour
and its ``total_amount`` is a plain decimal; others are rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.orders import (
    AMOUNT_TYPE,
    amount_cents,
    create_date,
    create_hour,
    is_plain_decimal,
    mask_phone,
    price_double,
    valid_create_time,
)
from storepulse.functions.timefmt import millis_of_timestamp, previous_day
from storepulse.operators.dedup import last_per_key
from storepulse.operators.hours import fill_hours
from storepulse.plans.changes import (
    LINE_FIELDS,
    LINE_TABLE,
    ORDER_FIELDS,
    ORDER_TABLE,
    distinct_images,
    image_fields,
    images,
    order_images,
    read_changes,
    shop_entries,
)
from storepulse.sources.tables import scan_day

DEFAULT_DAY = "2025-03-05"
REASON_BAD_TIME = "bad_time"
REASON_BAD_AMOUNT = "bad_amount"

ORDER_TABLE_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]


def latest_orders(images: DataFrame) -> DataFrame:
    """One image per order id: the largest ``(seq, row_pos)``."""
    return last_per_key(images, ["id"], ["seq", "row_pos"])


def with_order_reason(orders: DataFrame) -> DataFrame:
    reason = (
        F.when(~valid_create_time(F.col("create_time")), F.lit(REASON_BAD_TIME))
        .when(~is_plain_decimal(F.col("total_amount")) | amount_cents(F.col("total_amount")).isNull(), F.lit(REASON_BAD_AMOUNT))
    )
    return orders.withColumn("reason", reason)


def masked_orders(orders: DataFrame) -> DataFrame:
    """Every order as it is stored: masked phone and, where there is no ``reason``, amount in cents, creation date and hour."""
    usable = F.col("reason").isNull()
    replaced = {
        "consignee_tel": mask_phone(F.col("consignee_tel")),
        "total_amount": F.when(usable, amount_cents(F.col("total_amount"))),
    }
    return orders.select(
        "seq", "ts", "row_pos",
        *[replaced.get(c, F.col(c)).alias(c) for c in ORDER_FIELDS],
        F.when(usable, create_date(F.col("create_time"))).alias("create_date"),
        F.when(usable, create_hour(F.col("create_time"))).alias("create_hour"),
        "reason",
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Accepted orders with amount in cents, masked phone, creation date and hour."""
    return masked_orders(orders).where(F.col("reason").isNull()).select(*ORDER_TABLE_COLUMNS)


def checked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest image per order id with its reject reason (null when accepted)."""
    return with_order_reason(latest_orders(order_images(spark, data_dir)))


def accepted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table's rows: accepted orders, cleaned."""
    return clean_orders(checked_orders(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected orders with their log position and reason."""
    checked = checked_orders(spark, data_dir)
    return checked.where(F.col("reason").isNotNull()).select("seq", "row_pos", "ts", "id", "reason")


def order_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order job: parse, date, mask and key the captured order inserts by id."""
    return accepted_orders(spark, data_dir)


def accepted_fields(changes: DataFrame, *fields: str) -> DataFrame:
    """Accepted orders reduced to what reports read, before the latest image of each is chosen.

    Besides ``fields`` they have ``create_date``, ``create_hour``, ``total_amount`` in
    cents and ``ordered_at``, the time of the log entry that an order comes from.
    """
    rows = images(changes, ORDER_TABLE, ("INSERT",), list(dict.fromkeys(["id", "create_time", "total_amount", *fields])))
    accepted = with_order_reason(latest_orders(rows)).where(F.col("reason").isNull())
    time = F.col("create_time")
    return accepted.select(
        *fields, create_date(time).alias("create_date"), create_hour(time).alias("create_hour"),
        amount_cents(F.col("total_amount")).alias("total_amount"), F.col("ts").alias("ordered_at"),
    )


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders reduced to creation date and hour and amount."""
    return accepted_fields(read_changes(spark, data_dir)).drop("ordered_at")


def province_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map report: each creation day's orders, buyers and order amount by province; ``unknown`` where an order names none."""
    orders = accepted_fields(read_changes(spark, data_dir), "province_id", "user_id")
    province = F.when(F.col("province_id") != "", F.col("province_id")).otherwise("unknown")
    # A buyer's orders are summed first, so that counting buyers moves one row for each of them.
    buyers = orders.groupBy("create_date", province.alias("province"), "user_id").agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    return buyers.groupBy("create_date", "province").agg(
        F.sum("n").alias("n_orders"), F.count("user_id").alias("n_buyers"), F.sum("amount").cast(AMOUNT_TYPE).alias("order_amount")
    )


def gmv_total(spark: SparkSession, data_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Gross order amount created on ``date``, whatever the status; null when none."""
    return _day_amount(order_amounts(spark, data_dir).where(F.col("create_date") == date), date)


def _day_amount(day: DataFrame, date: str) -> DataFrame:
    return day.agg(F.sum("total_amount").cast(AMOUNT_TYPE).alias("order_amount")).select(
        F.lit(date).alias("create_date"), "order_amount"
    )


def gmv_hourly(spark: SparkSession, data_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Order amount created on ``date`` by creation hour; empty hours absent."""
    return _hourly_amounts(order_amounts(spark, data_dir).where(F.col("create_date") == date))


def _stored_day(spark: SparkSession, table_path: str, date: str) -> DataFrame:
    """Accepted orders of one day of the stored order table; reads only that day's partition."""
    columns = f"create_date string, create_hour string, total_amount {AMOUNT_TYPE}, reason string"
    return scan_day(spark, table_path, date, "create_date", columns).where("reason is null")


def stored_gmv_total(spark: SparkSession, table_path: str, date: str = DEFAULT_DAY) -> DataFrame:
    """``gmv_total`` from the stored order table."""
    return _day_amount(_stored_day(spark, table_path, date), date)


def stored_gmv_hourly(spark: SparkSession, table_path: str, date: str = DEFAULT_DAY) -> DataFrame:
    """``gmv_hourly`` from the stored order table."""
    return _hourly_amounts(_stored_day(spark, table_path, date))


def _hourly_amounts(day: DataFrame) -> DataFrame:
    return (
        day.groupBy("create_hour")
        .agg(F.sum("total_amount").cast(AMOUNT_TYPE).alias("order_amount"))
        .orderBy("create_hour")
    )


def hourly_amounts_two_days(amounts: DataFrame, date: str) -> DataFrame:
    yesterday = previous_day(date)
    two = amounts.where(F.col("create_date").isin(date, yesterday))
    return two.groupBy(F.col("create_hour").alias("hour")).agg(
        F.sum(F.when(F.col("create_date") == date, F.col("total_amount"))).cast(AMOUNT_TYPE).alias("today"),
        F.sum(F.when(F.col("create_date") == yesterday, F.col("total_amount"))).cast(AMOUNT_TYPE).alias("yesterday"),
    )


def gmv_hourly_comparison(spark: SparkSession, data_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Dashboard series: order amount by creation hour for ``date`` and the day before, 24 rows."""
    series = hourly_amounts_two_days(order_amounts(spark, data_dir), date)
    return fill_hours(series, "hour", ["today", "yesterday"], 0)


def order_lines(changes: DataFrame) -> DataFrame:
    """Order line images, each once, with typed price and quantity and a reject reason."""
    lines = distinct_images(changes, LINE_TABLE, ("INSERT",), LINE_FIELDS)
    price = price_double(F.col("order_price"))
    num = F.when(F.col("sku_num").rlike(r"^[0-9]+\z"), F.col("sku_num").try_cast("int"))
    reason = (
        F.when(F.col("order_id").isNull() | (F.col("order_id") == ""), F.lit("no_order_id"))
        .when(price.isNull(), F.lit("bad_price"))
    )
    return lines.select(
        "seq", "row_pos", "id", "order_id", "sku_id", "sku_name",
        price.alias("sku_price"), num.alias("sku_num"), F.col("ts").alias("src_ts"), reason.alias("reason"),
    )


def parse_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured order line inserts as typed rows with a reason for unusable ones."""
    return order_lines(read_changes(spark, data_dir))


# An order is placed, paid, shipped and finished in this order.
STATUSES = ["1001", "1002", "1003", "1004"]


def status_timeline(changes: DataFrame) -> DataFrame:
    """Per order: when it was placed, when it first moved to each later status, and the wait before each move.

    An order whose insert was not captured has no ``placed_at``.  Copies of an
    entry change nothing, since only first times are taken.
    """
    rows = shop_entries(changes, ORDER_TABLE, ("INSERT", "UPDATE")).select("seq", "ts", "op", F.posexplode("rows").alias("row_pos", "row"))
    rows = rows.select(
        "seq", "ts", "op", "row_pos", *image_fields(F.col("row.after"), ["id", "order_status"]),
        image_fields(F.col("row.before"), ["order_status"])[0].alias("old_status"),
    ).where(F.col("id").isNotNull())
    position, updated = F.struct("seq", "row_pos"), F.col("op") == "UPDATE"

    def first(condition) -> Column:
        return F.min_by("ts", F.when(condition, position))

    moves = [first(updated & (F.col("order_status") == s) & ~F.col("old_status").eqNullSafe(s)).alias(f"at_{s}") for s in STATUSES[1:]]
    times = rows.groupBy(F.col("id").alias("order_id")).agg(first(~updated).alias("placed_at"), *moves)
    steps = ["placed_at", *[f"at_{s}" for s in STATUSES[1:]]]
    waits = [
        (millis_of_timestamp(F.col(after)) - millis_of_timestamp(F.col(before))).alias(f"wait_{after[3:]}_ms")
        for before, after in zip(steps, steps[1:], strict=False)
    ]
    return times.select("order_id", *steps, *waits)


def order_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fulfilment times of every captured order."""
    return status_timeline(read_changes(spark, data_dir))
