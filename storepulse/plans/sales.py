"""Sales: order lines joined to their orders in time, enriched with the buyer.

A row's time is the execution time of its change entry.  An order line joins
its order when the two were captured at most ``within`` apart, either first
(an inclusive interval join on the order id).  The buyer is the user's latest
record among those captured no later than the pair, so a sale reflects the
profile as it stood when the sale job saw it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.ids import sale_id
from storepulse.functions.orders import price_double
from storepulse.functions.people import age_years
from storepulse.functions.timefmt import epoch_millis, millis_of_timestamp
from storepulse.operators.dedup import last_per_key
from storepulse.plans.changes import (
    LINE_TABLE,
    ORDER_TABLE,
    USER_FIELDS,
    USER_TABLE,
    distinct_images,
    images,
    read_changes,
)
from storepulse.plans.users import user_versions

JOIN_WITHIN_MS = 300_000
#: Fields of an order line that only some reports read.
EXTRA_LINE_FIELDS = ["sku_num"]
AGE_AS_OF = "2025-03-10 00:00:00"

SALE_COLUMNS = [
    "doc_id", "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_name",
    "sku_price", "dt", "user_gender", "user_level", "user_age", "user_known",
]
#: Log positions of a sale's line and order; of several rows with one ``doc_id`` the last by these is valid.
SALE_POSITION = ["line_seq", "line_pos", "order_seq", "order_pos"]


def interval_join(orders: DataFrame, lines: DataFrame, within_ms: int = JOIN_WITHIN_MS) -> DataFrame:
    """Pairs of an order and its lines captured at most ``within_ms`` apart.

    ``orders`` has ``id`` and ``order_ts``; ``lines`` has ``order_id`` and
    ``line_ts``.  The equality on the order id drives the shuffle; the time
    bound is a filter inside the join.
    """
    # A timestamp range (not a difference of numbers) lets a streaming join
    # evict buffered rows once the watermark passes the bound.
    bound = F.expr(f"INTERVAL {int(within_ms)} MILLISECONDS")
    cond = (
        (F.col("l.order_id") == F.col("o.id"))
        & (F.col("l.line_ts") >= F.col("o.order_ts") - bound)
        & (F.col("l.line_ts") <= F.col("o.order_ts") + bound)
    )
    return orders.alias("o").join(lines.alias("l"), cond, "inner")


def latest_orders_and_lines(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One order per id and one line per id, latest ``(seq, row_pos)`` winning."""
    orders = last_per_key(images(changes, ORDER_TABLE, ("INSERT",), ["id"]), ["id"], ["seq", "row_pos"])
    lines = last_per_key(images(changes, LINE_TABLE, ("INSERT",), ["id", "order_id"]), ["id"], ["seq", "row_pos"])
    return (
        orders.select("id", F.col("ts").alias("order_ts")),
        lines.select(F.col("id").alias("order_detail_id"), "order_id", F.col("ts").alias("line_ts")),
    )


def order_detail_interval_join(spark: SparkSession, data_dir: str, within_ms: int = JOIN_WITHIN_MS) -> DataFrame:
    """Each order paired with its lines captured within ``within_ms`` of it."""
    orders, lines = latest_orders_and_lines(read_changes(spark, data_dir))
    pairs = interval_join(orders, lines, within_ms)
    return pairs.select(
        F.col("o.id").alias("order_id"),
        "order_detail_id",
        "order_ts",
        "line_ts",
        (millis_of_timestamp(F.col("line_ts")) - millis_of_timestamp(F.col("order_ts"))).alias("gap_ms"),
    )


def order_line_reconciliation(spark: SparkSession, data_dir: str, within_ms: int = JOIN_WITHIN_MS) -> DataFrame:
    """Orders and lines matched by order id: matched, line-only and order-only rows."""
    orders, lines = latest_orders_and_lines(read_changes(spark, data_dir))
    joined = orders.alias("o").join(lines.alias("l"), F.col("l.order_id") == F.col("o.id"), "full_outer")
    matched = F.col("o.id").isNotNull() & F.col("l.order_detail_id").isNotNull()
    status = F.when(matched, "matched").when(F.col("l.order_detail_id").isNotNull(), "line_only").otherwise("order_only")
    gap = millis_of_timestamp(F.col("line_ts")) - millis_of_timestamp(F.col("order_ts"))
    return joined.select(
        F.coalesce(F.col("l.order_id"), F.col("o.id")).alias("order_id"),
        F.col("l.order_detail_id").alias("order_detail_id"),
        status.alias("status"),
        F.when(F.col("o.id").isNotNull(), F.col("order_ts")).alias("order_ts"),
        "line_ts",
        F.when(matched, F.abs(gap) <= F.lit(within_ms)).alias("within_300s"),
    )


def sale_pairs(orders: DataFrame, lines: DataFrame, within_ms: int = JOIN_WITHIN_MS) -> DataFrame:
    """Order and line images joined in time, projected to the sale fields.

    ``orders`` and ``lines`` are image rows (``seq``, ``ts``, ``row_pos`` and
    fields).  Each pair carries ``pair_ts``, the later of its two times, and
    its log positions, which order replacements of the same ``doc_id``.
    """
    o = orders.select(
        F.col("id"), F.col("order_status"), F.col("create_time"), F.col("user_id"),
        F.col("ts").alias("order_ts"), F.col("seq").alias("order_seq"), F.col("row_pos").alias("order_pos"),
    )
    line = lines.select(
        F.col("id").alias("order_detail_id"), F.col("order_id"), F.col("sku_id"), F.col("sku_name"),
        F.col("order_price"), *[c for c in EXTRA_LINE_FIELDS if c in lines.columns],
        F.col("ts").alias("line_ts"), F.col("seq").alias("line_seq"), F.col("row_pos").alias("line_pos"),
    )
    pairs = interval_join(o, line, within_ms)
    return pairs.select(
        sale_id(F.col("o.id"), F.col("order_detail_id")).alias("doc_id"),
        "order_detail_id",
        F.col("o.id").alias("order_id"),
        "order_status",
        "create_time",
        "user_id",
        "sku_id",
        "sku_name",
        price_double(F.col("order_price")).alias("sku_price"),
        F.substring_index(F.col("create_time"), " ", 1).alias("dt"),
        *[c for c in EXTRA_LINE_FIELDS if c in lines.columns],
        F.greatest("order_ts", "line_ts").alias("pair_ts"),
        "order_seq", "order_pos", "line_seq", "line_pos",
    )


def with_buyers(pairs: DataFrame, users: DataFrame, as_of_ms: int) -> DataFrame:
    """Add the buyer from a user table with one row per ``id``; an unknown buyer keeps the sale."""
    buyers = users.select(
        F.col("id").alias("u_id"), F.col("gender").alias("u_gender"), F.col("user_level").alias("u_level"), F.col("birthday").alias("u_birthday")
    )
    return _user_fields(pairs.join(buyers, F.col("user_id") == F.col("u_id"), "left"), pairs.columns, as_of_ms)


def _with_user_versions(pairs: DataFrame, user_rows: DataFrame) -> DataFrame:
    """Left join of pairs with the version of the buyer that held at the pair's time; there is one at most."""
    users = user_versions(user_rows).select(
        F.col("id").alias("u_id"), F.col("gender").alias("u_gender"), F.col("user_level").alias("u_level"),
        F.col("birthday").alias("u_birthday"), "valid_from", F.coalesce("valid_to", F.timestamp_micros(F.lit((1 << 63) - 1))).alias("valid_to"),
    )
    held = (F.col("valid_from") <= F.col("pair_ts")) & (F.col("pair_ts") < F.col("valid_to"))
    return pairs.join(users, (F.col("user_id") == F.col("u_id")) & held, "left")


def _user_fields(rows: DataFrame, sale_cols, as_of_ms: int) -> DataFrame:
    """Replace the chosen image's ``u_*`` columns by the buyer fields (unknown: age 0, nulls)."""
    known = F.col("u_id").isNotNull()
    return rows.select(
        *sale_cols,
        F.col("u_gender").alias("user_gender"),
        F.col("u_level").alias("user_level"),
        F.when(known, age_years(F.col("u_birthday"), as_of_ms)).otherwise(F.lit(0)).alias("user_age"),
        known.alias("user_known"),
    )


def sale_rows(
    changes: DataFrame,
    within_ms: int = JOIN_WITHIN_MS,
    as_of: str = AGE_AS_OF,
    of_days: Callable[[DataFrame], DataFrame] | None = None,
    columns: Sequence[str] = SALE_COLUMNS,
) -> DataFrame:
    """The wide sale rows from the change log: one per ``doc_id``.

    ``of_days`` filters rows by their day ``dt``.  Orders without any image of
    these days are then left out before the joins; the other images of an order
    stay, since a later one may move its sales to another day.
    """
    orders = distinct_images(changes, ORDER_TABLE, ("INSERT",), ["id", "order_status", "create_time", "user_id"])
    lines = distinct_images(changes, LINE_TABLE, ("INSERT",), ["id", "order_id", "sku_id", "sku_name", "order_price", *[c for c in EXTRA_LINE_FIELDS if c in columns]])
    if of_days:
        ids = of_days(orders.select("id", F.substring_index("create_time", " ", 1).alias("dt"))).select("id").distinct()
        orders = orders.join(ids, "id", "left_semi")
        lines = lines.join(ids.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    users = images(changes, USER_TABLE, ("INSERT", "UPDATE"), USER_FIELDS)
    pairs = sale_pairs(orders, lines, within_ms)
    sales = latest_enriched(pairs, users, epoch_millis(as_of)).select(*columns)
    return of_days(sales) if of_days else sales


def latest_enriched(pairs: DataFrame, user_rows: DataFrame, as_of_ms: int) -> DataFrame:
    """One row per ``doc_id``, that of its latest line and order, with the buyer as they were at the pair's time."""
    payload = [c for c in pairs.columns if c not in ("doc_id", "pair_ts")] + ["u_id", "u_gender", "u_level", "u_birthday"]
    joined = _with_user_versions(pairs, user_rows)
    picked = joined.groupBy("doc_id").agg(F.max_by(F.struct(*payload), F.struct(*SALE_POSITION)).alias("r")).select("doc_id", "r.*")
    return _user_fields(picked, [c for c in pairs.columns if c != "pair_ts"], as_of_ms)


def sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale job: each order line with its order (within 300 s) and buyer profile."""
    return sale_rows(read_changes(spark, data_dir))



TOP_PRODUCTS = 10


def top_products_daily(spark: SparkSession, data_dir: str, top: int = TOP_PRODUCTS) -> DataFrame:
    """Each day's best-selling products: sold lines and line value per ``sku_id``, top ``top`` by lines.

    Counts are per (day, product) aggregates, so ranking them handles at most
    the day's distinct products; ties go to the smaller ``sku_id``.  Sales whose
    creation time has no valid day are left out.
    """
    from pyspark.sql import Window

    sold = sale_details(spark, data_dir).where(F.col("sku_id").isNotNull() & F.col("dt").rlike(r"^\d{4}-\d{2}-\d{2}\z"))
    per_product = sold.groupBy("dt", "sku_id").agg(
        F.count("*").alias("lines"), F.round(F.sum("sku_price"), 2).alias("line_value")
    )
    w = Window.partitionBy("dt").orderBy(F.col("lines").desc(), F.col("sku_id").asc())
    return (
        per_product.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= top)
        .select("dt", F.col("pos").cast("int"), "sku_id", "lines", "line_value")
    )
