"""The shop database's change log: row images and the change-capture job.

Each change entry holds a list of changed rows, each a before and an after
image of ``name``/``value`` pairs with every value as text.  The jobs use the
after images of three tables: order inserts, order line inserts and user
inserts and updates.  Redelivered entries repeat a ``seq`` unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources import read_table

SHOP_DB = "shopdb"
ROW_DATA = "ROWDATA"

ORDER_TABLE = "order_info"
LINE_TABLE = "order_detail"
USER_TABLE = "user_info"

ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status", "payment_way",
    "user_id", "img_url", "total_amount", "expire_time", "delivery_address", "create_time", "operate_time",
    "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]
LINE_FIELDS = ["id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"]
USER_FIELDS = ["id", "login_name", "user_level", "birthday", "gender"]

# (table, operations) -> topic of the captured rows.
CAPTURE_ROUTES = [
    (ORDER_TABLE, ("INSERT",), "order"),
    (LINE_TABLE, ("INSERT",), "detail"),
    (USER_TABLE, ("INSERT", "UPDATE"), "user"),
]


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with the columns the jobs read."""
    return read_table(spark, data_dir, "db_changes", "seq", "ts", "entry_type", "db_name", "table_name", "op", "rows")


def shop_entries(changes: DataFrame, table: str, ops: Sequence[str]) -> DataFrame:
    """Row-data entries of the shop database for one table and operations (pushed to the scan)."""
    return changes.where(
        (F.col("entry_type") == ROW_DATA)
        & (F.col("db_name") == SHOP_DB)
        & (F.col("table_name") == table)
        & F.col("op").isin(*ops)
    )


def exploded_after_images(entries: DataFrame) -> DataFrame:
    """One row per changed row: ``seq``, ``ts``, ``op``, ``row_pos`` (from 0) and ``after``."""
    return entries.select(
        "seq", "ts", "op", "table_name", F.posexplode("rows").alias("row_pos", "row")
    ).select("seq", "ts", "op", "table_name", F.col("row_pos").cast("int").alias("row_pos"), F.col("row.after").alias("after"))


def readable(image: Column) -> Column:
    """Whether no column stands in an image twice; such an image has no certain values."""
    names = F.transform(image, lambda x: x["name"])
    return F.coalesce(F.size(F.array_distinct(names)) == F.size(names), F.lit(False))


def image_fields(after: Column, fields: Sequence[str]) -> list[Column]:
    """Values of ``fields`` from an after image, by column name."""
    image = F.map_from_entries(after)
    return [image.getItem(f).alias(f) for f in fields]


def images(changes: DataFrame, table: str, ops: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """After images of ``table`` as typed text columns plus ``seq``, ``ts``, ``row_pos``.

    Redelivered entries give identical rows; callers that need each image once
    use ``distinct_images``, while latest-per-key selections are unaffected by
    the copies.  Images that name a column twice are left out; the replica load
    quarantines them.
    """
    rows = exploded_after_images(shop_entries(changes, table, ops)).where(readable(F.col("after")))
    return rows.select("seq", "ts", "row_pos", *image_fields(F.col("after"), fields))


def distinct_images(changes: DataFrame, table: str, ops: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Each image once, however often its entry was delivered."""
    return images(changes, table, ops, fields).distinct()


def order_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return images(read_changes(spark, data_dir), ORDER_TABLE, ("INSERT",), ORDER_FIELDS)


def line_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return images(read_changes(spark, data_dir), LINE_TABLE, ("INSERT",), LINE_FIELDS)


def user_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return images(read_changes(spark, data_dir), USER_TABLE, ("INSERT", "UPDATE"), USER_FIELDS)


def captured_entries(changes: DataFrame) -> DataFrame:
    """Kept row changes flattened to JSON: ``seq``, ``row_pos``, ``topic``, ``src_ts``, ``value``.

    Redelivered entries are not removed here; batch runs take distinct rows
    and streams drop repeated ``seq`` values with a watermark.
    """
    route = None
    keep = None
    for table, ops, topic in CAPTURE_ROUTES:
        cond = (F.col("table_name") == table) & F.col("op").isin(*ops)
        route = F.when(cond, F.lit(topic)) if route is None else route.when(cond, F.lit(topic))
        keep = cond if keep is None else keep | cond
    entries = changes.where((F.col("entry_type") == ROW_DATA) & (F.col("db_name") == SHOP_DB) & keep)
    rows = exploded_after_images(entries).where(F.col("after").isNull() | readable(F.col("after"))).withColumn("topic", route)
    return rows.select(
        "seq",
        "row_pos",
        "topic",
        F.col("ts").alias("src_ts"),
        F.to_json(F.map_from_entries(F.col("after"))).alias("value"),
    )


def captured_rows(changes: DataFrame) -> DataFrame:
    """Kept row changes flattened to JSON, one per entry and row position, each ``seq`` once."""
    return captured_entries(changes).distinct()


def capture_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change capture: order, order line and user row changes as JSON per topic."""
    return captured_rows(read_changes(spark, data_dir))


def publish_topics(rows: DataFrame, path: str) -> None:
    """Publish captured or collected rows to one folder per topic.

    Stands in for a broker sink: each row's ``value`` goes to ``path/topic=…``.
    The rows carry their log position, so a rerun overwrites what it wrote.
    """
    rows.write.mode("overwrite").partitionBy("topic").parquet(path)
