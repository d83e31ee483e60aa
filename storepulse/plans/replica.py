"""A copy of the shop database's tables as they stand now, kept from its change log.

Each table is a folder of its own, split by a hash of the row id.  A load applies
the entries behind the last applied log position and rewrites only the parts they
touch, without the rows that they replaced or deleted.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.orders import mask_phone
from storepulse.operators.dedup import last_per_key
from storepulse.operators.upsert import key_bucket, merge_partitions
from storepulse.plans.changes import ORDER_TABLE, ROW_DATA, SHOP_DB, read_changes, readable
from storepulse.session import hadoop_delete, hadoop_exists, shared_folder

OPERATIONS = ("INSERT", "UPDATE", "DELETE")
REASON_NO_ID = "no_id"
REASON_REPEATED_COLUMN = "repeated_column"
STORED = "table_name string, bucket int, id string, image map<string,string>, seq bigint, row_pos int, ts timestamp"


def _id(image: Column) -> Column:
    return F.try_element_at(F.filter(image, lambda x: x["name"] == "id"), F.lit(1))["value"]


def changed_rows(changes: DataFrame) -> DataFrame:
    """One row per changed row of the shop's tables: its ids before and after, its image, and a ``reason`` if it can't be applied."""
    entries = changes.where((F.col("entry_type") == ROW_DATA) & (F.col("db_name") == SHOP_DB) & F.col("table_name").isNotNull() & F.col("op").isin(*OPERATIONS))
    rows = entries.select("seq", "ts", "table_name", "op", F.posexplode("rows").alias("row_pos", "row"))
    deleted = F.col("op") == "DELETE"
    source = F.when(deleted, F.col("row.before")).otherwise(F.col("row.after"))
    rows = rows.select("seq", "ts", "table_name", "row_pos", deleted.alias("deleted"), F.when(~deleted, _id(F.col("row.before"))).alias("old_id"), source.alias("source"), _id(source).alias("id"))
    masked = F.transform("source", lambda x: F.struct(x["name"], F.when((F.col("table_name") == ORDER_TABLE) & (x["name"] == "consignee_tel"), mask_phone(x["value"])).otherwise(x["value"])))
    whole = readable(F.col("source"))
    reason = F.when(F.col("id").isNull(), REASON_NO_ID).when(~F.col("deleted") & ~whole, REASON_REPEATED_COLUMN)
    image = F.when(~F.col("deleted") & whole & F.col("id").isNotNull(), F.map_from_entries(masked))
    return rows.select("seq", "ts", "table_name", "row_pos", "old_id", "id", image.alias("image"), reason.alias("reason"))


def row_states(changed: DataFrame) -> DataFrame:
    """The last state that changes leave each row id in; a null ``image`` says that the row is gone.

    An update that gives a row another id also removes the one it had.
    """
    put = F.struct(F.col("id"), F.col("image"))
    moved = F.when(F.col("old_id") != F.col("id"), F.struct(F.col("old_id").alias("id"), F.lit(None).cast("map<string,string>").alias("image")))
    usable = changed.where(F.col("reason").isNull())
    states = usable.select("table_name", "seq", "row_pos", "ts", F.explode(F.filter(F.array(put, moved), lambda x: x.isNotNull())).alias("s"))
    return last_per_key(states.select("table_name", "s.id", "s.image", "seq", "row_pos", "ts"), ["table_name", "id"], ["seq", "row_pos"])


def apply_changes(changes: DataFrame, path: str) -> int:
    """Bring the replica at ``path`` up to the end of ``changes``; returns the position reached.

    Entries up to the last applied position are skipped, so a second load of the
    same entries changes nothing.  A load that was stopped runs again from the same
    position.  Rows that can't be applied go to ``path``/quarantine.
    """
    spark, applied = changes.sparkSession, f"{path}/applied"
    done = spark.read.parquet(applied).agg(F.max("seq")).first()[0] if hadoop_exists(spark, applied) else None
    new = changes.where(F.col("seq") > done) if done is not None else changes
    reached = new.agg(F.max("seq")).first()[0]
    if reached is None:
        return done
    changed = changed_rows(new)
    rejects = changed.where(F.col("reason").isNotNull()).select("seq", "row_pos", "ts", "table_name", "reason").distinct()
    rejects.write.mode("overwrite").parquet(f"{path}/quarantine/after={'start' if done is None else done}")

    staged = f"{shared_folder(spark)}/replica-{uuid.uuid4().hex}"
    row_states(changed).withColumn("bucket", key_bucket(["id"])).write.partitionBy("table_name").parquet(staged)
    states = spark.read.schema(STORED).parquet(staged)
    for (table,) in states.select("table_name").distinct().collect():
        rows = states.where(F.col("table_name") == table).drop("table_name")
        merge_partitions(rows, f"{path}/tables/table_name={quote(table, safe='')}", "bucket", lambda r: last_per_key(r, ["id"], ["seq", "row_pos"]).where("image is not null"))
    hadoop_delete(spark, staged)
    spark.createDataFrame([(reached,)], "seq bigint").coalesce(1).write.mode("append").parquet(applied)
    return reached


def read_replica(spark: SparkSession, path: str) -> DataFrame:
    """All rows of all tables of a replica; filter by ``table_name`` to read one table only."""
    tables = f"{path}/tables"
    stored = spark.read.schema(STORED).parquet(tables) if hadoop_exists(spark, tables) else spark.createDataFrame([], STORED)
    return stored.select("table_name", "id", "image", "seq", "ts")


def shop_tables_replica(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the change log into the replica at ``path``, by default a new one, and return its rows."""
    path = path or f"{shared_folder(spark)}/shop-{uuid.uuid4().hex}"
    apply_changes(read_changes(spark, data_dir), path)
    return read_replica(spark, path)
