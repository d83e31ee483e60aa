"""Keyed upsert into a partitioned Parquet table.

Each call merges a batch into the table: for every key the row kept is the
first (or last) by an ordering, so merging is idempotent and independent of
arrival order; replaying a batch changes nothing.  Only partitions the batch
touches are read and rewritten.  The merged partitions are first written to
a staging folder (a table cannot be overwritten while it is read), then
swapped in with dynamic partition overwrite, and the staging folder this call
made is removed.

A key must never move between partitions: tables partition by a value fixed
at insert (a day) or by a hash bucket of the key (``key_bucket``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.operators.dedup import first_per_key, last_per_key
from storepulse.session import hadoop_delete, hadoop_exists, hadoop_names, work_dir

DEFAULT_BUCKETS = 64
#: Micro-batches after which a stream table is compacted.
COMPACT_EVERY = 50
#: Versions that are kept of a small stream table, which each micro-batch writes anew.
VERSIONS = 10


def key_bucket(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """A stable hash bucket of the key, for tables whose key has no natural partition."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_upserted(spark, table_path: str, schema) -> DataFrame:
    """Read an upserted table with its own schema (no partition type guessing)."""
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())


def merge_partitions(batch: DataFrame, table_path: str, partition_col: str, merge: Callable[[DataFrame], DataFrame]) -> int:
    """Put ``merge`` of the stored and the new rows in place of every partition that ``batch`` touches; returns their number.

    ``batch`` has the table's columns.  It is written down first, so that its plan
    runs once.  A partition of which ``merge`` leaves nothing is emptied.  Stopped
    halfway, the same call can run again.
    """
    spark, staging_path = batch.sparkSession, work_dir(batch.sparkSession, "upsert-staging")
    batch.write.parquet(f"{staging_path}/batch")
    rows = spark.read.schema(batch.schema).parquet(f"{staging_path}/batch")
    touched = rows.select(partition_col).distinct()
    if hadoop_exists(spark, table_path):
        rows = read_upserted(spark, table_path, batch.schema).join(touched, partition_col, "left_semi").select(*batch.columns).unionByName(rows)
    # Rows of a partition go to few files; adaptive execution splits a partition that is very large.
    merged = merge(rows).hint("rebalance", F.col(partition_col))
    merged.write.partitionBy(partition_col).parquet(f"{staging_path}/merged")
    staged = read_upserted(spark, f"{staging_path}/merged", merged.schema)
    staged.hint("rebalance", F.col(partition_col)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table_path)
    names = {r[0] for r in touched.collect()}
    for name in names - {r[0] for r in staged.select(partition_col).distinct().collect()}:
        emptied = f"{table_path}/{partition_col}={name}"
        if hadoop_exists(spark, emptied):
            staged.drop(partition_col).where("false").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(emptied)
    hadoop_delete(spark, staging_path)
    return len(names)


def upsert(
    batch: DataFrame,
    table_path: str,
    keys: Sequence[str],
    order: Sequence[str],
    partition_col: str,
    keep: str = "last",
) -> int:
    """Merge ``batch`` into the table at ``table_path``; returns the number of touched partitions.

    ``keep`` is ``last`` (largest ``order`` wins) or ``first`` (smallest wins).
    """
    pick = last_per_key if keep == "last" else first_per_key
    return merge_partitions(pick(batch, keys, order), table_path, partition_col, lambda rows: pick(rows, keys, order))


def append_batch(batch: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of a log that is kept as a whole, such as rejects.

    A batch replayed after a failure has the same id and data and rewrites the
    same folder, so nothing is added twice.
    """
    batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def store_batch(batch: DataFrame, table_path: str, batch_id: int, keys: Sequence[str], order: Sequence[str], keep: str = "last", compact_every: int = COMPACT_EVERY) -> None:
    """Add one micro-batch's rows to a keyed stream table: a base with one row per key, and a short tail of batches.

    A batch writes only its own rows.  Every ``compact_every`` batches base and
    tail become a new base.  Two bases take turns, and the tail has room for twice
    the batches between them, so a base that was left unfinished is ignored and
    made again, replaced rows leave storage, and the number of files to read stays
    level.  Batch ids must go on rising: a stream with a new checkpoint needs a
    new table.
    """
    slots = 2 * compact_every
    _write_slot(batch, f"{table_path}/tail/{batch_id % slots}", batch_id)
    if (batch_id + 1) % compact_every == 0:
        rows = _latest(batch.sparkSession, table_path, batch.schema, keys, order, keep, batch_id)
        _write_slot(rows, f"{table_path}/base/{(batch_id + 1) // compact_every % 2}", batch_id)


def _write_slot(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn("upto", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("upto").parquet(path)


def _slots(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Last batch id and folder of each slot that was written to its end and holds rows."""
    found = []
    for slot in hadoop_names(spark, path):
        names = hadoop_names(spark, f"{path}/{slot}")
        if "_SUCCESS" in names:
            found += [(int(n[len("upto=") :]), f"{path}/{slot}/{n}") for n in names if n.startswith("upto=")]
    return sorted(found)


def table_parts(spark: SparkSession, table_path: str, before: int | None = None, tail_before: int | None = None) -> list[str]:
    """Folders that hold a stream table now: its newest base, without one made at batch ``before``, and the tail behind it, up to ``tail_before``."""
    bases = [b for b in _slots(spark, f"{table_path}/base") if before is None or b[0] < before]
    upto, parts = (bases[-1][0], [bases[-1][1]]) if bases else (-1, [])
    return parts + [path for batch_id, path in _slots(spark, f"{table_path}/tail") if batch_id > upto and (tail_before is None or batch_id < tail_before)]


def _latest(spark: SparkSession, table_path: str, schema: StructType, keys: Sequence[str], order: Sequence[str], keep: str, before: int | None, tail_before: int | None = None) -> DataFrame:
    parts = table_parts(spark, table_path, before, tail_before)
    rows = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
    return (last_per_key if keep == "last" else first_per_key)(rows, keys, order)


def read_latest(
    spark: SparkSession, table_path: str, schema: StructType | str, keys: Sequence[str], order: Sequence[str], keep: str = "last", before: int | None = None
) -> DataFrame:
    """The rows of a keyed stream table, or those from before micro-batch ``before``: per key the first or last one by ``order``.

    The choice combines before the shuffle and does not depend on batch order.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return _latest(spark, table_path, struct, keys, order, keep, before, before)


def read_batch(spark: SparkSession, table_path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that one of the latest micro-batches added to a keyed stream table."""
    found = [path for at, path in _slots(spark, f"{table_path}/tail") if at == batch_id]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def store_version(rows: DataFrame, table_path: str, batch_id: int, versions: int = VERSIONS) -> None:
    """Write a small stream table anew, as it is after micro-batch ``batch_id``; ``versions`` folders take turns.

    A reader has that many micro-batches' time to finish before its files are replaced.
    """
    _write_slot(rows, f"{table_path}/{batch_id % versions}", batch_id)


def read_version(spark: SparkSession, table_path: str, schema: str, before: int | None = None) -> DataFrame:
    """A stream table's newest complete version, or the newest from before micro-batch ``before``; empty if there is none."""
    found = [path for batch_id, path in _slots(spark, table_path) if before is None or batch_id < before]
    return spark.read.schema(schema).parquet(found[-1]) if found else spark.createDataFrame([], schema)
