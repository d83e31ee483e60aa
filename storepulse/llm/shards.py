"""Deal rows to shards on a consistent-hash ring whose shards have a fixed capacity.

Keys hash to cells of a ring on which every shard has many virtual nodes.  A
cell's keys go to the next shard clockwise; those that find it full go on to the
next one.  Capacities add up to the number of rows, so shard sizes differ by one
row at most, and only the overflow leaves its first shard.  The walk needs just
the number of rows in each cell, a table of fixed size.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
CELLS = 4096
VIRTUAL_NODES = 64


def ring_order(shards: int, cells: int = CELLS, virtual_nodes: int = VIRTUAL_NODES) -> list[list[int]]:
    """For each cell, all shards in the order in which a clockwise walk from it meets them."""
    nodes = sorted((zlib.crc32(f"shard {s} node {v}".encode()) % cells, s) for s in range(shards) for v in range(virtual_nodes))
    orders, at = [], 0
    for cell in range(cells):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        orders.append(list(dict.fromkeys(s for _, s in nodes[at:] + nodes[:at])))
    return orders


def deal_cells(counts: Mapping[int, int], shards: int, cells: int = CELLS) -> list[dict[str, int]]:
    """Which rows of each cell, by rank, go to which shard and slot."""
    total, orders = sum(counts.values()), ring_order(shards, cells)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, given, parts = [0] * shards, dict.fromkeys(counts, 0), []
    for turn in range(shards):
        for cell in sorted(counts):
            shard = orders[cell][turn]
            take = min(counts[cell] - given[cell], room[shard] - filled[shard])
            if take:
                parts.append({"cell": cell, "low": given[cell], "high": given[cell] + take, "shard": shard, "slot": filled[shard]})
                given[cell] += take
                filled[shard] += take
    return parts


def assign_shards(rows: DataFrame, key_column: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0) to every row, in
    place of earlier columns so named.

    Rows with equal or null keys share a cell and are told apart by their other
    columns; they too spread over shards once one is full.  No rows give no rows.
    """
    given = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in given]).alias("row"), F.col(key_column).alias("key")).withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["n"] for r in keyed.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    # At most one part for each cell and shard; most cells have a single one.
    parts = rows.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(deal_cells(counts, shards))), "array<struct<cell:int,low:long,high:long,shard:int,slot:long>>"))
    )
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("key", "row")) - 1)
    placed = ranked.join(F.broadcast(parts), "cell").where("rank >= low and rank < high")
    return placed.select(*[F.col("row").getField(c).alias(c) for c in given], "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equally many rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
    )
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
