"""Find near-duplicate texts: sketches propose, full shingle sets decide.

A text's sketch has one bin per coordinate.  Each round places every shingle in
a hashed bin with a hashed value; the second half of the rounds fills one fixed
bin each, so that no bin stays empty, and a text is done once its bins are full.
Two sketches agree on a coordinate as often as the two sets overlap.  Texts that
agree on a whole band of coordinates form a candidate group, and within it every
pair is decided on the full sets, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.components import connected_components
from storepulse.llm.hashing import mix, shingle_sets, text_blocks
from storepulse.session import cut_lineage

BANDS = 32
#: Chance that a pair just at the threshold shares no band.
MISSED = 1e-5
#: Texts in a block; every two blocks of a group are compared in one call.
BLOCK = 64
_EMPTY = np.uint64(2**64 - 1)


def band_rows(percent: int, bands: int = BANDS, missed: float = MISSED) -> int:
    """Most coordinates a band can have so that a pair at ``percent`` similarity is missed at most that often."""
    return max(1, int(math.log(1 - missed ** (1 / bands)) / math.log(percent / 100))) if percent < 100 else 8


def sketch_sets(values: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set; an empty set's row stays at the largest value."""
    n = len(offsets) - 1
    sketch = np.full((n, size), _EMPTY)
    flat = sketch.reshape(-1)
    owner, x = np.repeat(np.arange(n), np.diff(offsets)), values
    for turn in range(2 * size):
        h = mix(x, 11 + turn)
        at = ((h >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32) if turn < size else np.uint64(turn - size)
        np.minimum.at(flat, owner * size + at.astype(np.int64), np.uint64(turn << 32) | (h & np.uint64(0xFFFFFFFF)))
        left = np.flatnonzero(np.bincount(owner, minlength=n))
        filled = np.zeros(n, bool)
        filled[left] = (sketch[left] != _EMPTY).all(axis=1)
        more = ~filled[owner]
        if not more.any():
            break
        owner, x = owner[more], x[more]
    return sketch


def _sketch_rows(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            values, offsets = shingle_sets(block.column("text"), width)
            sketch = sketch_sets(values, offsets, bands * rows).reshape(-1, bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), sketch.shape[:2])
            for k in range(rows):
                keys = mix(keys + sketch[:, :, k], k)
            digests = []
            for seed in (1, 2):
                total = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(mix(values, seed), out=total[1:])
                digests.append(pa.array((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(np.diff(offsets).astype(np.int64)), *digests, lists], names=["id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _set_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            values, offsets = shingle_sets(block.column("text"), width)
            names = [n for n in block.schema.names if n != "text"]
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in names), lists], names=[*names, "shingles"])

    return run


def common_counts(values: np.ndarray, owner: np.ndarray, n: int, width: int = 8192) -> np.ndarray:
    """How many values each two of ``n`` sets share, from matrix products over ``width`` values at a time."""
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    kept = count > 1
    column, owner = (np.cumsum(kept) - 1)[column[kept[column]]], owner[kept[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((n, n))
    for low in range(0, int(kept.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        there = np.zeros((n, width), np.float32)
        there[owner[a:b], column[a:b] - low] = 1
        shared += there @ there.T
    return shared


def _confirm(percent: int):
    """Link each text of two blocks with the smallest one that confirmed links reach inside them."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = table["shingles"].combine_chunks().take(pa.array(order))
        ids, size, n = ids[order], sets.value_lengths().to_numpy().astype(np.int64), len(ids)
        shared = common_counts(sets.flatten().to_numpy(), np.repeat(np.arange(n), size), n)
        linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        np.fill_diagonal(linked, True)
        low = np.arange(n)
        while True:
            now = np.where(linked, low[None, :], n).min(axis=1)
            if (now == low).all():
                break
            low = now
        return pa.table({"src": pa.array(ids, pa.int64()), "dst": pa.array(ids[low], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of lower-case ``width``-word shingles overlap by ``percent`` of their union or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own).
    Ids are whole numbers.  A text without words, or null, is linked with
    nothing.  Rows that repeat an id count as one document; a row without an id
    is linked with nothing and kept, without a component.
    """
    rows = band_rows(percent)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch_rows(width, BANDS, rows), "id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    usable = sketches.where("n_shingles > 0 and id is not null")

    # Equal sets first: one text stands for all its copies from here on.
    classes = usable.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    firsts = usable.join(classes, ["set_a", "set_b"]).where("id = first").select("id", F.explode("bands").alias("band")).distinct()
    buckets = firsts.groupBy("band").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected_components(firsts.join(buckets, "band").select(F.col("id").alias("src"), F.col("low").alias("dst")))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    sets = texts.join(members, "id").mapInArrow(_set_rows(width), "id long, component long, blocks int, block int, shingles array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = sets.select("id", "component", "block", "shingles", other).select("id", "shingles", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    links = cells.groupBy("component", "one", "two").applyInArrow(_confirm(percent), "src long, dst long")

    reached = classes.join(connected_components(links), F.col("first") == F.col("node"), "left").select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    named = sketches.withColumn("linked", F.expr("n_shingles > 0 and id is not null")).join(reached.withColumn("linked", F.lit(True)), ["set_a", "set_b", "linked"], "left")
    component = F.coalesce("component", "id")
    return named.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, width=3, percent=85)
