"""Find near-duplicate vectors through binary codes.

Iterative quantisation learns the rotation after which a vector's signs say most
about it, so that near vectors differ in few bits.  A code has eight parts, and
every two parts index a table: vectors that agree on them meet there and are
compared with their original components.  A pair that meets in several tables
counts in the first one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.components import connected_components
from storepulse.session import cut_lineage

#: Vectors that the rotation is learnt from, at most.
SAMPLE = 10_000
PARTS = 8
TABLES = list(combinations(range(PARTS), 2))
#: Vectors in a block; large buckets are compared two blocks at a time.
BLOCK = 512


def learn_rotation(sample: np.ndarray, turns: int = 30, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation for 64-bit codes (or as many bits as there are components, in whole parts)."""
    centre = sample.mean(0)
    _, directions = np.linalg.eigh(np.cov((sample - centre).T).reshape(sample.shape[1], -1) + 1e-12 * np.eye(sample.shape[1]))
    directions = directions[:, ::-1][:, :64]
    flat = (sample - centre) @ directions
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(flat.shape[1],) * 2))
    for _ in range(turns):
        u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return centre, directions @ turn


def code_parts(unit: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Eight numbers a vector, each from an eighth of its bits."""
    bits = (unit - centre) @ rotation >= 0
    return np.stack([part @ (1 << np.arange(part.shape[1])) for part in np.array_split(bits, PARTS, axis=1)], 1).astype(np.int64)


def _unit(vectors: pa.Array) -> np.ndarray:
    raw = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _key_rows(centre: np.ndarray, rotation: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = code_parts(_unit(batch.column("vector")), centre, rotation)
                keys = np.stack([(t << 16) | (parts[:, a] << 8) | parts[:, b] for t, (a, b) in enumerate(TABLES)], 1)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, len(TABLES), dtype=np.int32), keys.reshape(-1))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])

    return rows


def _compare(centre: np.ndarray, rotation: np.ndarray, cosine: float):
    """Links within each cell of rows sorted by cell: how many a vector has, and the smallest id they reach."""

    def links(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, weight, cell, block, one, two, key = (batch.column(c).to_numpy() for c in ("id", "copies", "cell", "block", "one", "two", "key"))
        unit = _unit(batch.column("vector"))
        parts = code_parts(unit, centre, rotation)
        first, second = np.array(TABLES).T
        left, right = [], []
        here = np.arange(len(ids) - 1)
        step = 1
        while len(here := here[here + step < len(ids)]) and len(here := here[cell[here] == cell[here + step]]):
            for at in np.array_split(here, len(here) // 20_000 + 1):
                other = at + step
                near = np.einsum("ij,ij->i", unit[at], unit[other]) >= cosine
                at, other = at[near], other[near]
                # Only across the two blocks of a cell, and only in the first table where both meet.
                own = (one[at] == two[at]) | (block[at] != block[other])
                same = parts[at] == parts[other]
                lowest = same.argmax(1)
                same[np.arange(len(at)), lowest] = False
                table = key[at] >> 16
                own &= (first[table] == lowest) & (second[table] == same.argmax(1))
                left.append(at[own])
                right.append(other[own])
            step += 1
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
        count = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
        low = ids.copy()
        while len(a):
            before = low.copy()
            np.minimum.at(low, a, before[b])
            np.minimum.at(low, b, before[a])
            if (low == before).all():
                break
        found = np.flatnonzero(count)
        return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(count[found].astype(np.int64)), pa.array(low[found])], names=["id", "links", "low"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            cells = batch.column("cell").to_numpy()
            whole = int(np.searchsorted(cells, cells[-1]))
            if whole:
                yield links(batch.slice(0, whole))
            held = batch.slice(whole)
        if held is not None:
            yield links(held)

    return rows


def _near_of_one_length(usable: DataFrame, cosine: float) -> DataFrame:
    """Links and groups of vectors that all have the same number of components."""
    # Equal vectors are compared once and counted as often as they occur.
    classes = cut_lineage(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sample = classes.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas().sort_values("id")
    centre, rotation = learn_rotation(_unit(pa.array(sample["vector"].tolist(), pa.list_(pa.float64()))))

    kind = classes.schema["vector"].dataType.simpleString()
    keyed = classes.select("id", "copies", "vector").mapInArrow(_key_rows(centre, rotation), f"id long, copies long, vector {kind}, keys array<long>")
    keyed = keyed.select("id", "copies", "vector", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = keyed.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    cells = dealt.select("id", "copies", "vector", "key", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = cells.select("id", "copies", "vector", "key", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    cells = cells.withColumn("cell", F.xxhash64("key", "one", "two")).repartition("cell").sortWithinPartitions("cell")
    found = cut_lineage(cells.mapInArrow(_compare(centre, rotation, cosine), "id long, links long, low long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("low").alias("dst")))
    named = classes.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return usable.join(named, "vector").select("id", "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, and group what is linked.

    Returns one row per input row: the id (a whole number), ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept``.  Vectors that are null, empty or zero, or hold a null or
    non-finite component, link with nothing.  Vectors of different lengths aren't
    compared; each length is searched on its own.  No pair below the threshold is
    linked; a pair just above it can be missed if its codes agree on fewer than two
    parts.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    fine = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    size = F.size("vector")
    lengths = sorted(r["n"] for r in rows.where(fine).groupBy(size.alias("n")).count().where("count > 1").collect())
    rest = rows.where(~F.coalesce(fine & size.isin(lengths), F.lit(False)))
    found = rest.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    for n in lengths:
        found = _near_of_one_length(rows.where(fine & (size == n)), cosine).union(found)
    return found.withColumnRenamed("id", id_column)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
