"""Remove passages that occur more than once, wherever they stand.

Seed and extend, without comparing texts pair by pair.  Of the short word
sequences inside every window the one with the smallest hash is the window's
anchor, so equal windows have equal anchors at equal places.  Documents meet on
anchors; an anchor's surroundings, stretched both ways as far as its windows
reach, are then compared as a whole, and window by window only where they
differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.llm.hashing import find_words, hash_runs, hash_words, mix, running_total, text_blocks, text_bytes
from storepulse.session import cut_lineage

WINDOW = 35
ANCHOR = 8
#: Compressed texts that are worked on at once.
PACKED_BYTES = 1 << 20


def find_anchors(words: np.ndarray, at: np.ndarray, window: int, anchor: int):
    """For each run of windows with one anchor: text, first window, number of windows, anchor hash, hash of all its words."""
    n = np.diff(at)
    count = np.maximum(n - window + 1, 0)
    text = np.repeat(np.arange(len(n)), count)
    first = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(at[:-1], count)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    total = running_total(words)
    grams = np.arange(len(words) - anchor + 1)
    gram = hash_runs(total, grams, grams + anchor)
    inside = window - anchor + 1
    chosen = np.lib.stride_tricks.sliding_window_view(gram, inside).argmin(axis=1)[first] + first
    new = np.ones(len(first), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    runs = np.diff(np.append(begin, len(first)))
    start = first[begin]
    place = (chosen[begin] - start).astype(np.uint64)
    around = mix(hash_runs(total, start, start + runs + window - 1) + place, 5)
    return text[begin], start - at[:-1][text[begin]], runs, gram[chosen[begin]], around


def _anchor_rows(window: int, anchor: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            data, offsets = text_bytes(block.column("text"))
            starts, ends, at = find_words(data, offsets)
            text, start, runs, gram, around = find_anchors(hash_words(data, starts, ends), at, window, anchor)
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(text)), block.column("text_key").take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(runs.astype(np.int32)), pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))],
                names=["id", "text_key", "start", "windows", "anchor", "around"],
            )

    return rows


def _window_rows(window: int):
    """A row for each window of the listed runs, with two hashes of its words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", PACKED_BYTES):
            data, offsets = text_bytes(pa.array(_unpack(block.column("text")), pa.binary()))
            starts, ends, at = find_words(data, offsets)
            runs = block.column("runs")
            places = runs.flatten()
            owner = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            begin, count = (places.field(k).to_numpy().astype(np.int64) for k in ("start", "windows"))
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text = np.repeat(owner, count)
            start = np.repeat(begin, count) + within
            first = start + at[:-1][text]
            words = hash_words(data, starts, ends)
            hashes = [hash_runs(running_total(mix(words, seed)), first, first + window) for seed in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(text)), block.column("text_key").take(pa.array(text)), pa.array(start.astype(np.int32)), *(pa.array(h.view(np.int64)) for h in hashes)],
                names=["id", "text_key", "start", "hash_a", "hash_b"],
            )

    return rows


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", 3)
    for block in text_blocks(batches, "text"):
        texts = [None if t is None else len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in block.column("text").cast(pa.binary()).to_pylist()]
        at = block.schema.get_field_index("text")
        yield block.set_column(at, "text", pa.array(texts, pa.binary()))


def _unpack(packed: pa.Array) -> list[bytes | None]:
    codec = pa.Codec("zstd")
    return [None if p is None else codec.decompress(p[8:], int.from_bytes(p[:8], "little"), asbytes=True) for p in packed.to_pylist()]


def _cut_texts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", PACKED_BYTES):
            texts, kept, words, removed = _unpack(block.column("text")), [], [], []
            for text, spans in zip(texts, block.column("spans"), strict=True):
                parts = (text or b"").split()
                words.append(len(parts))
                if spans.is_valid:
                    start, count = (spans.values.field(k).to_numpy() for k in ("start", "windows"))
                    edges = np.bincount(start, minlength=len(parts) + 1) - np.bincount(start + count + window - 1, minlength=len(parts) + 1)
                    parts = [parts[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                removed.append(words[-1] - len(parts))
                kept.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), *(pa.array(x, pa.binary()).cast(pa.string()) for x in (texts, kept)), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), block.column("others")],
                names=["id", "text", "kept_text", "n_words", "n_removed", "others"],
            )

    return run


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which starts anywhere else too.

    Words are what stands between ASCII white space, compared as they are.
    Every copy of a passage goes, the first one too, and a passage repeated
    within one text counts.  Adds ``kept_text`` (the words left, joined by one
    space), ``n_words`` and ``n_removed``, in place of earlier columns so named.  A null or short text has nothing to remove;
    rows that repeat an id are told apart by their text, and whole repeated
    rows are copies of each other.
    """
    given = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]
    others = [c for c in given if c not in (id_column, text_column)]
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.hash(text_column).alias("text_key"),
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("others") if others else F.lit(None).cast("int").alias("others"),
    )
    id_type, others_type = texts.schema["id"].dataType.simpleString(), texts.schema["others"].dataType
    key = f"id {id_type}, text_key int not null, start int"
    found = texts.select("id", "text", "text_key").mapInArrow(_anchor_rows(window, anchor), f"{key}, windows int, anchor long, around long")

    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("differ")).where("n > 1")
    seeds = cut_lineage(found.join(anchors.drop("n"), "anchor"))
    alike = seeds.where("not differ").select("id", "text_key", "start", "windows")

    # Where an anchor's surroundings differ, whole copies are settled, and one of each goes on to be compared window by window.
    unlike = seeds.where("differ").withColumn("place", F.xxhash64("id", "text_key", "start"))
    contexts = unlike.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min("place").alias("first"))
    unlike = unlike.join(contexts, ["anchor", "around"])
    copied = unlike.where("copies > 1").select("id", "text_key", "start", "windows")
    runs = unlike.where("place = first").groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    # Both joins ask for the same columns, so that they share one shuffled and compressed copy of the texts.
    packed = texts.mapInArrow(_pack, StructType.fromDDL(f"id {id_type}, text binary, text_key int not null").add("others", others_type))
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["text_key"] == b["text_key"])
    windows = packed.join(runs, same(packed, runs)).select(packed["id"], packed["text_key"], "text", "others", "runs").mapInArrow(_window_rows(window), f"{key}, hash_a long, hash_b long")
    again = windows.groupBy("hash_a", "hash_b").agg(F.count("*").alias("n")).where("n > 1")
    single = windows.join(again, ["hash_a", "hash_b"]).select("id", "text_key", "start", F.lit(1).alias("windows"))

    spans = alike.union(copied).union(single).groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    marked = packed.join(spans, same(packed, spans), "left").select(packed["id"], "text", "others", "spans")
    cut = marked.mapInArrow(_cut_texts(window), StructType.fromDDL(f"id {id_type}, text string, kept_text string, n_words long, n_removed long").add("others", others_type))
    return cut.select(
        *[F.col("id").alias(c) if c == id_column else F.col("text").alias(c) if c == text_column else F.col("others").getField(c).alias(c) for c in given],
        "kept_text", "n_words", "n_removed",
    )


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many words lie in passages found elsewhere, and a digest of the text without them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
