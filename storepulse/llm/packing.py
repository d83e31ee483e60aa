"""Pack tokenized documents into sequences of fixed length with as little padding as possible.

Every document is cut at multiples of the sequence length.  How many pieces
there are of each length is a small table whatever the corpus, so the filling is
planned on those counts: each plan step takes the longest length left, finds by
subset sums on a bit set the lengths that fill the rest of a sequence best, and
repeats that filling as often as the counts allow.  Pieces then find their place
from their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.hashing import text_blocks
from storepulse.session import cut_lineage

SEQUENCE = 1024
TOKENIZER = "byte_bpe_50k.tiktoken"
#: Groups that the pieces of one length are ranked in.
CELLS = 256
#: How byte-level tokenizers of this family split a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Very long white space up to where ``PIECES`` ends its piece: before its last character if text follows.
LONG_SPACE = re.compile(rf"{SPACE}{{100000,}}(?=\Z|{re.escape(END_OF_TEXT)})|{SPACE}{{99999,}}(?={SPACE})")


def load_encoder(path: str):
    """The encoder of a rank file: a line for each token, its bytes in base 64 and its id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode_text(encoder, text: str) -> np.ndarray:
    """The ids of a text.  The encoder's pattern fails on about a million white-space characters in a row, so such runs are then encoded apart."""
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            parts += [encoder.encode_to_numpy(text[at : run.start()], allowed_special="all"), np.array(encoder._encode_single_piece(run.group()), np.uint32)]
            at = run.end()
        return np.concatenate([*parts, encoder.encode_to_numpy(text[at:], allowed_special="all")])


_encoders: dict = {}


def _piece_rows(path: str, sequence: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(path) or _encoders.setdefault(path, load_encoder(path))
        for block in text_blocks(batches, "text"):
            row, start, length, crc, total = [], [], [], [], []
            for k, text in enumerate(block.column("text").to_pylist()):
                ids = (encode_text(encoder, text).astype("<u4").tobytes() if text else b"") + b"\0\0\0\0"
                n = len(ids) // 4
                for at in range(0, n, sequence):
                    row.append(k)
                    start.append(at)
                    length.append(min(sequence, n - at))
                    crc.append(zlib.crc32(ids[4 * at : 4 * (at + sequence)]))
                    total.append(n)
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                names=["id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return rows


def best_filling(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` as far as possible."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        left, k = min(counts[length], room // length), 1
        while left:
            k = min(k, left)
            steps.append((length, k, reach))
            reach |= (reach << (k * length)) & mask
            left, k = left - k, 2 * k
        if reach >> room & 1:
            break
    at, taken = reach.bit_length() - 1, {}
    for length, k, before in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + k
            at -= k * length
    return taken


def plan_sequences(counts: Mapping[int, int], sequence: int) -> np.ndarray:
    """Rows (length, first rank, pieces a sequence, first sequence, offset), by length and rank.

    The number of rows depends on ``sequence`` alone, not on how many pieces there are.
    """
    left, used, plan, made = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(left, reverse=True):
        while left[longest]:
            left[longest] -= 1
            filling = best_filling(left, sequence - longest)
            left[longest] += 1
            filling[longest] = filling.get(longest, 0) + 1
            times = min(left[x] // n for x, n in filling.items())
            offset = 0
            for length, n in filling.items():
                plan.append((length, used[length], n, made, offset))
                used[length] += times * n
                left[length] -= times * n
                offset += n * length
            made += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _placed(plan: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
                names=[*names, "sequence_id", "offset"],
            )

    return rows


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Cut documents into pieces and give each its place in a sequence of at most ``sequence`` tokens.

    A document is its text's ids and a closing id 0; a null or empty text is
    that id alone.  Returns per piece the id, ``start`` and ``length`` in the
    document, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Repeated rows and ids are packed like any others.  ``tokenizer`` is a
    rank file that every executor can open; by default one in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    fields = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = cut_lineage(texts.mapInArrow(_piece_rows(path, sequence), fields))

    # A length may be very common: its pieces are counted off in cells, each after those before it.
    dealt = pieces.withColumn("cell", F.pmod(F.xxhash64("id", "start"), F.lit(CELLS)).cast("int"))
    cells = dealt.groupBy("length", "cell").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = cells.select("length", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "cell").orderBy("id", "start", "ids_crc32", "doc_tokens")
    ranked = dealt.withColumn("place", F.row_number().over(order)).join(firsts, ["length", "cell"])
    ranked = ranked.select("id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first") + F.col("place") - 1).alias("rank"))
    return ranked.mapInArrow(_placed(plan_sequences(counts, sequence)), f"{fields}, sequence_id long, offset long").withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
