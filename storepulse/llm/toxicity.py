"""Score texts for toxicity with averaged subword embeddings.

A passage is the average of the embeddings of its character n-grams, counted in
UTF-8 bytes and hashed to a table, followed by a linear softmax; both are
trained together.  A misspelt insult still shares most n-grams with the known
one.  A text is as toxic as its worst passage, in training too, so one insult
counts as much in a long text as in a short one.  After training, an n-gram's
share of the decision is one number, so a whole text is scored by a few table
lookups a byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from storepulse.llm.hashing import lower_ascii, mix, text_blocks

NGRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 4
#: Labelled texts to learn from, at most; the model has seen enough long before.
TOXIC_ROWS = 1200
CLEAN_ROWS = 2000
EPOCHS = 6
BATCH = 50
#: Words in a passage.
PASSAGE = 5
#: An average moves little with one word; logits are this many times as large.
SHARPNESS = 60.0
#: N-grams that have been pulled less than this in all move slowly, so that chance ones don't decide.
RARE = 0.1

_SPACE = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])
_BYTES = mix(np.arange(256, dtype=np.uint64), 21)


class Model(NamedTuple):
    """What each n-gram bucket adds to the logit of a passage's average, and the logit of an empty text."""

    weights: np.ndarray
    bias: float


def text_ngrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams inside words and across their edges, the passage of each, and each text's first passage."""
    encoded = [(t or "").encode() for t in texts]
    data = lower_ascii(np.frombuffer(b" " + b" ".join(encoded) + b"      ", np.uint8))
    space = _SPACE[data]
    values = np.where(space, np.uint64(1), _BYTES[data])
    starts = np.cumsum([0] + [len(t) + 1 for t in encoded])
    spaces = np.concatenate([[0], np.cumsum(space)])
    # The word that begins after each position, counted over all texts, gives its passage within its text.
    words = np.concatenate([np.cumsum(space[:-1] & ~space[1:]), [0]])
    before = np.concatenate([[0], words[starts[1:] - 1]])
    size = np.maximum(-(-np.diff(before) // PASSAGE), 1)
    first = np.concatenate([[0], np.cumsum(size)])
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    passage = first[text] + np.maximum(words[: len(text)] - before[text] - 1, 0) // PASSAGE
    buckets, places = [], []
    last = len(text)
    for n in NGRAMS:
        at = np.flatnonzero((spaces[n - 1 : n - 1 + last] == spaces[1 : 1 + last]) & ~(space[:last] & space[n - 1 : n - 1 + last]))
        gram = np.full(len(at), n, np.uint64)
        for k in range(n):
            gram = gram * np.uint64(0x9E3779B97F4A7C15) + values[at + k]
        buckets.append((mix(gram) >> np.uint64(40)).astype(np.int32) % BUCKETS)
        places.append(passage[at])
    return np.concatenate(buckets), np.concatenate(places), first


def train(texts: Sequence[str | None], toxic: Sequence[int], share: float, seed: int = 5) -> Model:
    """Learn from texts labelled 0 or 1; ``share`` is how many texts are toxic where the model will be used."""
    if not len(texts):
        return Model(np.zeros(BUCKETS), -3.0)
    rng, labels = np.random.default_rng(seed), np.asarray(toxic, float)
    rows = []
    for text in texts:
        bucket, place, first = text_ngrams([text])
        rows.append((bucket[np.argsort(place, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(place, minlength=first[-1]))])))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, bias = np.stack([-np.ones(DIMENSIONS), np.ones(DIMENSIONS)], 1) * 0.3, np.zeros(2)
    moved, turned = np.full(BUCKETS, RARE**2), 1e-8
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // BATCH)):
            toward = softmax[:, 1] - softmax[:, 0]
            pulls = embeddings @ toward
            bags = []
            for k in batch:
                bucket, ends = rows[k]
                total = np.concatenate([[0], np.cumsum(pulls[bucket])])
                worst = int((np.diff(total[ends]) / np.maximum(np.diff(ends), 1)).argmax())
                bags.append(bucket[ends[worst] : ends[worst + 1]])
            bucket, sizes = np.concatenate(bags), np.array([len(b) for b in bags])
            owner, weight = np.repeat(np.arange(len(batch)), sizes), np.repeat(1 / np.maximum(sizes, 1), sizes)
            average = np.stack([np.bincount(owner, weight * embeddings[bucket, d], len(batch)) for d in range(DIMENSIONS)], 1)
            logits = SHARPNESS * average @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = chance - np.stack([1 - labels[batch], labels[batch]], 1)
            # The errors of the two classes are opposite, so an n-gram moves along one direction.
            pull = np.bincount(bucket, weight * error[owner, 1], BUCKETS)
            touched = np.flatnonzero(pull)
            pull = pull[touched]
            moved[touched] += pull**2
            turn = average.T @ error / len(batch)
            embeddings[touched] -= 0.3 * (pull / np.sqrt(moved[touched]))[:, None] * toward
            turned += float((turn**2).sum())
            softmax -= 0.05 * turn / np.sqrt(turned)
            bias -= 0.05 * error.mean(0)
    held = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    share = min(max(share, 1e-3), 1 - 1e-3)
    prior = np.log(share / (1 - share)) - np.log(held / (1 - held))
    return Model(SHARPNESS * embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0] + prior))


def score_texts(texts: Sequence[str | None], model: Model) -> np.ndarray:
    """Chance of each text to be toxic."""
    bucket, place, first = text_ngrams(texts)
    total, count = np.bincount(place, model.weights[bucket], first[-1]), np.bincount(place, minlength=first[-1])
    worst = np.maximum.reduceat(total / np.maximum(count, 1), first[:-1])
    return 1 / (1 + np.exp(-np.clip(worst + model.bias, -60, 60)))


def _score_rows(model: Model):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 1 << 20):
            yield block.append_column("score", pa.array(score_texts(block.column("text").to_pylist(), model)))

    return rows


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Train on at most ``TOXIC_ROWS`` and ``CLEAN_ROWS`` labelled documents, the first ones by a hash of their id.

    ``labels`` holds the id and ``toxic`` (0 or 1); rows without either teach
    nothing, and no labels at all give a model that calls nothing toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("id")
    chosen = known.where("toxic = 1").orderBy(order, "id").limit(TOXIC_ROWS).union(known.where("toxic = 0").orderBy(order, "id").limit(CLEAN_ROWS))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").orderBy("id", "text").collect()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], share)


def score_toxicity(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to each row, in place of an earlier one; a null or empty text gets the score of no evidence."""
    rest = [c for c in docs.columns if c != "score"]
    others = [F.col(f"`{c}`") for c in rest if c != text_column]
    rows = docs.select(F.struct(*others or [F.lit(0).alias("none")]).alias("row"), F.col(f"`{text_column}`").alias("text"))
    scored = rows.mapInArrow(_score_rows(model), StructType([*rows.schema.fields, StructField("score", DoubleType())]))
    return scored.select(*[F.col("text").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in rest], "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen the labels of every fifth one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs.withColumn("held_out", held_out), fit_toxicity(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
