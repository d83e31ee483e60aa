"""Turn raw documents into packed training sequences, one stage after the other.

Each stage reads what the one before it has written, so a stage that fails or
loses executors starts again from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.decontamination import benchmark_overlap
from storepulse.llm.near_duplicates import near_duplicates
from storepulse.llm.packing import pack_documents
from storepulse.llm.repeated_passages import remove_repeats
from storepulse.llm.toxicity import fit_toxicity, score_toxicity
from storepulse.session import cut_lineage, shared_folder


def _wrapped(docs: DataFrame) -> DataFrame:
    """Id, text and the other columns in one, so that an operator's new columns can't clash with the documents' own."""
    return docs.select("doc_id", "text", F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("row"))


def _unwrapped(wrapped: DataFrame, columns: list[str]) -> DataFrame:
    return wrapped.select(*[F.col(c) if c == "text" else F.col("row").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unwrapped(score_toxicity(_wrapped(docs), model).where("score < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id; rows without an id come last.

    Rows are told apart by a hash of id and text, so repeated ids and missing
    ones are grouped by their texts too.  A text without words is no copy.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"])
    rows = docs.select(key.alias("key"), "doc_id", "text")
    ids = rows.groupBy("key").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    groups = near_duplicates(rows, "key").select("key", "component_id", (F.col("n_shingles") > 0).alias("worded")).distinct().join(ids, "key")
    copies = F.when(F.col("worded"), F.col("n")).otherwise(1).alias("copies")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "key", copies)).alias("first"))
    kept = cut_lineage(first.select("first.key", "first.copies"))
    single, repeated = kept.where("copies = 1"), kept.where("copies > 1")
    found = docs.join(single, key == single["key"], "left_semi")
    if repeated.isEmpty():
        return found
    return found.union(docs.join(repeated, key == repeated["key"], "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in several places; a document without any stays as it is."""
    cut = remove_repeats(_wrapped(docs))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    length = F.when(F.col("n_removed") > 0, F.char_length("kept_text").cast("long")).otherwise(F.col("row.n_chars"))
    return cut.select(*[text.alias(c) if c == "text" else length.alias(c) if c == "n_chars" else F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more stands in the benchmark."""
    found = benchmark_overlap(_wrapped(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unwrapped(found.where("not contaminated"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
