"""Find documents that hold passages of benchmark items.

An item is cut into windows of consecutive words.  A window can only occur where
its rarest word does, so each window is filed under the word that the corpus has
least often, and a document's words are looked up there.  A hit tells where the
window would have to begin and end; its words are then compared one by one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.lineage import join_broadcast
from storepulse.session import cut_lineage

WINDOW = 13
#: What separates words: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; letters outside ASCII keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _words(text: Column) -> Column:
    """The words between separators; a text that begins or ends with one has an empty first or last entry."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct windows: ``passage`` (words joined by a space), ``size`` in words and ``items`` that have it."""
    words = items.select("item", F.filter(_words(lower_ascii(F.col("text"))), lambda w: w != "").alias("words")).where("size(words) > 0")
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))).alias("first")
    passages = words.select("item", "words", first).select("item", F.slice("words", F.col("first"), width).alias("part"))
    return passages.groupBy(F.array_join("part", " ").alias("passage")).agg(F.first(F.size("part")).alias("size"), F.collect_set("item").alias("items"))


def file_windows(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each window's rarest word in ``docs`` and its place in the window; windows with a word that no document has go."""
    parts = windows.select("passage", "size", "items", F.posexplode(F.split("passage", " ")).alias("place", "word")).withColumn("word", F.lower("word"))
    asked = parts.select("word").distinct()
    seen = docs.select(F.explode("words").alias("word")).select(F.lower("word").alias("word"))
    common = join_broadcast(seen, asked, "word").groupBy("word").agg(F.count("*").alias("n"))
    ranked = parts.join(common, "word", "left").groupBy("passage", "size").agg(
        F.first("items").alias("items"), F.count("n").alias("known"), F.min(F.struct("n", "word", "place")).alias("rarest")
    )
    return ranked.where("known = size").select("passage", "size", "items", "rarest.word", "rarest.place")


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """Add to each document what it shares with benchmark items.

    Words are runs of letters and digits, A-Z in lower case; an item of fewer
    than ``width`` words is one window.  New columns, in place
    of earlier ones so named: ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``items`` (ids of the items found,
    sorted as text) and ``contaminated`` (a twentieth of the words or more are
    hit).  A null text has no words.  Rows that repeat an id are told apart by
    their text; items without an id still count as hits but aren't listed.
    """
    given = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), _words(F.col(text_column)).alias("words"))
    windows = item_windows(items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).alias("text")), width)
    filed = cut_lineage(file_windows(windows, texts))

    words = texts.select("id", "text_key", "words", F.posexplode("words").alias("at", "seen")).withColumn("word", F.lower("seen"))
    start = F.col("at") - F.col("place")
    there = join_broadcast(words, filed, "word").where((start >= 0) & (start + F.col("size") <= F.size("words")))
    there = there.where(lower_ascii(F.array_join(F.slice("words", start + 1, F.col("size")), " ")) == F.col("passage"))
    found = there.select("id", "text_key", start.alias("start"), (start + F.col("size")).alias("end"), "items").distinct()

    before = Window.partitionBy("id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hits = found.withColumn("fresh", fresh).groupBy("id", "text_key").agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))

    ends = (F.element_at("words", 1) == "").cast("long") + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("long")
    counted = docs.select(F.struct(*[F.col(f"`{c}`") for c in given]).alias("row"), F.xxhash64(text_column).alias("row_key"), _words(F.col(text_column)).alias("words"))
    counted = counted.select("row", "row_key", (F.size("words") - ends).alias("n_words"))
    joined = counted.join(hits, F.col(f"row.{id_column}").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        *[F.col("row").getField(c).alias(c) for c in given], "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the words and items it shares with the benchmark, and whether they spoil it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlap(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
