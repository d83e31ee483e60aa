"""Keyword search over a day's sale rows: matching, BM25 ranking, paging,
demographic shares, term facets and whole-result figures.

Product names and keywords go through the same analyzer (see
``storepulse.functions.text``).  Scoring is relational so that one plan
serves a single search and a batch of logged requests alike:

* a query is ``(qkey, dt, qtokens)``: its day and distinct keyword tokens;
* postings are ``(dt, doc_id, token, tf, dl)`` for the query tokens only;
* document frequency per ``(dt, token)`` and day statistics (``N``, mean
  length) are small aggregates joined back by key;
* a hit is a ``(qkey, doc_id)`` with its number of matched tokens and its
  BM25 score (k1 = 1.2, b = 0.75, idf = ln(1 + (N - df + 0.5) / (df + 0.5))).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.people import (
    AGE_BANDS,
    BAND_20_TO_29,
    BAND_30_AND_OVER,
    BAND_UNDER_20,
    percent_remainder,
    percent_truncated,
)
from storepulse.functions.text import dictionary_words, token_pattern, tokens
from storepulse.operators.ranking import rank_rows
from storepulse.plans.changes import read_changes
from storepulse.plans.sales import sale_rows
from storepulse.sources import read_table

DEFAULT_DAY = "2025-03-05"
DEFAULT_KEYWORD = "Novix 手机"
K1 = 1.2
B = 0.75
SCORE_DIGITS = 6
# Sale columns shown on a result page.
PAGE_COLUMNS = ["sku_name", "sku_price", "user_id", "user_gender", "user_age", "create_time"]
# Term facets and how many buckets each keeps.
FACETS = [("user_gender", 2), ("user_age", 100), ("user_level", 10)]


def analyzer_pattern(spark: SparkSession, data_dir: str) -> str:
    """The tokenizing pattern with the custom dictionary from ``analyzer_words``."""
    return token_pattern(dictionary_words(read_table(spark, data_dir, "analyzer_words", "word")))


def tokenize_sku_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search tokens of every distinct product name of captured order lines."""
    from storepulse.plans.changes import LINE_TABLE, images

    names = images(read_changes(spark, data_dir), LINE_TABLE, ("INSERT",), ["sku_name"])
    names = names.select("sku_name").where(F.col("sku_name").isNotNull()).distinct()
    return names.select("sku_name", tokens(F.col("sku_name"), analyzer_pattern(spark, data_dir)).alias("tokens"))


def corpus(sales: DataFrame, pattern: str) -> DataFrame:
    """Sale rows with their name tokens and token count ``dl``."""
    return sales.withColumn("tokens", tokens(F.col("sku_name"), pattern)).withColumn("dl", F.size("tokens"))


def query_tokens(keyword, pattern: str):
    """Distinct tokens of a keyword column, sorted; a null keyword has none."""
    return F.array_sort(F.array_distinct(tokens(keyword, pattern)))


def single_query(spark: SparkSession, date: str, keyword: str, pattern: str) -> DataFrame:
    """One query row ``(qkey, dt, qtokens)`` for a day and keyword."""
    one = spark.range(1).select(F.lit(date).alias("dt"), F.lit(keyword).alias("keyword"))
    return one.select(F.lit(0).cast("bigint").alias("qkey"), "dt", query_tokens(F.col("keyword"), pattern).alias("qtokens"))


def scored_hits(docs: DataFrame, queries: DataFrame, scope: str = "dt", payload=()) -> DataFrame:
    """Per query and document sharing at least one token: ``n_matched``, ``n_terms`` and BM25 ``score``.

    ``docs`` is a tokenized corpus (``scope``, ``doc_id``, ``tokens``, ``dl``);
    ``queries`` has ``qkey``, ``scope`` and distinct ``qtokens``.  The scope
    (a day, or a collection) bounds the corpus a query searches and its
    statistics.  Only the tokens some query asks for are posted, so the
    postings stay proportional to the hits.  ``payload`` names document
    columns to carry onto each hit, which spares a join back to the corpus.
    """
    if scope != "dt":
        docs = docs.withColumnRenamed(scope, "dt")
        queries = queries.withColumnRenamed(scope, "dt")
    terms = queries.select("qkey", "dt", F.size("qtokens").alias("n_terms"), F.explode("qtokens").alias("token"))
    wanted = terms.select("dt", "token").distinct()
    postings = (
        docs.select("dt", "doc_id", *payload, "tokens", "dl", F.explode(F.array_distinct("tokens")).alias("token"))
        .join(wanted, ["dt", "token"], "left_semi")
        .select(
            "dt", "doc_id", *payload, "token", "dl",
            F.size(F.filter("tokens", lambda x: x == F.col("token"))).alias("tf"),
        )
    )
    day_stats = docs.groupBy("dt").agg(F.count("*").alias("n_docs"), F.avg("dl").alias("avgdl"))
    doc_freq = postings.groupBy("dt", "token").agg(F.count("*").alias("df"))
    weights = doc_freq.join(day_stats, "dt").select(
        "dt",
        "token",
        "avgdl",
        F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5))).alias("idf"),
    )
    contrib = (
        terms.join(postings, ["dt", "token"])
        .join(weights, ["dt", "token"])
        .select(
            "qkey",
            "doc_id",
            *payload,
            "n_terms",
            (
                F.col("idf") * F.col("tf") * F.lit(K1 + 1)
                / (F.col("tf") + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.col("avgdl")))
            ).alias("w"),
        )
    )
    # Payload columns depend on doc_id alone, so grouping by them changes no
    # group and keeps a hash aggregate (no sort-based first()).
    return contrib.groupBy("qkey", "doc_id", "n_terms", *payload).agg(
        F.count("*").cast("int").alias("n_matched"),
        F.sum("w").alias("score"),
    )


def term_filter(column: str, *values) -> Column:
    """Exact match of a field on one or more values; it filters without scoring."""
    return F.col(column).isin(*values)


def day_corpus(spark: SparkSession, data_dir: str, date: str) -> tuple[DataFrame, str]:
    """The tokenized sale rows of one day, and the analyzer pattern."""
    pattern = analyzer_pattern(spark, data_dir)
    sales = sale_rows(read_changes(spark, data_dir), of_days=lambda rows: rows.where(term_filter("dt", date)))
    return corpus(sales, pattern), pattern


def _hits(
    spark: SparkSession, data_dir: str, date: str, keyword: str, all_terms: bool, payload=()
) -> tuple[DataFrame, DataFrame]:
    docs, pattern = day_corpus(spark, data_dir, date)
    hits = scored_hits(docs, single_query(spark, date, keyword, pattern), payload=payload)
    if all_terms:
        hits = hits.where(F.col("n_matched") == F.col("n_terms"))
    return hits, docs


def keyword_match_all(spark: SparkSession, data_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Sale rows of ``date`` whose product name holds every token of ``keyword``."""
    hits, _ = _hits(spark, data_dir, date, keyword, all_terms=True)
    return hits.select("doc_id")


def keyword_match_any(spark: SparkSession, data_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Sale rows of ``date`` sharing a token with ``keyword``, with the number of tokens matched."""
    hits, _ = _hits(spark, data_dir, date, keyword, all_terms=False)
    return hits.select("doc_id", "n_matched")


def with_rank(hits: DataFrame, group_keys=(), out: str = "rank") -> DataFrame:
    """Rank by score rounded to 6 decimals descending, ties by ``doc_id``."""
    keyed = hits.withColumn("_neg_score", -F.round("score", SCORE_DIGITS))
    return rank_rows(keyed, ["_neg_score", "doc_id"], group_keys, out).drop("_neg_score")


def rank_by_relevance(spark: SparkSession, data_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every keyword hit of the day (any token) with its BM25 score and rank."""
    hits, _ = _hits(spark, data_dir, date, keyword, all_terms=False)
    return with_rank(hits.select("doc_id", "score")).select("doc_id", "score", "rank")


def _hit_rows(spark, data_dir, date, keyword, payload, all_terms=True) -> DataFrame:
    hits, _ = _hits(spark, data_dir, date, keyword, all_terms, payload)
    return hits.select("doc_id", "score", *payload)


def sale_search_page(
    spark: SparkSession,
    data_dir: str,
    date: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` hits, best match first.

    A top-k with offset: each partition keeps its best ``page * size`` rows
    before the final merge.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    rows = _hit_rows(spark, data_dir, date, keyword, PAGE_COLUMNS)
    offset = (page - 1) * size
    ordered = rows.orderBy(F.round("score", SCORE_DIGITS).desc(), F.col("doc_id").asc()).offset(offset).limit(size)
    return ordered.select(
        (F.row_number().over(_page_window()) + F.lit(offset)).cast("int").alias("rank"),
        "doc_id", "score", "sku_name", "sku_price", "user_id", "user_gender", "user_age", "create_time",
    )


def _page_window():
    from pyspark.sql import Window

    # A page holds at most ``size`` rows, so numbering it in one task is bounded.
    return Window.orderBy(F.round("score", SCORE_DIGITS).desc(), F.col("doc_id").asc())


def share_counts(hits: DataFrame, group_keys=()) -> DataFrame:
    """Per group: hit count, female buyers and buyers per age band."""
    age = F.col("user_age")
    return hits.groupBy(*group_keys).agg(
        F.count("*").alias("total"),
        F.count_if(F.upper("user_gender") == "F").alias("f"),
        F.count_if(age < 20).alias(BAND_UNDER_20),
        F.count_if((age >= 20) & (age < 30)).alias(BAND_20_TO_29),
        F.count_if(age >= 30).alias(BAND_30_AND_OVER),
    )


def shares_from_counts(counts: DataFrame, group_keys=()) -> DataFrame:
    """Five ``(dimension, label, total, share)`` rows per group; male is the remainder to 100."""
    total = F.col("total")
    entries = [
        F.struct(F.lit("gender").alias("dimension"), F.lit("female").alias("label"), percent_truncated(F.col("f"), total).alias("share")),
        F.struct(F.lit("gender").alias("dimension"), F.lit("male").alias("label"), percent_remainder(F.col("f"), total).alias("share")),
    ] + [
        F.struct(F.lit("age").alias("dimension"), F.lit(b).alias("label"), percent_truncated(F.col(b), total).alias("share"))
        for b in AGE_BANDS
    ]
    return counts.select(*group_keys, "total", F.explode(F.array(*entries)).alias("e")).select(
        *group_keys, "e.dimension", "e.label", "total", "e.share"
    )


def share_rows(hits: DataFrame, group_keys=()) -> DataFrame:
    """Gender and age-band shares of hits: five rows per group."""
    return shares_from_counts(share_counts(hits, group_keys), group_keys)


def sale_search_stats(spark: SparkSession, data_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hit count and buyer gender and age-band shares of a day's keyword search."""
    rows = _hit_rows(spark, data_dir, date, keyword, ["user_gender", "user_age"])
    return share_rows(rows).select("dimension", "label", "total", "share")


def facet_buckets(hits: DataFrame, facets=FACETS) -> DataFrame:
    """Top values by count per facet over all hits (ties by value as text)."""
    from pyspark.sql import Window

    entries = F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("bucket")) for f, _ in facets])
    counts = (
        hits.select(F.explode(entries).alias("e"))
        .select("e.facet", "e.bucket")
        .where(F.col("bucket").isNotNull())
        .groupBy("facet", "bucket")
        .agg(F.count("*").alias("n"))
    )
    sizes = F.create_map(*[x for f, s in facets for x in (F.lit(f), F.lit(s))])
    # Buckets are already aggregated: one row per distinct facet value.
    w = Window.partitionBy("facet").orderBy(F.col("n").desc(), F.col("bucket").asc())
    ranked = counts.withColumn("pos", F.row_number().over(w))
    return ranked.where(F.col("pos") <= sizes[F.col("facet")]).select("facet", "bucket", "n", F.col("pos").cast("int"))


def sale_facets(spark: SparkSession, data_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Term buckets over all of a day's keyword hits: genders, ages and user levels."""
    return facet_buckets(_hit_rows(spark, data_dir, date, keyword, [f for f, _ in FACETS]))


def sale_search_summary(spark: SparkSession, data_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hit count (any token), best BM25 score and highest price of a day's keyword search."""
    rows = _hit_rows(spark, data_dir, date, keyword, ["sku_price"], all_terms=False)
    return rows.agg(
        F.count("*").alias("total"), F.max("score").alias("max_score"), F.max("sku_price").alias("max_price")
    )


DEFAULT_ALL_KEYWORD = "Novix coupon"


def collection_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its collection, id and searchable text.

    Sale details search on the product name; coupon alerts on the device,
    the claimed items and the recorded actions.
    """
    from storepulse.operators.collections import union_collections
    from storepulse.plans.alerts import coupon_abuse_alerts

    sales = sale_rows(read_changes(spark, data_dir)).select("doc_id", F.col("sku_name").alias("text"))
    alerts = coupon_abuse_alerts(spark, data_dir).select(
        "doc_id",
        F.concat_ws(" ", F.col("mid"), F.array_join("item_ids", " "), F.array_join("events", " ")).alias("text"),
    )
    return union_collections({"sale_details": sales, "coupon_alerts": alerts})


def search_all_collections(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_ALL_KEYWORD) -> DataFrame:
    """One keyword search over every collection; hits carry collection, id, matched tokens and score.

    Each collection is scored against its own statistics, as separate indices
    would be.
    """
    pattern = analyzer_pattern(spark, data_dir)
    docs = collection_documents(spark, data_dir)
    docs = docs.withColumn("tokens", tokens(F.col("text"), pattern)).withColumn("dl", F.size("tokens"))
    queries = docs.select("collection").distinct().select(
        F.col("collection").alias("qkey"), "collection", query_tokens(F.lit(keyword), pattern).alias("qtokens")
    )
    hits = scored_hits(docs, queries, scope="collection")
    return hits.select(F.col("qkey").alias("collection"), "doc_id", "n_matched", "score")



def faceted_search(
    docs: DataFrame,
    text_col: str,
    keyword: str,
    pattern: str,
    facets=(),
    metric_col: str | None = None,
    page: int = 1,
    size: int = 10,
    where=None,
    id_col: str = "doc_id",
) -> dict[str, DataFrame]:
    """Keyword search with facets over any table, the shape of a search response.

    ``where`` is an unscored filter (for example ``term_filter``); documents
    match when they share a token with ``keyword``.  Returns lazy DataFrames:
    ``summary`` (total hits, best score, maximum of ``metric_col``), ``hits``
    (one page, best first, with ``rank``) and ``facets`` (top values per
    ``(column, size)`` facet).
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    spark = docs.sparkSession
    base = docs.where(where) if where is not None else docs
    payload = [c for c in base.columns if c not in (id_col, text_col)]
    corpus_rows = base.select(
        F.col(id_col).alias("doc_id"), *payload, F.lit("all").alias("dt"),
        tokens(F.col(text_col), pattern).alias("tokens"),
    ).withColumn("dl", F.size("tokens"))
    query = spark.range(1).select(
        F.lit(0).cast("bigint").alias("qkey"), F.lit("all").alias("dt"), query_tokens(F.lit(keyword), pattern).alias("qtokens")
    )
    hits = scored_hits(corpus_rows, query, payload=payload).drop("qkey", "n_terms")
    metric = F.max(metric_col) if metric_col else F.lit(None)
    summary = hits.agg(F.count("*").alias("total"), F.max("score").alias("max_score"), metric.alias("max_metric"))
    offset = (page - 1) * size
    top = hits.orderBy(F.round("score", SCORE_DIGITS).desc(), F.col("doc_id").asc()).offset(offset).limit(size)
    page_rows = top.select(
        (F.row_number().over(_page_window()) + F.lit(offset)).cast("int").alias("rank"), "doc_id", "score", *payload
    )
    return {"summary": summary, "hits": page_rows, "facets": facet_buckets(hits, list(facets))}
