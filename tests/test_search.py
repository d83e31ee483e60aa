"""Keyword analysis, matching, BM25 ranking, paging, shares and facets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse.functions.text import token_pattern, tokens
from storepulse.operators.ranking import rank_rows
from storepulse.plans import search

CASES = {
    "tokenize_sku_names": search.tokenize_sku_names,
    "keyword_match_all": search.keyword_match_all,
    "keyword_match_any": search.keyword_match_any,
    "rank_by_relevance": search.rank_by_relevance,
    "sale_search_page": search.sale_search_page,
    "sale_search_stats": search.sale_search_stats,
    "sale_facets": search.sale_facets,
    "sale_search_summary": search.sale_search_summary,
    "search_all_collections": search.search_all_collections,
}


def _tok(spark, text, words=()):
    return spark.createDataFrame([(text,)], "t string").select(tokens(F.col("t"), token_pattern(words))).first()[0]


def test_tokenizer_examples(spark):
    assert _tok(spark, "星光Play 手机 4GB+64GB") == ["星", "光", "play", "手", "机", "4gb", "64gb"]
    assert _tok(spark, "星光Play 手机", ["星光", "PLAY"]) == ["星光", "play", "手", "机"]
    assert _tok(spark, "playstation", ["play"]) == ["play", "station"]
    assert _tok(spark, "  !!  ") == []
    assert _tok(spark, None) == []


def test_all_terms_subset_of_any(spark, medium_dir):
    all_hits = search.keyword_match_all(spark, medium_dir)
    any_hits = search.keyword_match_any(spark, medium_dir)
    assert all_hits.exceptAll(any_hits.select("doc_id")).count() == 0
    full = any_hits.where(F.col("n_matched") == 2).select("doc_id")
    assert sorted(full.collect()) == sorted(all_hits.collect())


def test_keyword_case_and_order_do_not_matter(spark, medium_dir):
    a = search.keyword_match_all(spark, medium_dir, keyword="Novix 手机")
    b = search.keyword_match_all(spark, medium_dir, keyword="  手机   NOVIX ")
    assert sorted(a.collect()) == sorted(b.collect())
    assert search.keyword_match_all(spark, medium_dir, keyword=" !! ").count() == 0


def test_pages_partition_hits(spark, medium_dir):
    hits = sorted(r["doc_id"] for r in search.keyword_match_all(spark, medium_dir).collect())
    pages, page = [], 1
    while True:
        rows = search.sale_search_page(spark, medium_dir, page=page, size=7).collect()
        if not rows:
            break
        assert [r["rank"] for r in rows] == list(range((page - 1) * 7 + 1, (page - 1) * 7 + 1 + len(rows)))
        pages.extend(r["doc_id"] for r in rows)
        page += 1
    assert sorted(pages) == hits and len(pages) == len(set(pages))


def test_shares_examples(spark):
    df = spark.createDataFrame([("F", 19), ("f", 20), ("M", 30)], "user_gender string, user_age int")
    got = {(r["dimension"], r["label"]): r["share"] for r in search.share_rows(df).collect()}
    assert got[("gender", "female")] == 66.6 and got[("gender", "male")] == 33.4
    assert got[("age", "under_20")] == 33.3 and got[("age", "30_and_over")] == 33.3
    empty = search.share_rows(df.where("false")).collect()
    assert {r["total"] for r in empty} == {0} and {r["share"] for r in empty} == {None}


def test_ranking_over_many_tasks(spark):
    """Positions equal those of a plain sort, within groups and over all rows."""
    rows = [(f"g{i % 3}", float((i * 7919) % 13), f"d{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, s double, doc_id string").repartition(7)
    everywhere = {r["doc_id"]: r["rank"] for r in rank_rows(df, ["s", "doc_id"]).collect()}
    assert everywhere == {r[2]: n for n, r in enumerate(sorted(rows, key=lambda r: r[1:]), 1)}
    grouped = {r["doc_id"]: r["rank"] for r in rank_rows(df, ["s", "doc_id"], ["g"]).collect()}
    want = {r[2]: n for g in ("g0", "g1", "g2") for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: r[1:]), 1)}
    assert grouped == want


def test_search_all_collections_brute_force(spark, small_dir):
    """Each hit's matched-token count equals a direct Python count over its text."""
    pattern_words = [r["word"] for r in spark.read.parquet(f"{small_dir}/analyzer_words.parquet").collect()]
    pattern = token_pattern(pattern_words)
    docs = search.collection_documents(spark, small_dir)
    tokd = docs.select("collection", "doc_id", tokens(F.col("text"), pattern).alias("t")).collect()
    q = {"novix", "coupon"}
    want = {(r["collection"], r["doc_id"]): len(q & set(r["t"])) for r in tokd if q & set(r["t"])}
    got = {(r["collection"], r["doc_id"]): r["n_matched"] for r in search.search_all_collections(spark, small_dir).collect()}
    assert got == want and {c for c, _ in got} == {"sale_details", "coupon_alerts"}


def test_faceted_search_over_any_table(spark):
    """Brute-force check of the generic search on documents made up for the test."""
    docs = spark.createDataFrame(
        [("1", "red widget", "F", 10.0, "c1"), ("2", "red gear", "M", 30.0, "c1"),
         ("3", "bored widgets", "F", 20.0, "c2"), ("4", "blue widget", None, 5.0, "c1")],
        "doc_id string, name string, gender string, price double, class_id string",
    )
    out = search.faceted_search(
        docs, "name", "Widget RED", token_pattern(), facets=[("gender", 2)], metric_col="price",
        page=1, size=2, where=search.term_filter("class_id", "c1"),
    )
    summary = out["summary"].first()
    assert summary["total"] == 3 and summary["max_metric"] == 30.0
    hits = out["hits"].collect()
    assert [r["rank"] for r in hits] == [1, 2] and hits[0]["doc_id"] == "1"
    facets = {(r["bucket"], r["n"]) for r in out["facets"].collect()}
    assert facets == {("F", 1), ("M", 1)}
