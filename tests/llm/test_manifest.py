"""Manifest proofs against a plain tree of digests; all rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from storepulse.llm.manifest import fold, prove_rows, row_digest

ROWS = "doc_id long, source string, text string, root string, `a.b` int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sizes = {"many": 273, "b": 17, "ä": 16, "B": 1, "": 2, None: 33}
    return [(k, source, None if k % 7 == 0 else f"text {k}", "own", 1) for source, n in sizes.items() for k in range(n)]


def test_roots_equal_a_plain_tree(spark, rows):
    digests = {}
    for doc, source, text, *_ in rows:
        digests.setdefault(source, []).append(digest(f"{len(str(doc))}:{doc}" + ("-" if text is None else f"{len(text)}:{text}")))
    subroots = {source: plain_root(leaves) for source, leaves in digests.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    docs = spark.createDataFrame(rows, ROWS).repartition(4)
    found = prove_rows(docs.withColumn("leaf", row_digest("doc_id", "text"))).withColumn("folded", fold(F.col("leaf"), F.col("siblings"))).collect()
    assert len(found) == len(rows)
    assert all(r["subroot"] == subroots[r["source"]] and r["root"] == r["folded"] == root and r["a.b"] == 1 for r in found)
    assert all(r["leaf"] == digests[r["source"]][r["doc_id"]] for r in found)


def test_a_changed_row_misses_the_root(spark, rows):
    docs = spark.createDataFrame(rows, ROWS).select("doc_id", "source", row_digest("text").alias("leaf"), row_digest(F.upper("text")).alias("present"))
    found = prove_rows(docs).select("doc_id", (fold(F.col("present"), F.col("siblings")) == F.col("root")).alias("kept")).collect()
    assert {r["kept"] for r in found if r["doc_id"] % 7 == 0} == {True} and {r["kept"] for r in found if r["doc_id"] % 7} == {False}


def test_odd_rows_have_proofs(spark):
    odd = spark.createDataFrame([(None, None, None), (None, "s", "x"), (1, "s", "x"), (1, "s", "x"), (1, "s", "y")], "doc_id long, source string, text string")
    found = prove_rows(odd.withColumn("leaf", row_digest("text"))).withColumn("folded", fold(F.col("leaf"), F.col("siblings"))).collect()
    assert len(found) == 5 and all(r["folded"] == r["root"] for r in found)
    assert prove_rows(odd.where("false").withColumn("leaf", row_digest("text"))).count() == 0


def test_lengths_keep_neighbouring_values_apart(spark):
    row = spark.range(1).select(row_digest(F.lit("ab"), F.lit("c")).alias("x"), row_digest(F.lit("a"), F.lit("bc")).alias("y"), row_digest(F.lit(None), F.lit("")).alias("z"), row_digest(F.lit(""), F.lit(None)).alias("w")).first()
    assert len(set(row)) == 4
