"""The stages in sequence on repeated rows and rows without an id; all texts are made up for the test."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import corpus_pipeline


def test_one_whole_row_stays_of_each_group(spark, scratch):
    rng = random.Random(5)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (4, d), (3, d + " more"), (5, ""), (5, ""), (1, "another text")]
    folder = tempfile.mkdtemp(dir=scratch)
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in rows], "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "never said")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(os.path.join(folder, str(k)))
        docs = spark.read.parquet(os.path.join(folder, str(k)))
        if name == "benchmark decontamination":
            kept = Counter((r["doc_id"], r["text"]) for r in docs.collect())
            assert kept == Counter([(1, a), (2, b), (None, c), (3, d + " more"), (5, ""), (5, ""), (1, "another text")])
    assert docs.where("start = 0").count() == 7
