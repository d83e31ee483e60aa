"""The tokenizer with dictionaries of any size; all words are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from storepulse.functions.text import token_pattern, tokens


def scan(text: str, words: set[str]) -> list[str]:
    found, at, text = [], 0, text.lower()
    while at < len(text):
        word = max((w for w in words if text.startswith(w, at)), key=len, default="")
        word = word or (m.group() if (m := re.compile(r"[一-鿿]|[a-z0-9]+").match(text, at)) else "")
        found += [word] if word else []
        at += len(word) or 1
    return found


def test_longest_word_is_taken(spark):
    rng = random.Random(1)
    make = lambda letters, n: "".join(rng.choices(letters, k=n))
    letters = "abcdefghijkl手机壳中文8+-. ]^\\&["
    words = {w for w in (make(letters, rng.randint(1, 5)) for _ in range(400)) if w.strip() == w}
    texts = [make(letters + " ", 40) for _ in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", tokens(F.col("t"), token_pattern(words)).alias("found")).collect()
    assert all(r["found"] == scan(r["t"], words) for r in rows)


def test_very_many_words(spark):
    rng = random.Random(2)
    words = ["".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(rng.randint(2, 4))) for _ in range(100_000)]
    texts = spark.createDataFrame([(k, "x" + w + " y") for k, w in enumerate(words[:2000])], "k int, t string")
    found = texts.select("k", tokens(F.col("t"), token_pattern(words)).alias("found")).collect()
    assert all(r["found"] == ["x", words[r["k"]], "y"] for r in found)
