"""Token files hold what the tokenizer gives for whole texts; all texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm import token_files

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [7], [5, 5, 900, 2**40], list(range(1000)), [3] * 700 + [2**33 + k for k in range(300)]])
def test_rising_list_gives_back_every_value(values):
    held = token_files.RisingList.of(np.array(values, np.uint64))
    again = token_files.RisingList(held.count, held.low_bits, *held.parts())
    assert again.values().tolist() == values and [again[k] for k in range(len(values))] == values


def test_rising_list_needs_few_bits():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    assert 8 * sum(map(len, token_files.RisingList.of(ends).parts())) < 13 * len(ends)


def test_words_encoded_apart_equal_whole_texts(tokenizer):
    rng = random.Random(2)
    parts = ["don't", "I'LL", "Straße", "ΟΔΟΣ", "é", "́x", " ", " y", "\x1c", "\x85", "你好吗", "😀👍🏽", "<|endoftext|>", "a<|startoftext|>b", "12,345.6", "...", " ", "\n\n", "\t", "\r\n", "\x0b", "İ", "x" * 300]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(0, 40))) for _ in range(400)] + ["", " ", None]
    ids, sizes = token_files.encode_texts(pa.array(texts), os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_files_give_back_all_documents_in_order(spark, scratch, tokenizer):
    rng = random.Random(3)
    rows = [(rng.randint(-(2**62), 2**62), " ".join(rng.choices("one two three four".split(), k=rng.randint(0, 50))), "own") for _ in range(300)]
    rows += [(5, "same"), (5, "same"), (5, None), (None, "nameless"), (None, ""), (6, "long " * 200_000)]
    rows = [(k, t, "own") for k, t, *_ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = token_files.write_token_files(docs, f"{scratch}/tokens")
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    want = sorted((k is not None, k or 0, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2) for k, t, _ in rows)
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, *np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == want
    assert [r["doc_id"] for r in found] == sorted((k for k, _, _ in rows), key=lambda k: (k is not None, k))
    at = 0
    for r in found:
        assert r["start"] == at
        at += len(r["ids"]) // 4
    for f in files.collect():
        file = token_files.TokenFile(f["path"])
        here = [r["ids"] for r in found if f["start"] <= r["start"] < f["start"] + f["n_ids"]]
        assert [file.document(k).tobytes() for k in range(file.n_docs)] == here
        file.close()


def test_no_documents_give_none_back(spark, scratch):
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/no-tokens")
    assert token_files.read_token_files(files).count() == 0
