"""Training-data operators against brute force, round trips and odd rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import decontamination, licenses, main_text, near_duplicates, packing, preferences, repeated_passages, shards, toxicity, vectors

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one two"), (905, "Ünï çödé 你好 😀"), (906, "x" * 5000)]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    base, shared, rows = words(1, 120), words(2, 45), []
    for k in range(12):
        near = list(base)
        near[k * 7 % 120] = f"changed{k}"
        rows.append((k, " ".join(near)))
    rows += [(20 + k, " ".join(words(30 + k, 60) + shared + words(50 + k, 20 * k))) for k in range(4)]
    rows += [(40, rows[0][1]), (41, "  " + rows[12][1].upper() + "\n"), (42, "go " * 80)]
    return rows + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_words", F.lit("own")).withColumn("a.b", F.lit(1)).repartition(3)


def test_repeated_passages_match_brute_force(docs, texts):
    split = {k: (t or "").encode().split() for k, t in texts}
    seen = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for doc, w in split.items():
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        assert found[doc]["kept_text"] == b" ".join(x for p, x in enumerate(w) if p not in gone).decode()
        assert (found[doc]["n_words"], found[doc]["n_removed"], found[doc]["a.b"]) == (len(w), len(gone), 1)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for doc, text in texts:
        w = (text or "").encode().lower().split()
        sets[doc] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    low = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    found = near_duplicates.near_duplicates(docs, width=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {d: (len(s), low[d], low[d] == d) for d, s in sets.items()}


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert shards.assign_shards(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert decontamination.benchmark_overlap(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_shards_differ_by_one_row_at_most(docs, texts):
    rows = shards.assign_shards(docs.union(docs.where("doc_id = 3")), shards=5).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sum(sizes.values()) == len(texts) + 1 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_benchmark_words_are_found_wherever_an_item_occurs(spark, docs, texts):
    item, short = " ".join(words(2, 45)[5:25]), "one two"
    items = spark.createDataFrame([(1, item.upper()), (2, short), (3, None), (4, "never said"), (5, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_overlap(docs, items).collect()}
    assert len(found) == len(texts)
    assert (found[20]["n_hit"], found[20]["items"], found[20]["contaminated"]) == (20, ["1"], True)
    assert (found[904]["n_hit"], found[904]["items"]) == (2, ["2"])
    assert {d for d, r in found.items() if r["n_hit"]} == {20, 21, 22, 23, 904} | {d for d, t in texts if item in (t or "").lower()}


def test_packed_pieces_restore_every_document(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, sequence=64).collect()
    for doc, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64 and sum(64 - n for n in ends.values()) < 3 * 64


def test_very_long_white_space_is_encoded():
    tokenizers = pytest.importorskip("tokenizers")
    files = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    encoder, tokenizer = packing.load_encoder(f"{files}.tiktoken"), tokenizers.Tokenizer.from_file(f"{files}.json")
    gap = " " * 1_000_000
    for text in (f"one{gap}two", f"one {gap}\n", f"one\n{gap}\ttwo{gap}<|endoftext|> three", "\n" * 1_000_001 + "x"):
        assert packing.encode_text(encoder, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_filling_is_the_best_one():
    assert best_total({5: 1, 7: 2, 11: 1}, 20) == 19 and best_total({3: 9}, 20) == 18 and best_total({}, 20) == 0


def best_total(counts: dict[int, int], room: int) -> int:
    taken = packing.best_filling(counts, room)
    assert all(n <= counts[length] for length, n in taken.items())
    return sum(length * n for length, n in taken.items())


def test_article_is_taken_out_of_a_page():
    page = "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>First\n  line <b>bold</b>.<br><p>Second.</article><div id='comments'>Nice!</div><footer>end</footer></body></html>"
    assert main_text.main_text(page) == "Title & more First line bold. Second."
    plain = "<body><ul><li><a>One</a></li><li><a>Two</a></li></ul>" + "<p>" + "A long sentence of text. " * 9 + "</p><p>" + "Another one follows it. " * 9 + "</p></body>"
    assert main_text.main_text(plain).startswith("A long sentence") and "Another" in main_text.main_text(plain)
    assert [main_text.main_text(x) for x in (None, "", "<<", "<nav>x</nav>")][::3] == ["", ""]


def test_very_many_stray_end_tags_change_nothing():
    stray = "<b>" * 20_000 + "</i>" * 50_000
    assert main_text.main_text(f"<article><p>One {stray} line.</p></article>") == "One line."


def test_an_article_keeps_its_own_headline_whatever_its_class():
    page = '<article><div class="post-header"><h1 class="entry-header">Title</h1></div><p class="search-tips">Text.</p><p class="ad">Buy</p><div class="comment-list"><p>First!</p></div></article>'
    assert main_text.main_text(page) == "Title Text."


def test_short_lines_at_the_edges_of_an_article_stay():
    lines = ["A headline", *(f"Paragraph {k} " + "has a long text. " * 20 for k in range(3)), "The end."]
    story = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{x}</p>" for x in lines[1:])
    whole = " ".join(" ".join(lines).split())
    assert main_text.main_text(f"<body>{story}</body>") == whole
    menu = "<ul><li><a>One</a></li><li><a>Two</a></li></ul>"
    assert main_text.main_text(f"<body>{menu}<div>{story}</div>{menu}<p>Imprint</p></body>") == whole


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 64))
    rows = [(k, (centres[k % 12] + rng.normal(size=64) * 0.1).tolist()) for k in range(120)]
    rows += [(200, rows[0][1]), (201, None), (202, [0.0] * 64), (203, [float("nan")] * 64), (204, [None] * 64), (205, [1.0]), (206, [])]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows[:121]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = np.array([found[k]["n_links"] for k, _ in rows[:121]])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum() and found[200]["component_id"] == 0
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(201, 207))


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(2)
    rows = [(k, v) for n in (3, 8, 40) for k, v in enumerate(np.repeat(rng.normal(size=(15, n)), 2, axis=0).tolist(), 100 * n)]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame([*rows, (1, [1.0, 2.0])], "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows) + 1 and found[1]["n_links"] == 0
    for k, v in rows:
        unit = {j: np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) for j, w in rows if len(w) == len(v) and j != k}
        assert found[k]["n_links"] >= 1 and found[k]["n_links"] <= sum(c >= 0.95 - 1e-12 for c in unit.values())


def test_toxicity_learns_words_and_their_misspellings():
    rng = random.Random(3)
    make = lambda bad: " ".join(words(rng.randrange(10**6), rng.randint(10, 80)) + ["wretched" if bad else "pleasant"] + words(rng.randrange(10**6), 20))
    labels = [k % 2 for k in range(600)]
    model = toxicity.train([make(y) for y in labels], labels, 0.5)
    scores = toxicity.score_texts([make(1) for _ in range(30)] + [make(0) for _ in range(30)] + ["wretchedd", None, ""], model)
    assert (scores[:30] >= 0.5).mean() > 0.9 and (scores[30:60] < 0.5).mean() > 0.9 and scores[60] > 0.5 and scores[61] == scores[62]


def test_preferences_share_one_prompt(spark):
    turns = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected", "chosen")] + [(1, "chosen", 1, "assistant", "Hello!"), (1, "rejected", 1, "assistant", "No."), (2, "chosen", 0, None, None), (None, "chosen", 0, "user", "x")]
    rows = {r["pair_id"]: r for r in preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(rows) == {1, 2} and rows[1]["prompt"] == "<|user|>\nHi\n"
    assert [(s["text"], s["learn"]) for s in rows[1]["chosen"]] == [("<|assistant|>\n", False), ("Hello!\n", True)]
    assert rows[1]["rejected"][1]["text"] == "No.\n" and rows[2]["n_common"] == 0 and rows[2]["rejected"] == []


def test_licence_notices_are_found_and_named(spark, docs):
    notices = spark.createDataFrame([(1000, "Some text.\nReleased under the MIT License.\nMore."), (1001, "Licensed under CC BY-NC 4.0."), (1002, "We license nothing to the public.")], "doc_id long, text string")
    found = licenses.find_notices(docs.select("doc_id", "text").union(notices)).collect()
    assert {(r["doc_id"], r["family"]) for r in found} == {(1000, "MIT"), (1001, "CC-BY-NC")}


def test_every_licence_notice_is_returned(spark, docs):
    texts = [
        ("All rights reserved.", "All-Rights-Reserved"),
        ("Copyright 2020 Example Ltd, all rights reserved", "All-Rights-Reserved"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL"),
        ("Released under the BSD 2-Clause License.", "BSD"),
        ("Licensed under the Eclipse Public License, Version 2.0.", "unknown"),
        ("Released under the ISC License.", "unknown"),
        ("Licensed under CC BY-ND 4.0.", "unknown"),
        ("All rights were discussed at the meeting.", None),
        ("The licence office is open on Monday.", None),
        ("This software is MIT licensed.", "MIT"),
        ("Distributed under Apache-2.0.", "Apache-2.0"),
        ("CC0 1.0 Universal", "unknown"),
        ("Licensed under the Quux Public License, version 7.", "unknown"),
        ("The prisoner was released under a special licence.", None),
        ("Driving is subject to the terms of your driving licence.", None),
    ]
    notices = spark.createDataFrame([(1000 + k, f"Some text.\n{text}\nMore.") for k, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = licenses.find_notices(docs.select("doc_id", "text").union(notices)).collect()
    assert {(r["doc_id"], r["family"]) for r in found} == {(1000 + k, family) for k, (_, family) in enumerate(texts) if family}


def test_every_ordinary_sentence_teaches_what_is_no_notice(spark):
    """Each sentence of a large corpus counts, however often it occurs; those like known notices don't."""
    texts = spark.range(6000).selectExpr("concat('Permission number ', id, ' was given. The same words again. Released under the MIT License.') AS text")
    vocabulary, known = ["permission", "the", "same", "released", "under", "the mit", "mit license"], ["released under", "under the", "the mit", "mit license"]
    found = licenses.ordinary_sentences(texts, "text", [*vocabulary, *known], known).collect()
    assert {tuple(r["terms"]): r["n"] for r in found} == {("permission",): 6000, ("same", "the"): 6000}


def test_the_least_chance_is_exceeded_by_its_share_of_all_sentences(spark):
    scored = lambda *rows: spark.createDataFrame(rows, "n long, best double")
    assert licenses._least_chance(scored((2997, 0.1), (1, 0.7), (2, 0.8), (1, 0.9)), 3001) == 0.7
    assert licenses._least_chance(scored((2998, 0.1), (3, 0.9)), 3001) == 0.5
