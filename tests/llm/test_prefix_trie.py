"""The conversation trie against a plain one; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from storepulse.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    nodes, below = {}, {}
    for start in sorted(members, key=len, reverse=True):
        own = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        below[start] = (sum(below[c][0] for c in children[start]) or 1, own + sum(below[c][1] for c in children[start]))
        if start:
            children[start[:-1]].append(start)
        digest = hashlib.sha256(",".join(map(str, ends.get(start, []))).encode()).hexdigest()
        parent = members[start[:-1]][0] if start else None
        nodes[members[start][0], len(start)] = (parent, len(members[start]), len(children[start]), *below[start], digest)
    return nodes


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(4)
    made = {k: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "größer", ""])) for _ in range(rng.randint(0, 6))] for k in range(3, 90)}
    long = [("user", f"turn {k}") for k in range(40)]
    return made | {100 + k: long[: 30 + k % 3] + [("user", str(k))] for k in range(9)} | {200 + k: long for k in range(30)} | {-5: [("user", "yes")]}


@pytest.mark.parametrize("container_turns", [1, 60, 50_000])
def test_nodes_equal_a_plain_trie(spark, conversations, container_turns):
    # The first turn has no number: null comes before all others.
    rows = [(c, k or None, role or None, text or None, "own") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "own")], TURNS).repartition(3)
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, names, container_turns).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == plain_trie(conversations)
    assert len(found) == len(plain_trie(conversations))


def test_no_conversations_have_no_root(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_equal_turn_numbers_and_repeated_rows_are_kept(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (1, 0, "user", "b", ""), (2, 0, "user", "b", ""), (2, 0, "user", "a", ""), (2, 0, "user", "a", "")]
    found = conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]
