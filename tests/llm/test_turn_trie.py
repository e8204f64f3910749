"""The trie of conversations against brute force over all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from ordercast.llm import turn_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def by_brute_force(conversations):
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    found = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and m != n for m in below)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        found.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children),
                      len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats that branch at all depths, some of them equal, very long or without turns."""
    draw = random.Random(8)
    chats = {}
    for c in range(150):
        old = chats[draw.randrange(c)] if c and c % 5 else []
        new = [(draw.choice(["user", "assistant"]), " ".join(draw.choices("abc", k=draw.randint(0, 4))))
               for _ in range(draw.choice([0, 0, 1, 2, 9]))]
        chats[c] = old[:draw.randint(0, len(old))] + new
    chats[150], chats[151] = chats[149] * 3 + [("user", "x")] * 70, chats[149] * 3 + [("user", "x")] * 65
    return chats


def result(spark, conversations):
    rows = [(c, d or None, r, t or None, "x") for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = turn_trie.shared_beginnings(spark.createDataFrame(rows, SCHEMA).repartition(4), "conv_id", "turn", "role",
                                      "text", ids)
    return sorted((tuple(r) for r in got.collect()), key=str)


def test_equals_brute_force(spark, conversations):
    assert result(spark, conversations) == by_brute_force(conversations)


def test_many_small_tries_merge_to_the_same(spark, conversations, monkeypatch):
    monkeypatch.setattr(turn_trie, "TRIE_TURNS", 20)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert result(spark, conversations) == by_brute_force(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_no_rows_and_rows_without_an_id(spark):
    assert turn_trie.shared_beginnings(spark.createDataFrame([], SCHEMA), "conv_id", "turn", "role", "text").count() == 0
    rows = [(None, 1, None, None, ""), (None, 2, "user", "a b", ""), (3, 1, "", "", "")]
    got = turn_trie.shared_beginnings(spark.createDataFrame(rows, SCHEMA), "conv_id", "turn", "role", "text")
    assert sorted((r.depth, r.n_convs, r.conv_id, r.n_leaves) for r in got.collect() if r.depth < 2) == [(0, 2, 3, 1), (1, 2, 3, 1)]
