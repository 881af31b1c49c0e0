"""The trie of conversations against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from salesmart.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def direct_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Nodes of a dictionary from each beginning to its conversations."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = sum(not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    found = {i * 7 - 20: [(rng.choice(["user", ""]), rng.choice(["", "a", "bb", "é😀"])) for _ in range(rng.choice([0, 1, 2, 3, 5]))]
             for i in range(n)}
    return found | {5000 + i: [("user", "copy")] * 3 for i in range(20)} | {9000: [("user", "copy")] * 90}


@pytest.mark.parametrize("one_shard,tasks", [(50_000, 64), (60, 8)])
def test_trie_equals_direct_computation(spark, monkeypatch, one_shard, tasks):
    monkeypatch.setattr(prefix_trie, "ONE_SHARD_TURNS", one_shard)
    monkeypatch.setattr(prefix_trie, "SEQUENCES_PER_TASK", tasks)
    conversations = _conversations(1, 150)
    rows = [(c, i, role or None, text or None, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = prefix_trie.conversation_trie(turns, ids)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == direct_trie(conversations)


def test_shards_of_any_size_give_the_same_nodes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ONE_SHARD_TURNS", 10)
    monkeypatch.setattr(prefix_trie, "SEQUENCES_PER_TASK", 4)
    conversations = {c: t for c, t in _conversations(3, 60).items() if t}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    assert sorted(map(tuple, prefix_trie.conversation_trie(turns).collect()), key=str) == direct_trie(conversations)


def test_odd_turns(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 1, "user", "a"), (2, 2, "user", "b"), (2, 2, "user", "b"),
            (3, 1, None, None), (None, 1, "user", "a"), (4, 1, "user", "x" * 100_000)]
    expected = {1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "b"), ("user", "b")], 3: [("", "")], 4: [("user", "x" * 100_000)]}
    df = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, prefix_trie.conversation_trie(df).collect()), key=str) == direct_trie(expected)
    assert prefix_trie.conversation_trie(df.limit(0)).collect() == []


def test_closing_parentheses_equal_a_stack():
    rng = random.Random(4)
    for n in (1, 2, 31, 32, 33, 700, 5000):
        opens, depth, left = [True], 1, n - 1
        while depth:
            up = left > 0 and (depth == 1 or rng.random() < 0.55)
            opens.append(up)
            depth, left = (depth + 1, left - 1) if up else (depth - 1, left)
        stack, close = [], {}
        for i, up in enumerate(opens):
            stack.append(i) if up else close.__setitem__(stack.pop(), i)
        at = np.flatnonzero(opens)
        assert prefix_trie.Parentheses(np.array(opens)).find_close(at).tolist() == [close[i] for i in at.tolist()]
