"""The trie of conversation beginnings against one built in memory. All chat turns here are made up."""

import hashlib
import random

import pytest

from tripyard.llm import prefix_trie as module
from tripyard.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_hand(logs):
    """``logs`` maps each conversation to its turns."""
    members = {}
    for conv, log in logs.items():
        for depth in range(len(log) + 1):
            members.setdefault(tuple(log[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(logs[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(rng, n):
    logs = {}
    for conv in rng.sample(range(-50, 5000), n):
        log = list(rng.choice([*logs.values(), []]))[: rng.randrange(9)] if rng.random() < 0.7 else []
        log += [(rng.choice(["user", "bot", ""]), rng.choice(["hi", "why?", "", "é" * 9])) for _ in range(rng.randrange(4))]
        logs[conv] = log
    return logs


@pytest.mark.parametrize("slots, ids", [(1 << 27, 512), (8, 3)])
def test_trie_matches_one_in_memory(spark, monkeypatch, slots, ids):
    """With a sketch that is large enough, and with one so small that it proves nothing."""
    monkeypatch.setattr(module, "MOST_SLOTS", slots)
    monkeypatch.setattr(module, "ID_RANGE", ids)
    logs = made_up(random.Random(slots), 150)
    rows = [(conv, 10 * i if i else None, role or None, text or None, "x") for conv, log in logs.items() for i, (role, text) in enumerate(log)]
    rows += [(None, 0, "user", "hi", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    convs = spark.createDataFrame([(c,) for c in [*logs, *logs]], "conv_id long")
    found = prefix_trie(turns, convs)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(logs)


def test_few_rows(spark):
    turns = spark.createDataFrame([(5, 1, "user", "hi"), (5, 1, "user", "hi")], "conv_id long, turn int, role string, text string")
    hi = ("user", "hi")
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == by_hand({5: [hi, hi]})
    assert prefix_trie(turns.limit(0)).count() == 0
