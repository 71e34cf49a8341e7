"""Counts and the count-based score against plain Python; the model on texts it hasn't seen."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tripyard.llm import context_counts, language_model
from tripyard.llm.language_model import text_log_probabilities


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def made_up():
    rng = random.Random(9)
    parts = ["ter", "min", "al", "os", "qui", "é", "ver", "Sta"]
    words = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(200)]
    texts = [" ".join(rng.choices(words, weights=range(1, 201), k=rng.randrange(60))) for _ in range(150)]
    return texts + [None, "", " \n ", "one\ttwo", "x" * 40_000, "qzx!jk vvwq", texts[0]]


def test_scores(spark, monkeypatch):
    texts = made_up()
    docs = spark.createDataFrame([(i if i != 8 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    counts = Counter(x for i, t in enumerate(texts) if i == 8 or i % 5 for x in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    found = []
    for keys, size in ((context_counts.BUCKET_KEYS, language_model.PIECE_BYTES), (500, 2_000)):
        monkeypatch.setattr(context_counts, "BUCKET_KEYS", keys)
        monkeypatch.setattr(language_model, "PIECE_BYTES", size)
        monkeypatch.setattr(language_model, "PIECE_LETTERS", size)
        rows = {r.doc_id: r for r in text_log_probabilities(docs, "doc_id % 5 <> 0").collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            own, row = tokens(text), rows[i if i != 8 else None]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(x in counts for x in own), total)
            assert row.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in own), rel=1e-5)
            assert row.score < 0 and row.training == (i == 8 or i % 5 > 0)
        found.append(rows)
    assert all(found[0][i].score == pytest.approx(found[1][i].score, rel=1e-3) for i in found[0])
    held_out = [r for i, r in found[0].items() if i is not None and i % 5 == 0 and i < 150 and r.n_tokens > 5]
    assert max(r.bits_per_byte for r in held_out) < 3 < found[0][155].bits_per_byte


def test_very_frequent_words():
    counts, before = np.array([[10**9, 3], [10**9, 0]]), np.array([[10**9 + 3] * 2, [10**9, 10**9]])
    often, seldom = np.log10(context_counts.chances(np.array([1e-3, 1e-300]), counts, before, [1.0, 20.0]))
    assert -1 < often < 0 and -20 < seldom < often


def test_order_counts(spark):
    ordered = "the cat sat on the mat and the dog lay by the door"
    texts = [ordered] * 20 + [ordered, " ".join(sorted(ordered.split()))]
    rows = text_log_probabilities(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), "doc_id < 20").collect()
    score = {r.doc_id: r.score for r in rows}
    assert score[20] > score[21] + 3


def test_every_context_is_counted():
    """Contexts of any number keep their own counts."""
    items = np.arange(3_000_000, dtype=np.uint64)
    keys = context_counts.contexts(items, np.array([0]), 2)
    assert len(np.unique(keys)) == keys.size


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert text_log_probabilities(docs, "true").count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert text_log_probabilities(one, "false").first().train_tokens == 0


def test_long_unseen_words_cost_as_much_per_letter_as_short_ones(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    rows = [(i, " ".join(word(rng.randrange(2, 9)) for _ in range(200)), True) for i in range(20)]
    rows += [(100 + n, word(n), False) for n in (100, 400, 40_000)]
    found = text_log_probabilities(spark.createDataFrame(rows, "doc_id long, text string, training boolean"), "training").collect()
    bits = {r.doc_id - 100: r.bits_per_byte for r in found if r.doc_id > 99}
    assert bits[400] == pytest.approx(bits[100], rel=0.15) and bits[40_000] == pytest.approx(bits[100], rel=0.15)
