"""Held-out accuracy on made-up texts, and results for odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tripyard.llm import toxicity

PLAIN = [a + b + c for a in ("re", "the", "on", "in") for b in ("an", "ed", "or") for c in ("s", "ly", "er", "at", "é")]
RUDE = ["blorfing", "grunzel", "snarkwad"]  # made-up insults


def made_up(n, seed, rude=RUDE):
    rng, rows = random.Random(seed), []
    for i in range(n):
        words, toxic = rng.choices(PLAIN, k=rng.randrange(30, 200)), int(i % 5 == 0)
        for _ in range(len(words) // 25 + 1 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(rude)
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_up(500, 1)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1, x) for i, _, x in rows[:350]], "doc_id long, quality int, toxic int")
    return docs, labels, rows


def test_held_out_texts_and_misspellings(spark, tables):
    docs, labels, rows = tables
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    wrong = [i for i, _, toxic in rows[350:] if (found[i] >= toxicity.REJECT_FROM) != toxic]
    assert len(wrong) <= 3
    changed = made_up(200, 2, ["blorfingg", "grunzell", "snarkwadd"])
    scores = model.scores(pa.array([t for _, t, _ in changed]))
    toxic = np.array([x for *_, x in changed], bool)
    assert scores[toxic].min() > np.median(scores[~toxic])
    assert np.mean(scores[toxic]) > 0.5 > np.mean(scores[~toxic]) * 2


def test_odd_rows_and_filter(spark, tables):
    docs, labels, rows = tables
    odd = [(1000, None, None), (1001, "", 1.0), (None, "rean", 0.5), (1002, "rean " * 60_000, 0.0), (0, rows[0][1], 0.0)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    labels = labels.union(spark.createDataFrame([(7, 1, None), (7, 0, 5), (9999, 1, 1)], labels.schema))
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert {1000, 1001, 1002, None} <= set(ids) and 0 not in ids
    assert sum(i is not None and i < 350 and rows[i][2] for i in ids) <= 2
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_without_labels_nothing_is_rejected(spark, tables):
    docs, labels, _ = tables
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()
