"""Periodic runs against a search that tries every period at every place. All texts are made up."""

import hashlib
import random
import re

from tripyard.llm.periodic_runs import periodic_runs, run_report


def by_hand(text):
    words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period) and (start, stop - start) not in found:
                found[start, stop - start] = period  # the smallest one comes first
            start = stop - period + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rng):
    """Words of a small alphabet with repeated phrases, nested ones too."""
    words = []
    for _ in range(rng.randrange(1, 8)):
        phrase = rng.choices(["a", "A", "bb", "é", "c,"], k=rng.randrange(1, 9))
        phrase = phrase * rng.randrange(1, 5) + rng.choices("xyz", k=rng.randrange(3))
        words += phrase * rng.randrange(1, 7)
        words = words[: len(words) - rng.randrange(3)]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_match_a_search_of_all_periods(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "ab " * 5000, "a b " * 3 + "a", "x" * 40_000, *(made_up(rng) for _ in range(400))]
    texts.append(" ".join(f"w{i % 700}" for i in range(3000)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert found == {i: by_hand(t) for i, t in enumerate(texts)}
    assert sum(len(runs) for runs, _ in found.values()) > 500


def test_report(spark):
    docs = spark.createDataFrame(
        [(1, "so la la la la la la la! no no no no no no ok"), (1, None), (None, "a b c"), (2, "p q p q p q p q p r r r r r r r")], "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {(r.doc_id, r.n_runs): tuple(r)[2:] for r in run_report(docs).collect()}
    assert rows == {
        (1, 2): (1, 6, 1, 6000, sha("1,6,1\n8,6,1\n"), sha("so la la! no ok")),
        (1, 0): (None, None, None, None, sha(""), sha("")),
        (None, 0): (None, None, None, None, sha(""), sha("a b c")),
        (2, 2): (9, 7, 1, 7000, sha("0,9,2\n9,7,1\n"), sha("p q r")),
    }
    assert run_report(docs.limit(0)).count() == 0
