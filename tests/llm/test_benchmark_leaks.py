"""Copied and reworded benchmark items are found in made-up documents; clean ones stay."""

import random

from tripyard.llm.benchmark_leaks import find_leaks, without_leaks


def test_leaks(spark):
    rng = random.Random(4)
    common, rare = ["the", "of", "and", "to", "in"], [a + b for a in "bcdfglmnprst" for b in ("ando", "erit", "ulon", "ixa", "omet", "usk", "ary", "ilo")]

    def text(n):
        return [rng.choice(common) if rng.random() < 0.4 else rng.choice(rare) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n)]

    items = [text(rng.randrange(12, 60)) for _ in range(30)] + [text(4)]
    docs, leaks = [], set()
    for i in range(300):
        words = text(rng.randrange(5, 400))
        if i % 6 == 0:
            item = rng.randrange(len(items))
            own = list(items[item])
            if i % 12 == 0 and len(own) > 8:  # reworded: words replaced or left out before the answer, case changed
                own = [w.upper() if rng.random() < 0.2 else w for k, w in enumerate(own) if rng.random() > 0.1 or 3 * k >= 2 * len(own) - 3]
                own[1] = "something"
            at = rng.randrange(len(words))
            words[at:at] = own
            leaks.add((i, item))
        docs.append((i, rng.choice([" ", "\n"]).join(words), 0.5))
    docs += [(1000, None, 1.0), (1001, "", None), (None, " ".join(items[0]), 0.0), (1002, "the of " * 20_000, 0.0), (0, docs[0][1], 0.0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, cosine double")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (77, None), (78, " ")], "item_id long, text string")

    rows = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == leaks | {(None, 0)}
    assert len(rows) == len(leaks) + 1 + sum(d == 0 for d, _ in leaks)
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(300), 1000, 1001, 1002} - {d for d, _ in leaks}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and without_leaks(docs, benchmark.limit(0)).count() == 305
    assert find_leaks(docs.limit(0), benchmark).count() == 0
