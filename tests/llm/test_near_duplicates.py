"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

import tripyard.llm.near_duplicates as near_duplicates_module
from tripyard.llm.components import connected_components
from tripyard.llm.near_duplicates import near_duplicates, without_near_duplicates


def shingles(text, width):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = [(i, shingles(t, width)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                group[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


def texts(seed):
    """Copies, chains of small edits, and texts whose similarity lies around the threshold."""
    rng = random.Random(seed)
    words = ["Alpha", "beta", "Größe", "d,", "e", "é", *(f"w{i}" for i in range(300))]
    out = [None, "", " \n\t", "one", "One", "one two", "ONE  two ", "Éa b c", "éa b c", "x" * 30_000]
    for _ in range(12):
        text = rng.choices(words, k=rng.randrange(3, 120))
        for _ in range(rng.randrange(1, 9)):
            out.append(rng.choice(" \n").join(text))
            if rng.random() < 0.7:
                text = list(text)
                for _ in range(rng.randrange(1, 4)):
                    text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("width, block", [(2, 1_000), (5, 3)])
def test_groups_match_brute_force(spark, width, block, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_TEXTS", block)
    rows = [*enumerate(texts(width), 10)]
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in rows], "doc_id long, text string, kept int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width).collect()}
    assert found == brute_force(rows, width, 80)


def test_odd_rows(spark):
    text = "a b c d e f g"
    rows = [(3, text), (3, text), (None, text), (7, text), (8, None), (9, "p q"), (9, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs).collect())
    assert found == [("3", "3", True), ("3", "3", True), ("7", "3", False), ("8", "8", True),
                     ("9", "3", False), ("9", "3", False), ("None", "None", True)]
    assert sorted(str(r.doc_id) for r in without_near_duplicates(docs).collect()) == ["3", "8", "9", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_the_same_id(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    rows = [(5, one), (5, two), (5, two), (6, one), (7, two), (8, three), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = without_near_duplicates(docs).collect()
    assert sorted(r.text or "" for r in found) == ["", one, two, three]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95), (95, 100), (100, 90), (7, 7), (500, 500)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 90: 90, 95: 90, 100: 90}


def test_links_are_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long").mapInArrow(counted, "a long, b long")
    assert connected_components(links).filter("component = 0").count() == 51
    assert read.value == 50


def test_few_links_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    sc = spark.sparkContext
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sc.setJobGroup("few links", "components of a chain")
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    jobs = [sc.statusTracker().getJobInfo(i) for i in sc.statusTracker().getJobIdsForGroup("few links")]
    stages = {i: sc.statusTracker().getStageInfo(i) for job in jobs for i in job.stageIds}
    assert found.filter("component = 0").count() == 201
    assert sum(s.numCompletedTasks for s in stages.values() if s) < 1_500
