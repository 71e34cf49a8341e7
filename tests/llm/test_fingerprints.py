"""Fingerprint groups against a comparison of all pairs. All texts are made up."""

import random
import re

import pytest
import xxhash

from tripyard.llm import fingerprints as module
from tripyard.llm.fingerprints import close_pairs, fingerprint_groups
from tripyard.llm.components import connected_components


def fingerprint(text, width=4):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, most_bits=4):
    """The smallest key that each key of ``prints`` hangs together with."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    keys = sorted(prints)
    for n, i in enumerate(keys):
        for j in keys[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= most_bits:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in prints}


def test_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "MOST_HASHES", 100)
    rng, words = random.Random(1), ["Alpha", "beta", "Größe", "d,", *(f"w{i}" for i in range(200))]
    texts = [None, "", " \n", "one", "ONE", "one two three", "x" * 5000, "a a a a a a"]
    for _ in range(40):
        text = rng.choices(words, k=rng.randrange(1, 150))
        for _ in range(rng.randrange(1, 5)):
            texts.append(rng.choice([" ", " \t"]).join(text))
            text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(texts)
    rows = {3 * i: t for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows.items()], "doc_id long, text string, fingerprint int")
    found = fingerprint_groups(docs).collect()
    prints = {i: fingerprint(t) for i, t in rows.items()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups(prints)


@pytest.mark.parametrize("block, pairs", [(1_000, 1 << 21), (7, 20)])
def test_no_close_pair_is_lost(spark, monkeypatch, block, pairs):
    """Clusters around a few fingerprints, with up to 4, just over 4 and many bits changed."""
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "MOST_PAIRS", pairs)
    rng, prints = random.Random(2), {0, 2**64 - 1, 0b1111, 0b11111 << 59}
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            prints.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 5, 6, 20])))
    signed = {p - 2**64 if p >> 63 else p: p for p in prints}
    classes = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r.node: r.component for r in connected_components(close_pairs(classes, 4)).collect()}
    assert {p: found.get(p, p) for p in signed} == groups(signed)


def test_odd_rows(spark):
    text = "a b c d e f g"
    rows = [(7, text), (7, text), (None, text), (3, text), (8, None), (9, ""), (9, text), (None, "x y z")]
    found = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [
        ("3", "3"), ("7", "3"), ("7", "3"), ("8", "8"), ("9", "3"), ("9", "8"), ("None", "3"), ("None", "None")]
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
