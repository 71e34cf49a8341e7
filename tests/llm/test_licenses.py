"""License phrases and similar notices against a plain Python search."""

import os
import random
import re

from tripyard.llm.licenses import CONTAINED, NOTICES, PHRASES, STEP, find_licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()]
    share = {}
    for label, notice in NOTICES:
        notice = set(notice.split())
        best = max((len(notice & set(words[i : i + 2 * STEP])) / len(notice) for i in range(0, max(1, len(words)), STEP)))
        if best >= CONTAINED:
            share[label] = max(best, share.get(label, 0))
    base = {label for _, label in hits}
    return (len(words), len(hits), min((i for i, _ in hits), default=None), max((i for i, _ in hits), default=None),
            ",".join(sorted(base)), ",".join(sorted(base | set(share))), 1.0 if hits else max(share.values(), default=0.0))


def as_tuple(r):
    return r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score


def test_made_up_texts(spark):
    rng = random.Random(3)
    fill = ["the", "license", "Été", "x1", "under", "software", "of", "mit", "2", "cc", "by"]
    texts = [None, "", "...", "CC BY-NC 4.0", "cc_by_nc cc by ncé, ecc by nc", "Released under the MIT License.\nunder THE mit-license",
             "Apache License, Version 2.0", "apache license version 20", "word " * 30_000 + "under the mit license"]
    for _ in range(120):
        words = rng.choices(fill, k=rng.randrange(0, 150))
        _, notice = rng.choice(NOTICES)
        part = [w for w in notice.split() if rng.random() < rng.choice([0.75, 0.85, 1.0])]
        at = rng.randrange(len(words) + 1)
        texts.append(rng.choice([" ", ", ", "\n"]).join(words[:at] + part + words[at:]))
    docs = spark.createDataFrame([(i // 2 if i > 4 else None, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, labels string, n_words int")
    rows = find_licenses(docs).collect()
    assert sorted(map(str, map(as_tuple, rows))) == sorted(str(by_hand(t)) for t in texts)
    assert find_licenses(docs.limit(0)).count() == 0


def test_all_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = find_licenses(docs).collect()
    assert len(rows) == len(texts) and any(r.labels for r in rows)
    assert all(as_tuple(r) == by_hand(texts[r.doc_id]) for r in rows)
