"""Recall and exact scores against brute force, with equal vectors and unusable ones."""

import numpy as np

from tripyard.llm import vector_search
from tripyard.llm.vector_search import nearest


def brute_force(rows, every, most):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and len(v) == 16}
    usable = {i: v for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    ids, matrix = np.array(sorted(usable)), np.array([usable[i] for i in sorted(usable)])
    found = {}
    for q in ids[ids % every == 0]:
        scores = matrix @ usable[q]
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != q][:most]
        found[int(q)] = [(int(ids[i]), scores[i]) for i in order]
    return found


def test_recall_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 500)
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 1, (1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[40] *= 9 / np.linalg.norm(vectors[40])  # so long that its copies are its own nearest vectors
    vectors[np.linalg.norm(vectors, axis=1) > 9.1] /= 2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32).astype(float))]
    same = rows[40][1]
    rows += [(2000 + i, same) for i in range(400)]
    rows += [(3000, None), (3020, []), (3040, [0.0] * 16), (3060, [float("nan")] * 16), (3080, [None] + [1.0] * 15),
             (3100, [float("inf")] * 16), (3120, [1.0] * 5), (None, same), (20, rows[20][1])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    wanted = brute_force(rows, 20, 20)
    assert set(found) == set(wanted) and {len(v) for v in found.values()} == {20}
    recall = np.mean([len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) / 20 for q in wanted])
    assert recall >= 0.95
    # Equal vectors are one point of the graph: the copies with the smallest ids come back, in order.
    assert [i for i, _ in found[40]] == [i for i, _ in wanted[40]] == list(range(2000, 2020))
    assert [i for i, _ in found[2000]] == [40, *range(2001, 2020)]
    by_id = dict(rows[:-2])
    assert all(abs(s - np.dot(by_id[q], by_id[i])) < 1e-9 for q, near in found.items() for i, s in near)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(table).collect()] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest(table.limit(0)).count() == 0
    assert nearest(table.limit(1)).count() == 0
