"""Approximate nearest neighbours by inner product, over robustly pruned directed graphs.

Equal vectors are indexed once. The others are dealt into shards of bounded size, and
each shard gets a graph: greedy searches from a fixed entry propose neighbours for
every vector, and of these only such stay as no closer neighbour already leads to,
by a relaxed distance. A beam search then walks each shard's graph for every query,
and the best of all shards are kept.

To make the nearest vectors those of largest inner product, every vector gets one
more coordinate that brings all of a shard to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.frames import checkpointed, read_table

SHARD = 4_000  # vectors in a graph, on average
QUERIES = 20_000  # queries that are searched together in a shard
DEGREE, BEAM, RELAXED = 24, 40, 1.2
ASKED_BEAM = 80  # how many points a query keeps while it searches
BATCH = 256


def _beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, entry: int, beam: int, by_product: bool) -> np.ndarray:
    """The ``beam`` best points that a walk from the entry finds, for all queries at once.

    At each step every query visits its best point not yet visited, and keeps the
    best of that point's neighbours and of those it had.
    """
    n = len(queries)
    norms = np.zeros(len(points), np.float32) if by_product else np.einsum("ij,ij->i", points, points)
    weight = 1 if by_product else 2
    best = np.full((n, beam), len(points))
    far = np.full((n, beam), np.inf, np.float32)
    visited = np.ones((n, beam), bool)
    best[:, 0], far[:, 0], visited[:, 0] = entry, norms[entry] - weight * queries @ points[entry], False
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, entry] = True
    active = np.arange(n)
    while len(active):
        left = np.where(visited[active], np.inf, far[active])
        at = left.argmin(axis=1)
        going = np.isfinite(left[np.arange(len(active)), at])
        active, at = active[going], at[going]
        if not len(active):
            break
        visited[active, at] = True
        near = edges[best[active, at]]
        new = ~seen[active[:, None], near] & (near < len(points))
        seen[active[:, None], near] = True
        safe = np.where(new, near, 0)
        product = np.einsum("qd,qkd->qk", queries[active], points[safe])
        reach = np.where(new, norms[safe] - weight * product, np.inf)
        every, dist = np.hstack([best[active], near]), np.hstack([far[active], reach])
        done = np.hstack([visited[active], ~new])
        order = np.argpartition(dist, beam - 1, axis=1)[:, :beam]
        pick = np.arange(len(active))[:, None]
        best[active], far[active], visited[active] = every[pick, order], dist[pick, order], done[pick, order]
    return best


def _pruned(points: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each point, at most DEGREE of the proposed neighbours, none much closer to one kept before than to the point."""
    rows = np.arange(len(own))
    usable = (near < len(points)) & (near != own[:, None])
    at = np.where(usable, near, own[:, None])
    vectors = points[at]
    norms = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = norms[:, :, None] + norms[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
    away = np.where(usable, ((vectors - points[own][:, None]) ** 2).sum(axis=2), np.inf)
    kept = np.full((len(own), DEGREE), len(points))
    for place in range(DEGREE):
        first = away.argmin(axis=1)
        left = np.isfinite(away[rows, first])
        if not left.any():
            break
        kept[left, place] = at[rows, first][left]
        away[(RELAXED**2 * between[rows, first] <= away) | (at == at[rows, first][:, None])] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Each point's neighbours (filled up with the number of points), and the entry: the point nearest to the mean.

    Starts from random neighbours. Twice, searches over the graph so far propose new
    ones for every point; then each point is also offered those that chose it.
    """
    rng = np.random.default_rng(6)
    n = len(points)
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = np.vstack([rng.integers(0, n, (n, DEGREE)), np.full((1, DEGREE), n)])
    for _ in range(2):
        for start in range(0, n, BATCH):
            own = np.arange(start, min(n, start + BATCH))
            found = _beam_search(points, edges, points[own], entry, BEAM, by_product=False)
            edges[own] = _pruned(points, own, np.hstack([found, edges[own]]))
        ends, starts = edges[:n].ravel(), np.repeat(np.arange(n), DEGREE)
        starts = starts[ends < n]
        ends = ends[ends < n]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        place = np.arange(len(ends)) - np.searchsorted(ends, ends)
        back = np.full((n, 2 * DEGREE), n)
        fits = place < back.shape[1]
        back[ends[fits], place[fits]] = starts[fits]
        for start in range(0, n, BATCH):
            own = np.arange(start, min(n, start + BATCH))
            edges[own] = _pruned(points, own, np.hstack([edges[own], back[own]]))
    return edges, entry


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _search(vectors: pa.Table, queries: pa.Table, most: int) -> pa.Table:
    """The ``most + 1`` best vectors of one shard for each query, which may be among them."""
    if not vectors.num_rows or not queries.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "class": pa.array([], pa.int64())})
    points = _matrix(vectors.column("vector").combine_chunks()).astype(np.float32)
    asked = _matrix(queries.column("vector").combine_chunks()).astype(np.float32)
    lengths = (points**2).sum(axis=1)
    level = np.hstack([points, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]])
    edges, entry = build_graph(level)
    flat = np.hstack([asked, np.zeros((len(asked), 1), np.float32)])
    beam = min(len(points), max(ASKED_BEAM, 2 * most))
    ids, classes = queries.column("query_id").to_numpy(), vectors.column("class").to_numpy()
    exact, exact_asked = (_matrix(t.column("vector").combine_chunks()) for t in (vectors, queries))
    found = []
    for start in range(0, len(flat), BATCH):
        best = _beam_search(level, edges, flat[start : start + BATCH], entry, beam, by_product=True)
        there, at = best < len(points), np.minimum(best, len(points) - 1)
        scores = np.where(there, np.einsum("qd,qkd->qk", exact_asked[start : start + BATCH], exact[at]), -np.inf)
        order = np.lexsort((classes[at], -scores), axis=1)[:, : most + 1]
        at, there = np.take_along_axis(at, order, 1), np.take_along_axis(there, order, 1)
        found.append((np.repeat(ids[start : start + BATCH], there.sum(axis=1)), classes[at[there]]))
    return pa.table({"query_id": np.concatenate([q for q, _ in found]), "class": np.concatenate([c for _, c in found])})


def nearest(vectors: DataFrame, every: int = 20, most: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the nearest vectors of each row whose id ``every`` divides.

    ``score`` is the inner product in double precision; the largest comes first, and
    ties go to the smaller id. A query is no neighbour of its own. Rows with a null id,
    and vectors that are null, empty or zero, hold a null or a number that isn't
    finite, or have another length than most, take no part. Of rows that repeat an id,
    the one with the smallest vector counts. Other columns are not read.
    """
    rows = vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if sizes:
        rows = rows.filter(F.size("vector") == sizes[0]["size"])
    rows = checkpointed(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))

    # The first most + 1 of equal vectors are all that a query can need.
    key = F.xxhash64("vector")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = rows.withColumn("place", place).filter(F.col("place") <= most + 1)
    classes = copies.groupBy("vector").agg(F.min("vec_id").alias("class"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    classes = checkpointed(classes)
    total = classes.count()
    shards = max(1, -(-total // SHARD))
    dealt = classes.select("class", "vector", F.pmod(key, F.lit(shards)).alias("shard"))

    queries = rows.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector")
    blocks = max(1, -(-rows.count() // every // QUERIES))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
    asked = queries.select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    held = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        lambda held, asked: _search(held, asked, most), "query_id long, class long")

    product = F.aggregate(F.zip_with("vector", "other", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = found.join(classes.withColumnRenamed("vector", "other"), "class").join(queries, "query_id").select(
        "query_id", product.alias("score"), F.explode("ids").alias("vec_id")).filter("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return nearest(read_table(spark, sf_dir, "embeddings"))
