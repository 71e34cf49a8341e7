"""The trie of conversation beginnings: which conversations start with the same turns, and how many bytes that repeats.

1. Each turn is reduced to hashes and its size, and each conversation's turns are
   numbered. The hashes of the first d turns, combined, name the beginning of depth d.
2. A count-min sketch counts all beginnings. It never counts too few, so one that it
   counts once belongs to a single conversation, and so do all longer ones: these tails
   are nodes of their own, which need no other conversation's rows.
3. Only the beginnings that may be shared are shuffled and grouped exactly. What a node
   needs to know about its subtree is a sum over its conversations: each adds what
   belongs to the part of its path that no conversation with a smaller id has.

The sketch grows with the number of turns up to ``MOST_SLOTS``, 48 MB; beyond that, it
proves fewer beginnings to be alone, and more of them are grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.frames import checkpointed, joined_evenly

SKETCH_ROWS = 3
MOST_SLOTS = 1 << 27
PART = 1 << 16  # slots whose counts are added up together
ID_RANGE = 512  # neighbouring conversation ids that are written in one piece
BEGINNING = ["depth", "h1", "h2"]


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``depth``, ``h1``, ``h2``, ``bytes``, ``n_turns`` for every beginning of every conversation, the empty one too.

    Equal beginnings have equal hashes, 128 bits together; ``bytes`` is the size of the
    last text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = [F.xxhash64(F.lit(seed), role, text) for seed in (1, 2)]
    turns = turns.filter("conv_id is not null").select(
        "conv_id", F.lit(1).alias("has_turn"), F.col("turn").cast("long").alias("turn"), own[0].alias("t1"), own[1].alias("t2"),
        F.octet_length(text).cast("long").alias("bytes"))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    roots = ids.filter("conv_id is not null").distinct().selectExpr(
        "conv_id", "0 as has_turn", "cast(null as long) as turn", "0L as t1", "0L as t2", "0L as bytes")
    order = Window.partitionBy("conv_id").orderBy("has_turn", F.col("turn").asc_nulls_first(), "t1", "t2")
    placed = roots.unionByName(turns).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    until = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = [F.expr(f"bit_xor(xxhash64({seed}, depth, t1, t2))").over(until) for seed in (3, 4)]
    whole = path.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return placed.select(
        "conv_id", "depth", hashes[0].alias("h1"), hashes[1].alias("h2"), "bytes", F.max("depth").over(whole).alias("n_turns"))


def _slots(h1: np.ndarray, h2: np.ndarray, width: int) -> list[np.ndarray]:
    """The slot of each beginning in each row of the sketch; ``width`` is a power of two."""
    one, two = h1.view(np.uint64), h2.view(np.uint64) | np.uint64(1)
    return [((one + np.uint64(i) * two) >> np.uint64(20) & np.uint64(width - 1)).astype(np.int64) + i * width for i in range(SKETCH_ROWS)]


def repeated_slots(rows: DataFrame, width: int) -> np.ndarray:
    """A count-min sketch of the beginnings ``h1``, ``h2``, as one bit for each slot: whether it counts more than one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            found = np.concatenate(_slots(*(batch.column(c).to_numpy() for c in ("h1", "h2")), width))
            slots, times = np.unique(found, return_counts=True)
            counts[slots] = np.minimum(counts[slots] + times, 2)
        parts = counts.reshape(-1, min(PART, width))
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["part", "counts"])

    def added(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in group:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), np.uint8)
                total[part] = np.minimum(total[part] + counts, 2) if part in total else counts
        packed = [np.packbits(counts > 1).tobytes() for counts in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int64()), pa.array(packed, pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    parts = rows.select("h1", "h2").mapInArrow(counted, schema).repartition("part").mapInArrow(added, schema)
    size = min(PART, width) // 8
    bits = np.zeros(SKETCH_ROWS * width // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits[row.part * size : (row.part + 1) * size] = np.frombuffer(row.counts, np.uint8)
    return bits


def _counted_once(rows: DataFrame, width: int) -> Callable[[str, str], Column]:
    """A function of ``h1``, ``h2``: whether the sketch of ``rows`` proves that a beginning occurs once."""
    sketch = rows.sparkSession.sparkContext.broadcast(repeated_slots(rows, width))

    @F.pandas_udf("boolean")
    def once(h1: pd.Series, h2: pd.Series) -> pd.Series:
        found = [sketch.value[s >> 3] >> (7 - (s & 7)).astype(np.uint8) & 1 for s in _slots(h1.to_numpy(), h2.to_numpy(), width)]
        return pd.Series(np.minimum.reduce(found) == 0)

    return once


def _id_digests(ended: DataFrame) -> DataFrame:
    """For each beginning, ``ends_sha256`` of the ids ``conv_id``, in order and joined by commas.

    Ids are written range by range, and the ranges are read in order as a stream, so no
    task holds all ids of a beginning.
    """
    pieces = ended.groupBy(*BEGINNING, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, done = None, None, []
        for batch in batches:
            for *at, ids in zip(*(batch.column(c).to_pylist() for c in (*BEGINNING, "ids"))):
                if at == key:
                    digest.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = at, hashlib.sha256(ids.encode())
            yield batch_of(done)
            done = []
        if key:
            yield batch_of([(*key, digest.hexdigest())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [*zip(*rows)] if rows else [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*BEGINNING, "ends_sha256"])

    ordered = pieces.repartition(*BEGINNING).sortWithinPartitions(*BEGINNING, "range")
    return ordered.mapInArrow(digests, "depth long, h1 long, h2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    * ``conv_id``: the smallest id of the conversations that begin so; ``n_convs`` counts them
    * ``depth``: its number of turns, from 0, the empty beginning of all conversations
    * ``parent_conv_id``: the ``conv_id`` of the beginning without the last turn; null at depth 0
    * ``n_children``, ``n_leaves``: beginnings that are one turn longer, and those in its subtree
      that no conversation continues (itself, if none continues it)
    * ``saved_tokens``: over its subtree, the bytes of each last text times the conversations
      after the first that repeat it
    * ``ends_sha256``: digest of the ids of the conversations that end there, in order, joined by commas

    Turns count in the order of ``turn``, null first; equal numbers in an order of the
    contents' hashes. Repeated rows are turns like any others. Null roles and texts count
    as empty. Rows without a conversation id are left out. ``conversations`` may name
    further ones by ``conv_id``, which have no turns. Other columns are not read.
    """
    rows = checkpointed(beginnings(turns, conversations))
    width = min(MOST_SLOTS, 1 << max(10, (4 * rows.count()).bit_length()))
    once = _counted_once(rows, width)
    whole = Window.partitionBy("conv_id")
    rows = rows.withColumn("alone", once("h1", "h2")).withColumn("tail", F.min(F.when(F.col("alone"), F.col("depth"))).over(whole))
    rows = checkpointed(rows.drop("alone"))

    no_ids, own_id = F.sha2(F.lit(""), 256), F.sha2(F.col("conv_id").cast("string"), 256)
    ends_here = F.col("depth") == F.col("n_turns")
    tails = rows.filter("depth > tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (~ends_here).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(ends_here, own_id).otherwise(no_ids).alias("ends_sha256"))

    # The first beginning of each tail goes along, so that it finds its parent.
    shared = rows.filter("tail is null or depth <= tail").withColumn("stops", F.least("n_turns", "tail") == F.col("depth"))
    nodes = checkpointed(shared.groupBy(BEGINNING).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n"), F.count_if("stops").alias("n_stops")))
    paths = joined_evenly(shared, nodes, BEGINNING, "n")
    path = Window.partitionBy("conv_id").orderBy("depth")
    onward = path.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    owned = F.col("owner") == F.col("conv_id")
    # A conversation owns the last part of its path, and so perhaps a leaf and one child of each node before.
    paths = paths.select(
        *BEGINNING, "conv_id", "owner", ends_here.alias("ends"),
        F.lag("owner").over(path).alias("parent"),
        F.coalesce(F.lead(owned).over(path), ~ends_here).alias("child"),
        F.max(F.col("stops") & owned & (F.col("n") == F.col("n_stops"))).over(onward).alias("leaf"),
        F.sum(F.when(owned, 0).otherwise(F.col("bytes"))).over(onward).alias("repeated"))
    paths = checkpointed(paths)
    found = paths.groupBy(BEGINNING).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.count_if("child").alias("n_children"), F.count_if("leaf").alias("n_leaves"), F.sum("repeated").alias("saved_tokens"),
        F.count_if("ends").alias("n_ends"), F.min(F.when(F.col("ends"), F.col("conv_id"))).alias("ended"))
    found = checkpointed(found)
    several = found.filter("n_ends > 1").select(*BEGINNING, "n_ends")
    digests = _id_digests(joined_evenly(paths.filter("ends").select(*BEGINNING, "conv_id"), several, BEGINNING, "n_ends"))
    found = found.join(digests, BEGINNING, "left").withColumn("ends_sha256", F.coalesce(
        "ends_sha256", F.when(F.col("n_ends") == 0, no_ids).otherwise(F.sha2(F.col("ended").cast("string"), 256))))
    return found.select(tails.columns).union(tails)
