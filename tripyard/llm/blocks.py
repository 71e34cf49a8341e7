"""Comparisons within large groups of rows, cut into pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Bring together each ``key``'s rows, or each pair of its ``blocks`` blocks, and sort by ``key``, ``one``, ``other``."""
    own = F.pmod(F.xxhash64("id"), "blocks")
    every = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (F.col("blocks") == 1) | (x != F.col("own")))
    pairs = F.transform(every, lambda x: F.struct(F.least("own", x).alias("one"), F.greatest("own", x).alias("other")))
    rows = rows.withColumn("own", own).select("*", F.inline(pairs)).drop("own", "blocks")
    return rows.repartition(key, "one", "other").sortWithinPartitions(key, "one", "other")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups of rows that ``in_blocks`` brought together, and where each group starts and ends."""

    def cut(table: pa.Table) -> np.ndarray:
        columns = [table.column(c).to_numpy() for c in (key, "one", "other")]
        return np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        table = pa.Table.from_batches(rest)
        starts = cut(table)
        if len(starts):
            yield table.slice(0, starts[-1]), np.concatenate([[0], starts])
            rest = table.slice(starts[-1]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, np.concatenate([[0], cut(table), [len(table)]])


def link_batch(links: list[np.ndarray]) -> pa.RecordBatch:
    a, b = np.hstack([np.zeros((2, 0), np.int64), *links]).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
