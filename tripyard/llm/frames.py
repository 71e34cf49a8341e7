"""Small helpers shared by the operators: checkpoints and bounded pieces of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.session import checkpointed

PIECE_BYTES = 1 << 20
HOT_KEYS = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the Parquet tables that lie side by side in a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def joined_evenly(rows: DataFrame, table: DataFrame, keys: list[str], held: str) -> DataFrame:
    """Join ``rows`` with the one row that ``table`` has for each key, however many rows share a key.

    ``held`` names the column of ``table`` that counts the key's rows. A key with more than
    one in ``HOT_KEYS`` of all rows is joined where its rows are; there are at most
    ``HOT_KEYS`` of them, so they can be sent to every task. The rest is shuffled. Both
    inputs are read more than once and should be stored.
    """
    total = table.agg(F.sum(held)).first()[0] or 0
    if total < HOT_KEYS:
        return rows.join(F.broadcast(table), keys)
    frequent = F.col(held) * HOT_KEYS > total
    hot = F.broadcast(table.filter(frequent))
    rest = rows.join(F.broadcast(table.filter(frequent).select(keys)), keys, "left_anti")
    return rows.join(hot, keys).unionByName(rest.join(table.filter(~frequent), keys))


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Join batches of small rows into ones of about ``size`` bytes."""
    held, n_bytes = [], 0
    for batch in batches:
        held.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= size:
            yield pa.concat_batches(held)
            held, n_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def text_pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts have about ``size`` bytes together.

    A longer text makes a run of its own; null texts become empty ones.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        ends = pc.cumulative_sum(pc.binary_length(batch.column(at)).cast(pa.int64())).to_numpy(zero_copy_only=False)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(ends.searchsorted(before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def summed(rows: DataFrame, total: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], size: int) -> np.ndarray:
    """Add up one array of ``size`` numbers from each task.

    The arrays are cut into parts, which are added in groups of at most 256 tasks and
    then all together; only the sum reaches the driver.
    """
    width = 8192

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = total(batches)
        if found is not None:
            cut = [found[i : i + width].astype(np.float64) for i in range(0, size, width)]
            used = [i for i, x in enumerate(cut) if x.any()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int64()), pa.array([cut[i].astype(np.float32).tobytes() for i in used], pa.binary())], ["part", "numbers"])

    def added(group: pa.Table) -> pa.Table:
        numbers = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in group.column("numbers"))
        return pa.table({"part": group.column("part")[:1], "numbers": pa.array([numbers.astype(np.float32).tobytes()], pa.binary())})

    schema = "part long, numbers binary"
    sums = rows.mapInArrow(parts, schema).withColumn("tasks", F.floor(F.spark_partition_id() / 256))
    sums = sums.groupBy("part", "tasks").applyInArrow(added, schema).groupBy("part").applyInArrow(added, schema)
    result = np.zeros(size)
    for row in sums.collect():
        result[row.part * width : (row.part + 1) * width] = np.frombuffer(row.numbers, np.float32)
    return result
