"""How often sequences' items occur after the ones before them, counted over a whole corpus.

Sequences lie in pieces, one row each. A piece asks for the counts of its distinct
contexts, which are 64-bit hashes. The questions are dealt out by context to buckets
that hold a bounded number each, so their number grows with the corpus; each bucket
adds up what all pieces have seen, and sends every piece the totals it asked for.
Contexts of single items are told apart by ``ITEM_BITS`` bits. Longer ones keep as many as
number the corpus's contexts, and eight more: about one in 250 shares another one's counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.word_hashes import mix

ITEM_BITS = 52
BUCKET_KEYS = 2_000_000  # contexts that are asked for in one bucket, about
_STEP = np.uint64(0x9E3779B97F4A7C15)

Asked = Callable[[dict], tuple[np.ndarray, np.ndarray]]


def squeezed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then all their second ones and so on, compressed."""
    data = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueezed(data: pa.Buffer, kind: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8].to_pybytes(), "little"), np.dtype(kind).itemsize
    if not count:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], count * width, "zstd"), np.uint8).reshape(width, count)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and each key's place among them."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return keys[new], place


def distinct_contexts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``distinct``, for rows of keys; each row is reduced by itself first, which takes less memory."""
    at = np.empty(keys.shape, np.int32)
    found = []
    for n, row in enumerate(keys):
        at[n], own = pd.factorize(row)
        found.append(own)
    ends = np.cumsum([0, *map(len, found)])
    own, place = distinct(np.concatenate(found))
    for row, start, stop in zip(at, ends, ends[1:]):
        row[:] = place[start:stop][row]
    return own, at


def _spare_bits(items: int) -> int:
    return max(0, 56 - int(items).bit_length())


def told_apart(keys: np.ndarray, items: int | None = None) -> np.ndarray:
    """The keys with the leading bits that tell single items apart, or the contexts of a corpus with so many ``items``."""
    spare = 64 - ITEM_BITS if items is None else _spare_bits(items)
    return keys & ~np.uint64((1 << spare) - 1)


def item_keys(items: np.ndarray) -> np.ndarray:
    """The contexts of single items."""
    return told_apart(mix(items + _STEP))


def contexts(items: np.ndarray, first: np.ndarray, longest: int) -> np.ndarray:
    """Row k: each item's hash together with the k items before it. ``first`` tells where sequences start.

    A sequence's first item is a mark that stands for all that comes before. The count
    of what precedes an item in row k is that of the item before it in row k - 1.
    """
    keys = np.zeros((longest + 1, len(items)), np.uint64)
    keys[0] = item_keys(items)
    for order in range(1, longest + 1):
        before = keys[order]
        before[1:] = keys[order - 1, :-1]
        before[first] = mix(np.array([order], np.uint64))
        before *= _STEP
        before += items
        before += np.uint64(order)
        keys[order] = mix(before)
    return keys


def slices(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of sorted keys starts and ends."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))


def packed(piece: int, keys: np.ndarray, values: np.ndarray, items: int) -> pa.RecordBatch:
    """A row for each bucket that has some of the sorted keys.

    The bits that only keys of single items have are kept apart from the others.
    """
    buckets, spare = bucket_count(items), np.uint64(_spare_bits(items))
    cuts = slices(keys, buckets)
    used = np.flatnonzero(np.diff(cuts))
    rows = []
    for i in used:
        own = keys[cuts[i] : cuts[i + 1]]
        rest = own & ((np.uint64(1) << spare) - np.uint64(1))
        parts = np.diff(own >> spare, prepend=np.uint64(0)), np.packbits(rest > 0), rest[rest > 0], values[cuts[i] : cuts[i + 1]]
        rows.append([squeezed(x) for x in parts])
    columns = [pa.array([row[n] for row in rows], pa.binary()) for n in range(4)]
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array(np.full(len(used), piece), pa.int64()), *columns], ["bucket", "piece", "keys", "longer", "rest", "numbers"])


def _unpacked(group: pa.Table, row: int, items: int) -> np.ndarray:
    steps, longer, rest = (unsqueezed(group.column(c)[row].as_buffer(), t) for c, t in (("keys", np.uint64), ("longer", np.uint8), ("rest", np.uint64)))
    keys = np.cumsum(steps, dtype=np.uint64) << np.uint64(_spare_bits(items))
    keys[np.unpackbits(longer, count=len(keys)).astype(bool)] |= rest
    return keys


PACKED = "bucket long, piece long, keys binary, longer binary, rest binary, numbers binary"


def totals(pieces: DataFrame, asked: Asked, items: int, known: DataFrame | None = None) -> DataFrame:
    """``piece``, ``bucket``, ``totals``, ``values``: the counts of each piece's distinct contexts, in their order.

    ``asked`` gives a row's contexts, shortest first, and how often each place is to be counted, ``items`` is
    about the number of all contexts. ``known`` holds further rows, packed for as many
    items, with a value for some contexts; ``values`` has them, and 0 for the others.
    """
    valued = known is not None

    def questions(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                keys, times = asked(row)
                own, at = distinct_contexts(keys)
                counts = np.zeros(len(own))
                for places in at:
                    counts += np.bincount(places, times, len(own))
                yield packed(row["piece"].as_py(), own, counts.astype(np.int64), items)

    def answers(group: pa.Table) -> pa.Table:
        piece = group.column("piece").to_numpy()
        numbers = [x.as_buffer() for x in group.column("numbers")]
        mine = np.flatnonzero(piece >= 0)
        parts = [_unpacked(group, i, items) for i in mine]
        if not parts:
            return pa.table({"piece": pa.array([], pa.int64()), "bucket": pa.array([], pa.int64()), "totals": pa.array([], pa.binary()), "values": pa.array([], pa.binary())})
        own, at = distinct(np.concatenate(parts))
        sums = np.zeros(len(own), np.int64)
        ends = np.cumsum([0, *map(len, parts)])
        for n, i in enumerate(mine):
            sums[at[ends[n] : ends[n + 1]]] += unsqueezed(numbers[i], np.int64)
        values = np.zeros(len(own), np.float32)
        for i in np.flatnonzero(piece < 0):
            given = _unpacked(group, i, items)
            place = np.minimum(np.searchsorted(own, given), len(own) - 1)
            found = own[place] == given
            values[place[found]] = unsqueezed(numbers[i], np.float32)[found]
        cut = [at[a:b] for a, b in zip(ends, ends[1:])]
        return pa.table({
            "piece": pa.array(piece[mine]), "bucket": group.column("bucket").take(pa.array(mine)),
            "totals": pa.array([squeezed(sums[x]) for x in cut], pa.binary()),
            "values": pa.array([squeezed(values[x] if valued else values[:0]) for x in cut], pa.binary())})

    rows = pieces.mapInArrow(questions, PACKED)
    rows = rows.union(known) if valued else rows
    return rows.groupBy("bucket").applyInArrow(answers, "piece long, bucket long, totals binary, values binary")


def bucket_count(items: int) -> int:
    return 1 + items // BUCKET_KEYS


def with_totals(pieces: DataFrame, found: DataFrame, result: Callable[[dict, np.ndarray, np.ndarray], pa.Table], schema) -> DataFrame:
    """Bring each piece together with its distinct contexts' counts and values, sorted by context."""

    def joined(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("bucket")
        sums, values = (np.concatenate([unsqueezed(x.as_buffer(), t) for x in right.column(c)]) for c, t in (("totals", np.int64), ("values", np.float32)))
        return result({c: left.column(c)[0] for c in left.column_names}, sums, values)

    return pieces.groupBy("piece").cogroup(found.groupBy("piece")).applyInArrow(joined, schema)


def chances(base: np.ndarray, counts: np.ndarray, before: np.ndarray, strengths: list[float]) -> np.ndarray:
    """Each item's chance after all its contexts, from the shortest to the longest.

    A context's own counts are mixed with the chance after the shorter one, which
    weighs as much as ``strengths`` sightings.
    """
    for count, total, strength in zip(counts, before, strengths):
        base = (count + strength * base) / (total + strength)
    return base
