"""Near-duplicate documents by fingerprint: texts whose 64-bit SimHashes differ in few bits.

1. A text's fingerprint has a bit set where more than half of its word shingles' hashes
   have it set. Texts with the same fingerprint form a class, which goes on as one row.
2. Counting the set bits in each of 32 segments of two bits places a fingerprint in a
   space of 32 dimensions. The Manhattan distance there is never greater than the number
   of bits that differ.
3. The segments are dealt into two groups more than bits may differ. Two fingerprints
   within that distance then have the same counts in at least two groups. For each pair
   of groups, their counts are a cell of a grid, and fingerprints that share a cell are
   compared: first by their Manhattan distance, then bit by bit.
4. The connected components of the links are the groups of near duplicates.

Nothing is lost at any step. Cells of any size are compared in blocks, and each piece
of work returns only as many links as it takes to hold its fingerprints together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripyard.llm.blocks import in_blocks, link_batch, whole_groups
from tripyard.llm.components import connected_components
from tripyard.llm.frames import checkpointed, joined_evenly, read_table, text_pieces
from tripyard.llm.word_hashes import joined_words, word_spans

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555  # the lower bit of each segment
BLOCK = 1_000
MOST_HASHES = 1 << 17  # hashes whose bits are counted at a time
MOST_PAIRS = 1 << 21


def _majority_bits(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text, the bits that over half of its hashes have set; 0 without hashes."""
    counts = np.zeros((len(ends), 64), np.int64)
    for at in range(0, len(hashes), MOST_HASHES):
        bits = np.unpackbits(hashes[at : at + MOST_HASHES].astype(">u8").view(np.uint8)).reshape(-1, 64)
        texts = np.arange(np.searchsorted(ends, at, "right"), np.searchsorted(ends, at + len(bits), "left") + 1)
        starts = np.maximum(np.concatenate([[0], ends[texts[:-1]]]) - at, 0) if len(texts) > 1 else np.zeros(1, np.int64)
        filled = np.diff(starts, append=len(bits)) > 0
        counts[texts[filled]] += np.add.reduceat(bits, starts[filled], axis=0, dtype=np.int64)
    sizes = np.diff(ends, prepend=0)
    return np.packbits(2 * counts > sizes[:, None], axis=1).view(">u8")[:, 0].astype(np.uint64)


def _text_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    data, starts, stops, ends = word_spans(texts)
    out, to = joined_words(data, starts, stops, np.ones(len(starts), np.int64))
    words = np.diff(ends)
    shingles = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    held = np.cumsum(shingles)
    first = np.arange(held[-1]) - np.repeat(held - shingles, shingles) + np.repeat(ends[:-1], shingles)
    after = first + np.repeat(np.minimum(words, width), shingles)
    text = out.tobytes()
    hashes = [xxh64_intdigest(text[a:b], SEED) for a, b in zip(to[first].tolist(), (to[after] - 1).tolist())]
    return _majority_bits(np.array(hashes, np.uint64), held)


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """Replace the column ``text`` by ``fingerprint``, a 64-bit number.

    Words are runs of characters other than spaces and control characters from tab to
    carriage return, with A-Z as a-z. A text with fewer words than ``width`` has one
    shingle, all its words; null texts and texts without words have the fingerprint 0.
    """
    names = [c for c in docs.columns if c != "text"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(rows, "text"):
            found = _text_fingerprints(piece.column("text"), width).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(piece.column, names), pa.array(found)], [*names, "fingerprint"])

    return docs.mapInArrow(batches, docs.select(*names, F.lit(0).cast("long").alias("fingerprint")).schema)


def _places(fingerprints: np.ndarray) -> np.ndarray:
    """The count of each segment, written as 00, 01 or 11, so that distances are numbers of differing bits."""
    low, high = fingerprints & np.uint64(LOW_BITS), fingerprints >> np.uint64(1) & np.uint64(LOW_BITS)
    return low | high | (low & high) << np.uint64(1)


def _cells(fingerprint: Column, most_bits: int) -> Column:
    """The grid cells of a fingerprint, one for each pair of groups of segments."""
    low, high = fingerprint.bitwiseAND(LOW_BITS), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(LOW_BITS)
    place = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    groups = [sum(3 << 2 * s for s in range(g, SEGMENTS, most_bits + 2)) for g in range(most_bits + 2)]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(groups, 2)]
    return F.array(*(F.xxhash64(F.lit(i), place.bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first one that it hangs together with over the links."""
    labels = np.arange(n)
    while True:
        least = np.minimum(labels[a], labels[b])
        new = labels.copy()
        for end in (a, b, labels[a], labels[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _close(fingerprints: np.ndarray, cuts: np.ndarray, most_bits: int) -> np.ndarray:
    """For each row, the first one of its group that it hangs together with."""
    n, places = len(fingerprints), _places(fingerprints)
    last, a = np.repeat(cuts[1:], np.diff(cuts)), np.arange(len(fingerprints))
    links, held, apart = [np.array([a, a])], n, 1
    while len(a):
        a = a[a + apart < last[a]]
        near = a[np.bitwise_count(places[a] ^ places[a + apart]) <= most_bits]
        near = near[np.bitwise_count(fingerprints[near] ^ fingerprints[near + apart]) <= most_bits]
        links.append(np.array([near, near + apart]))
        held, apart = held + len(near), apart + 1
        if held > MOST_PAIRS + n:
            links = [np.array([np.arange(n), _roots(n, *np.hstack(links))])]
            held = n
    return _roots(n, *np.hstack(links))


def close_pairs(classes: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that hold together all ``fingerprint`` values that differ in at most ``most_bits`` bits."""
    rows = classes.select(F.col("fingerprint").alias("id"), F.explode(_cells(F.col("fingerprint"), most_bits)).alias("cell"))
    shared = rows.groupBy("cell").agg(F.count("*").alias("held"), F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("held > 1")
    rows = joined_evenly(rows, checkpointed(shared), ["cell"], "held").drop("held")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(parts, "cell"):
            ids = table.column("id").to_numpy()
            first = _close(ids.view(np.uint64), cuts, most_bits)
            apart = first != np.arange(len(ids))
            yield link_batch([np.array([ids[first[apart]], ids[apart]])])

    return in_blocks(rows, "cell").mapInArrow(batches, "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, width: int = 4, most_bits: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` for each row of ``docs``.

    Two rows are linked where their fingerprints differ in at most ``most_bits`` bits.
    ``component_id`` is the smallest id that can be reached over links; texts without
    words have a fingerprint too and are linked like any others. Rows without an id get
    the group's id but give none; without any in the group it is null. Rows that repeat
    an id are each judged by their own text. Other columns are not read.

    Each fingerprint lies in (``most_bits`` + 2) * (``most_bits`` + 1) / 2 cells, 15 by
    default, and random ones share a given cell with a chance of about one in 35,000.
    """
    found = checkpointed(fingerprints(docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")), width))
    classes = checkpointed(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("texts")))
    groups = connected_components(close_pairs(classes, most_bits)).withColumnsRenamed({"node": "fingerprint", "component": "root"})
    classes = checkpointed(classes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    roots = checkpointed(classes.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("held")))
    classes = checkpointed(joined_evenly(classes.drop("least"), roots, ["root"], "held").select("fingerprint", "component_id", "texts"))
    return joined_evenly(found, classes, ["fingerprint"], "texts").select("doc_id", "fingerprint", "component_id")


def documents_by_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by fingerprints of four-word shingles, written as 16 hexadecimal digits."""
    found = fingerprint_groups(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
