"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification.

1. Each text becomes its set of word shingles. One fixed permutation scatters the
   shingles over a ring of 2**22 places; a second one, shifted on by one place for
   each coordinate, gives all 200 signature coordinates.
2. Texts with the same set form a class. One member stands for it from here on.
3. Five coordinates make a band. Representatives that share one are candidates
   unless their sizes, or one bit of each coordinate, rule the similarity out.
   Candidates that hang together make a cell.
4. Within each cell, all sets are compared exactly, by a product of the matrix of
   texts and shingles with itself. Bands and cells of any size are cut into blocks,
   and each pair of blocks is a piece of work of bounded size.
5. Groups are the connected components of the confirmed links. Each piece of work
   returns only as many links as it takes to hold its groups together.

At a similarity of 0.8, two texts share none of the 40 bands with a chance of one
in 7 million, and their bits rule them out with one in 50 million. There is no cap
on the size of a class, a band, a cell or a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.blocks import in_blocks, link_batch, whole_groups
from tripyard.llm.components import connected_components
from tripyard.llm.frames import checkpointed, joined_evenly, read_table, text_pieces
from tripyard.llm.word_hashes import mix, shingle_hashes, word_hashes

BANDS, BAND_ROWS = 40, 5
RING = 1 << 22
BITS = ["b0", "b1", "b2", "b3"]
MOST_ROWS = 1 << 13  # shingles whose coordinates are held at a time
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 300_000
COLUMNS = 1 << 12  # shingles in a piece of the matrix


class _Signer:
    """Signatures from two permutations of the ring."""

    def __init__(self) -> None:
        rng = np.random.default_rng(20)
        size = BANDS * BAND_ROWS
        self.scatter = rng.permutation(RING).astype(np.int32)
        order = rng.permutation(RING).astype(np.int32)
        # Row i of this view is the second permutation, read from place i on: all its shifts at once.
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: size - 1]]), size)
        self.weights = mix(np.arange(1, size + 1, dtype=np.uint64)).reshape(BANDS, BAND_ROWS) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The least place of any shingle, for each coordinate."""
        places = self.scatter[(shingles & np.uint64(RING - 1)).astype(np.int64)]
        least = self.shifted[places[:MOST_ROWS]].min(axis=0)
        for at in range(MOST_ROWS, len(places), MOST_ROWS):
            np.minimum(least, self.shifted[places[at : at + MOST_ROWS]].min(axis=0), out=least)
        return least

    def bands(self, signature: np.ndarray) -> np.ndarray:
        """A key for each band; equal where all the band's coordinates are."""
        keys = mix(signature.astype(np.uint64) + np.uint64(1)).reshape(BANDS, BAND_ROWS) * self.weights
        return mix(keys.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)

    def bits(self, signature: np.ndarray) -> np.ndarray:
        """The last bit of each coordinate, in four numbers."""
        packed = np.zeros(8 * len(BITS), np.uint8)
        packed[: len(signature) // 8] = np.packbits((signature & 1).astype(np.uint8))
        return packed.view(np.int64)


@cache
def _signer() -> _Signer:
    """The one signer of a Python process; it takes longer to make than a small task's texts to sign."""
    return _Signer()


def _shingle_sets(piece: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    words, ends = word_hashes(piece.column("text"))
    return (shingle_hashes(words[a:b], width) for a, b in zip(ends, ends[1:]))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """For each row of ``id``, ``text``: the size of its shingle set, two keys of the whole set, its bits and its band keys."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = _signer()
        for piece in text_pieces(rows, "text"):
            sizes, keys, bits, bands = [], [], [], []
            for shingles in _shingle_sets(piece, width):
                sizes.append(len(shingles))
                keys.append((mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)))
                signature = signer.signature(shingles) if len(shingles) else np.zeros(0, np.int32)
                bits.append(signer.bits(signature))
                bands.append(signer.bands(signature) if len(shingles) else signature.astype(np.int64))
            numbers = np.hstack([np.array(keys, np.uint64).view(np.int64), np.array(bits)]).T
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(sizes, pa.int64()), *map(pa.array, numbers), _lists(bands)],
                ["id", "n_shingles", "key", "key2", *BITS, "bands"])

    longs = ", ".join(f"{name} long" for name in ["id", "n_shingles", "key", "key2", *BITS])
    return docs.mapInArrow(batches, f"{longs}, bands array<long>")


def _full_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` by ``shingles``, the text's set."""
    names = [c for c in texts.columns if c != "text"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(rows, "text"):
            columns = [piece.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, _lists([*_shingle_sets(piece, width)])], [*names, "shingles"])

    return texts.mapInArrow(batches, texts.select(*names, F.lit(None).cast("array<long>").alias("shingles")).schema)


def _roots(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it hangs together with."""
    labels = np.arange(len(alike), dtype=np.int32)
    while True:
        least = np.minimum(labels, np.where(alike, labels, len(alike)).min(axis=1))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least.astype(np.int32)


def _links(ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
    apart = roots != np.arange(len(ids))
    return np.array([ids[roots[apart]], ids[apart]])


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that hold together the texts of each band that may be similar.

    Of the coordinates in which two sets differ, half have different last bits. The
    limit lies six standard deviations above what the similarity leads to.
    """
    share, coordinates = (1 - percent / 100) / 2, BANDS * BAND_ROWS
    limit = coordinates * share + 6 * (coordinates * share * (1 - share)) ** 0.5

    def may_be(sizes: tuple[np.ndarray, np.ndarray], bits: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        differ = np.bitwise_count(bits[0] ^ bits[1]).sum(axis=-1, dtype=np.int32)
        return (100 * np.minimum(*sizes) >= percent * np.maximum(*sizes)) & (differ <= limit)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(parts, "band"):
            ids, sizes = table.column("id").to_numpy(), table.column("n_shingles").to_numpy()
            bits = np.array([table.column(b).to_numpy() for b in BITS]).T.view(np.uint64)
            twos = cuts[:-1][np.diff(cuts) == 2]
            twos = twos[may_be((sizes[twos], sizes[twos + 1]), (bits[twos], bits[twos + 1]))]
            links = [np.array([ids[twos], ids[twos + 1]])]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a > 2:
                    alike = np.array([may_be((sizes[i], sizes[a:b]), (bits[i], bits[a:b])) for i in range(a, b)])
                    links.append(_links(ids[a:b], _roots(alike)))
            yield link_batch(links)

    return in_blocks(rows, "band").mapInArrow(batches, "a long, b long")


def _alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``percent`` hundredths."""
    sizes = np.array([len(s) for s in sets])
    values, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[counts[at] > 1]
    at = column[at[counts[at] > 1]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, COLUMNS):
        a, b = np.searchsorted(at, [start, start + COLUMNS])
        matrix = np.zeros((len(sets), min(COLUMNS, int(at[-1]) + 1 - start)), np.float32)
        matrix[owner[a:b], at[a:b] - start] = 1
        shared += matrix @ matrix.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def _confirmed(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that hold together the texts of each cell whose sets are similar."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(parts, "cell"):
            ids, lists = table.column("id").to_numpy(), table.column("shingles").combine_chunks()
            values, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            links = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                links.append(_links(ids[a:b], _roots(_alike([values[ends[i] : ends[i + 1]] for i in range(a, b)], percent))))
            yield link_batch(links)

    return in_blocks(sets, "cell").mapInArrow(batches, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for each row of ``docs``.

    Two rows are linked where their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. ``component_id`` is the smallest
    id that can be reached over links, and ``kept`` marks the row that has it.

    A text with fewer words than ``width`` has one shingle, all its words. Null
    texts and texts without words have none and are linked with nothing. Rows
    without an id are linked with nothing and kept; their component is null. The
    texts of an id that occurs more than once count as linked. Other columns are
    not read.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    found = checkpointed(sketches(docs, width))
    usable = found.filter("n_shingles > 0 and id is not null")
    same = ["key", "key2", "n_shingles"]
    classes = usable.groupBy(same).agg(F.min("id").alias("rep"), F.count("*").alias("texts"))
    members = checkpointed(joined_evenly(usable, classes, same, "texts").drop("texts"))
    reps = members.filter("id = rep")
    rows = reps.select("id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"), F.count("*").alias("held"))
    rows = rows.join(shared.filter("held > 1").drop("held"), "band").join(reps.select("id", "n_shingles", *BITS), "id")
    cells = checkpointed(connected_components(_candidates(rows, percent)).select(F.col("node").alias("id"), F.col("component").alias("cell")))

    work = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_TEXTS))
    blocks = reps.select("id", "n_shingles").join(cells, "id").groupBy("cell").agg(F.ceil(F.sum(work)).alias("blocks"))
    links = _confirmed(_full_sets(docs.join(cells.join(blocks, "cell"), "id"), width), percent)
    several = members.groupBy("id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).filter("a < b")
    groups = connected_components(links.union(several.select("a", "b")))

    grouped = members.join(groups, F.col("rep") == F.col("node"), "left").select(
        "id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    alone = found.filter("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.union(alone).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.expr("id <=> component_id").alias("kept"))


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``_key``: the ``doc_id``, or a number above 2**62 where another text has that id too."""
    own = F.xxhash64("text")
    shared = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.min(own).alias("_first"), F.max(own).alias("_last"))
    shared = checkpointed(shared.filter("_first < _last").drop("_last"))
    if shared.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    other = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).bitwiseOR(F.lit(1 << 62))
    return docs.join(shared, "doc_id", "left").withColumn("_key", F.when(own != F.col("_first"), other).otherwise(F.col("doc_id")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows without an id or without words all stay, but of rows that repeat both id and
    text, one stays. Different texts with the same id are compared like any others;
    all but one of them come after the other ids when the row that stays is chosen.
    """
    keyed = _with_row_keys(docs)
    found = near_duplicates(keyed, width, percent, id="_key")
    rest = keyed.join(found.filter("not kept").select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti")
    place = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return rest.withColumn("_place", place).filter("_place = 1 or _key is null").select(docs.columns)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by near-identical text, compared on two-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=2)
