"""Benchmark items that stand in documents, also in other words.

1. A randomised singular value decomposition of the TF-IDF matrix of all documents'
   passages and the benchmark's items gives a latent space. Each task multiplies its
   own passages; only matrices of fixed size are added up.
2. Every passage is compared with every item by cosine in that space.
3. Close pairs are checked on the words themselves: the longest common subsequence
   must hold most of the item, and of its end, where an answer stands.

The benchmark is handled in slices of bounded size, which tasks hold in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.frames import read_table, summed, text_pieces
from tripyard.llm.word_hashes import word_hashes

SLICE = 5_000  # benchmark items that are handled together, on average
HALF = 32  # words in half a passage; passages overlap by half
RANK, SPARE = 96, 8  # dimensions of the latent space, and further ones while it is fitted
COMMON = 0.02  # terms that occur more often in a half passage, on average, have no weight,
KEPT = 8  # unless they are among so many rarest of an item
CLOSE = 0.6  # least cosine of a pair that is checked, times that of a passage which holds the item among other words
SHARED, ANSWER_SHARED = 0.6, 0.5  # least share of an item's words, and of its last third's, in the common subsequence
SHORT = 8  # items with fewer words must be there in full
PIECE = 1 << 18  # bytes of text whose terms are multiplied at a time


@dataclass
class Items:
    """A slice of the benchmark: its items' words, and all distinct words in order.

    ``rarity`` is each one's inverse frequency; ``weights`` are the same but 0 for common words.
    """

    ids: list
    words: list[np.ndarray]
    terms: np.ndarray
    rarity: np.ndarray
    weights: np.ndarray

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All words, each text's end among them, and its first half passage; the half passages and terms of weighty words."""
        words, ends = word_hashes(texts)
        halves = np.concatenate([[0], np.cumsum(-(-np.diff(ends) // HALF) + 1)])  # an empty one parts the texts
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        at = np.flatnonzero((self.terms[place] == words) & (self.weights[place] > 0))
        text = np.searchsorted(ends, at, side="right") - 1
        return words, ends, halves, halves[text] + (at - ends[text]) // HALF, place[at]

    def matrix(self) -> np.ndarray:
        """One row of TF-IDF weights of length 1 for each item."""
        found = np.zeros((len(self.words), len(self.terms)), np.float32)
        for row, words in zip(found, self.words):
            np.add.at(row, np.searchsorted(self.terms, words), 1)
        found *= self.weights
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def _added(texts: DataFrame, part: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """The sum over all texts of ``part(texts)``, an array of ``size`` numbers."""

    def total(rows: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((part(piece.column("text")) for piece in text_pieces(rows, "text", PIECE)), np.zeros(size))

    return summed(texts.select("text"), total, size)


def _weighted(texts: DataFrame, ids: list, words: list[np.ndarray]) -> Items:
    """The items with their terms' inverse frequencies in all texts."""
    terms = np.unique(np.concatenate(words))
    items = Items(ids, words, terms, np.ones(len(terms)), np.ones(len(terms)))

    def held(part: pa.Array) -> np.ndarray:
        _, _, halves, _, term = items.hits(part)
        return np.concatenate([np.bincount(term, minlength=len(items.terms)), [halves[-1]]])

    counts = _added(texts, held, len(items.terms) + 1)
    items.rarity = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1
    rare = counts[:-1] <= COMMON * counts[-1]
    for own in words:
        at = np.unique(np.searchsorted(items.terms, own))
        rare[at[np.argsort(counts[at], kind="stable")[:KEPT]]] = True
    items.weights = np.where(rare, items.rarity, 0)
    return items


def _latent(texts: DataFrame, items: Items) -> np.ndarray:
    """Terms by dimensions: the leading right singular vectors of all passages and items.

    The items weigh as much as all passages together, so that the space holds them.
    """
    size = min(RANK + SPARE, len(items.terms))
    basis = np.random.default_rng(12).normal(size=(len(items.terms), size)).astype(np.float32)
    own = items.matrix()


    def product(part: pa.Array) -> np.ndarray:
        """The passages' matrix, transposed, times itself, times the basis; then the number of passages."""
        *_, passage, term = items.hits(part)
        if not len(term):
            return np.zeros(basis.size + 1)
        value = items.weights[term].astype(np.float32)
        _, first, at = np.unique(passage // 2, return_index=True, return_inverse=True)
        value /= np.sqrt(np.add.reduceat(value**2, first))[at]
        shadow = np.add.reduceat(basis[term] * value[:, None], first)
        order = np.argsort(term, kind="stable")
        used, start = np.unique(term[order], return_index=True)
        result = np.zeros(basis.shape, np.float32)
        result[used] = np.add.reduceat(shadow[at[order]] * value[order][:, None], start)
        return np.concatenate([result.ravel(), [len(first)]])

    total = _added(texts, product, basis.size + 1)
    total = total[:-1].reshape(basis.shape) + max(total[-1], 1) / len(own) * (own.T @ (own @ basis))
    return np.linalg.svd(total, full_matrices=False)[0][:, :RANK].astype(np.float32)


def _missing(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Which of an item's words are missing from the longest common subsequence, as bits."""
    full = left = (1 << length) - 1
    for word in words:
        if mask := masks.get(word):
            both = left & mask
            left = ((left + both) | (left - both)) & full
    return left


class Detector:
    """Finds the items of a slice in texts."""

    def __init__(self, items: Items, latent: np.ndarray) -> None:
        self.items, self.latent = items, latent * items.weights[:, None].astype(np.float32)
        own = items.matrix() @ latent
        self.own = own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
        lengths = np.array([len(words) for words in items.words])
        self.least = CLOSE * np.sqrt(np.minimum(lengths / (2 * HALF), 1))
        self.plain = [items.rarity[np.searchsorted(items.terms, words)].tolist() for words in items.words]
        self.masks = []
        for words in items.words:
            masks: dict[int, int] = {}
            for i, word in enumerate(words.tolist()):
                masks[word] = masks.get(word, 0) | 1 << i
            self.masks.append(masks)

    def share(self, item: int, words: np.ndarray) -> float:
        """The share of the item that a stretch of twice its length holds in order, or 0 if that is too little."""
        length, words = len(self.items.words[item]), words.tolist()
        if self._held(item, 0, words) < SHARED:
            return 0.0
        best = 0.0
        for at in range(0, max(1, len(words) - length + 1), length // 2 + 1):
            some = words[at : at + 2 * length]
            found = self._held(item, 0, some)
            if found > best and found >= (SHARED if length >= SHORT else 1) and self._held(item, 2 * length // 3, some) >= ANSWER_SHARED:
                best = found
        return best

    def _held(self, item: int, start: int, words: list[int]) -> float:
        """How much of the item from a word on is in the longest common subsequence, by count or by weight, whichever is less."""
        masks, weights = self.masks[item], self.plain[item][start:]
        if start:
            masks = {word: mask >> start for word, mask in masks.items() if mask >> start}
        missing = _missing(masks, len(weights), words)
        lost = sum(w for i, w in enumerate(weights) if missing >> i & 1)
        return 1 - max(missing.bit_count() / len(weights), lost / sum(weights))

    def find(self, texts: pa.Array) -> list[tuple[int, int, float, float]]:
        """Text, item, cosine and share, once for each pair: that of the largest share."""
        words, ends, halves, passage, term = self.items.hits(texts)
        if not len(passage):
            return []
        own, first = np.unique(passage, return_index=True)
        sums = np.add.reduceat(self.latent[term], first)
        starts = np.unique(np.concatenate([own, own - 1]))
        starts = starts[starts >= 0]
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for at in range(0, len(starts), 4096):
            some = starts[at : at + 4096]
            vectors = np.zeros((len(some), self.latent.shape[1]), np.float32)
            for step in (0, 1):
                place = np.minimum(np.searchsorted(own, some + step), len(own) - 1)
                there = own[place] == some + step
                vectors[there] += sums[place[there]]
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            cosines = vectors @ self.own.T
            for row, item in zip(*np.nonzero(cosines >= self.least)):
                text = int(np.searchsorted(halves, some[row], side="right")) - 1
                length = len(self.items.words[item])
                begin = ends[text] + (some[row] - halves[text]) * HALF
                stretch = words[max(ends[text], begin - length) : min(ends[text + 1], begin + 2 * HALF + length)]
                if share := self.share(item, stretch):
                    key = text, int(item)
                    best[key] = max(best.get(key, (0.0, 0.0)), (share, float(cosines[row, item])))
        return [(text, item, cosine, share) for (text, item), (share, cosine) in sorted(best.items())]


def _detectors(texts: DataFrame, benchmark: DataFrame) -> Iterator[Detector]:
    """One detector for each slice of the benchmark; items without words are left out."""
    slices = -(-benchmark.count() // SLICE)
    for number in range(slices):
        own = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number).filter("text is not null")
        rows = sorted(((r.item_id, r.text) for r in own.select("item_id", "text").collect()), key=str)
        words, ends = word_hashes(pa.array([t for _, t in rows], pa.string()))
        found = [(i, words[a:b]) for (i, _), a, b in zip(rows, ends, ends[1:]) if b > a]
        if found:
            items = _weighted(texts, [i for i, _ in found], [w for _, w in found])
            yield Detector(items, _latent(texts, items))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine``, ``share``: which benchmark items stand in which documents.

    ``share`` is how much of the item the document holds in order. There is a row for
    each row of ``docs`` and item that match; items and documents that are null, empty or
    without words match nothing. Rows that repeat an item match alike. Columns other than
    the ids and texts are not read.
    """
    docs = docs.select("doc_id", "text")
    found = docs.limit(0).select("doc_id", *(F.lit(None).cast(t).alias(c) for c, t in (("item_id", "long"), ("cosine", "double"), ("share", "double"))))
    for detector in _detectors(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(detector)

        def batches(rows: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for piece in text_pieces(rows, "text"):
                leaks = shared.value.find(piece.column("text"))
                text, item, cosine, share = zip(*leaks) if leaks else ([],) * 4
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(text, pa.int64())), pa.array([shared.value.items.ids[i] for i in item], pa.int64()),
                     pa.array(cosine, pa.float64()), pa.array(share, pa.float64())], ["doc_id", "item_id", "cosine", "share"])

        found = found.union(docs.mapInArrow(batches, found.schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item stands; see ``find_leaks``."""
    kept = docs
    for detector in _detectors(docs.select("text"), benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(detector)

        def batches(rows: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                clean = np.ones(batch.num_rows, bool)
                first = 0
                for piece in text_pieces(iter([batch]), "text"):
                    clean[[first + text for text, *_ in shared.value.find(piece.column("text"))]] = False
                    first += len(piece)
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(batches, docs.schema)
    return kept


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
