"""Toxicity of whole texts: averaged subword embeddings under a linear softmax.

A text is the bag of its character n-grams within words, so that a misspelt word
shares most of its vectors with the right spelling. The embeddings and the softmax
are trained together in numpy on a bounded sample of labelled texts; scoring then
runs over all texts where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.frames import read_table, text_pieces
from tripyard.llm.word_hashes import text_bytes

MOST_LABELLED = 2_500  # labelled texts of each kind that training reads at most
REJECT_FROM = 0.7
TOXIC_COUNTS = 4  # how many clean texts a toxic one weighs in training

SIZES = (4, 7)  # bytes in an n-gram
BUCKETS = 1 << 17
DIMENSIONS = 4
STEPS, BATCH, RATE = 400, 128, 0.1
SHRINK = 0.6  # share of a full step by which each step moves embeddings towards 0
LEAST_TEXTS = 3  # training texts that must hold a subword

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of every n-gram, and the number of them before each text's end.

    N-grams lie within a word and the spaces around it.
    """
    data, ends = text_bytes(pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", ""))
    spaces = _IS_SPACE[data]
    letters = np.where(spaces, 32, data).astype(np.uint32)
    before = np.concatenate([[0], np.cumsum(spaces)])
    for size in SIZES:
        length = max(0, len(data) - size + 1)
        code = np.full(length, size, np.uint32)
        for i in range(size):
            code = (code ^ letters[i : i + length]) * np.uint32(0x01000193)
        code ^= code >> np.uint32(15)
        inside = np.flatnonzero(before[size - 1 :][:length] == before[1 : length + 1])
        yield (code[inside] & np.uint32(BUCKETS - 1)).astype(np.int32), np.searchsorted(inside, ends)


@dataclass
class Model:
    """``logit`` of a text is the mean of its subwords' ``weights`` plus ``bias``."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, ends in subwords(texts):
            running = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            total += np.diff(running[ends])
            count += np.diff(ends)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def _bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct buckets and the share of its subwords in each."""
    sizes = [*subwords(texts)]
    bags = []
    for i in range(len(texts)):
        buckets, counts = np.unique(np.concatenate([b[e[i] : e[i + 1]] for b, e in sizes]), return_counts=True)
        bags.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    return bags


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray) -> Model:
    """Train embeddings and softmax together by Adam; ``weights`` say how much each text counts.

    Steps are as long for rare subwords as for common ones, so embeddings shrink a
    little at each: only those that pull the same way in many texts grow.
    """
    rng = np.random.default_rng(4)
    bags = [bag for at in range(0, len(texts), 200) for bag in _bags(pa.array(texts[at : at + 200], pa.string()))]
    known = np.bincount(np.concatenate([b for b, _ in bags]), minlength=BUCKETS) >= LEAST_TEXTS
    bags = [(b[known[b]], s[known[b]]) for b, s in bags]
    embeddings = rng.normal(0, 0.1, (DIMENSIONS, BUCKETS)).astype(np.float32) * known
    softmax = rng.normal(0, 0.5, (2, DIMENSIONS)).astype(np.float32)
    share = float(np.average(labels, weights=weights))
    bias = np.log(np.array([1 - share, share], np.float32))
    values = [embeddings, softmax, bias]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in values]
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(STEPS * BATCH // len(bags) + 1)])
    for step in range(1, STEPS + 1):
        rows = order[(step - 1) * BATCH : step * BATCH]
        buckets = np.concatenate([bags[i][0] for i in rows])
        shares = np.concatenate([bags[i][1] for i in rows])
        owner = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
        means = np.array([np.bincount(owner, e[buckets] * shares, len(rows)) for e in embeddings]).T
        logits = means @ softmax.T + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - np.eye(2)[labels[rows]]) * (weights[rows] / len(rows))[:, None]
        back = error @ softmax
        slopes = [
            np.array([np.bincount(buckets, b[owner] * shares, BUCKETS) for b in back.T]), error.T @ means, error.sum(axis=0)]
        for value, slope, (first, second) in zip(values, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            value -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        embeddings[:] = np.sign(embeddings) * np.maximum(np.abs(embeddings) - RATE * SHRINK, 0)
    return Model(((softmax[1] - softmax[0]) @ embeddings).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Fit a model to documents with ``labels.toxic`` 0 or 1.

    At most ``most`` labelled ids of each kind are read, chosen by a hash of the
    id; each kind keeps the weight it has among all labels, toxic ones times
    ``TOXIC_COUNTS``. Other labels count as missing. Without texts of both kinds
    there is nothing to learn, and every text scores 0.
    """
    labels = labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {0: 0, 1: 0} | {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    sample = None
    for toxic in (0, 1):
        part = labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        sample = part if sample is None else sample.union(part)
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "toxic", "text")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The model of the whole sample, which one task holds."""
        parts = [*batches]
        model = Model(np.zeros(BUCKETS, np.float32), -50.0)
        if parts:
            table = pa.Table.from_batches(parts).sort_by([("doc_id", "ascending"), ("text", "ascending")])
            toxic = table.column("toxic").to_numpy().astype(int)
            read = np.bincount(toxic, minlength=2)
            if read.all():
                weights = np.array([counts[0], counts[1] * TOXIC_COUNTS]) / read
                texts = pc.fill_null(table.column("text"), "").to_pylist()
                model = fit(texts, toxic, weights[toxic] * len(toxic) / (counts[0] + counts[1]))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    found = rows.repartition(1).mapInArrow(fitted, "weights binary, bias double").collect()
    return Model(np.frombuffer(found[0].weights, np.float32), found[0].bias) if found else Model(np.zeros(BUCKETS, np.float32), -50.0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each whole text; null and empty texts score alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(rows, "text"):
            found = shared.value.scores(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(batches, docs.select("doc_id", F.lit(0.0).alias("score")).schema)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the limit, with a model trained on those that have labels."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [shared.value.scores(piece.column("text")) for piece in text_pieces(iter([batch]), "text")]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *found]) < REJECT_FROM))

    return docs.mapInArrow(batches, docs.schema)


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; ids whose checksum leaves remainder 1 of 3 are held out of training."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, labels.filter(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
