"""How likely whole texts are, in their order, under a model of the corpus.

A word's chance follows from how often it came after the two words before it, after
the last one, and at all; each of these is mixed with the next shorter one. Below them
stands the chance of the word's spelling, letter by letter, from how the corpus's
distinct words go on after the last one to four letters and after all of them. Words'
counts are exact, and all tables grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.context_counts import PACKED, chances, contexts, distinct_contexts, item_keys, packed, squeezed, told_apart, totals, unsqueezed, with_totals
from tripyard.llm.frames import checkpointed, gathered, read_table, text_pieces
from tripyard.llm.word_hashes import mix, span_hashes, word_spans

END = b"\n"  # the token after each text's last word; no word holds it
START = np.uint64(1)  # the mark before each text's first word, and before each word's first letter
PIECE_BYTES, PIECE_LETTERS = 3 << 22, 1 << 20
WORDS_BEFORE, LETTERS_BEFORE = 2, 4
WORD_STRENGTHS = [500.0, 50.0]  # after the last word, after the last two
LETTER_STRENGTHS = [256.0, 30.0, 10.0, 5.0, 3.0, 2.0]  # after no letter, the last one to four, and all


def _token(word: bytes) -> np.uint64:
    return span_hashes(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))[0]


def _distinct(piece: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The piece's distinct words, each followed by a space, and how often each occurs in training texts."""
    data, starts, stops, ends = word_spans(piece.column("text"))
    at, own = pd.factorize(span_hashes(data, starts, stops))
    first = np.zeros(len(own), np.int64)
    first[at[::-1]] = np.arange(len(at))[::-1]
    training = np.repeat(piece.column("training").to_numpy(zero_copy_only=False), np.diff(ends))
    lengths = stops[first] - starts[first] + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(starts[first] - offsets[:-1], lengths) + np.arange(offsets[-1])
    letters = np.concatenate([data, [32]]).astype(np.uint8)[places]
    letters[offsets[1:] - 1] = 32
    words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
    return words, np.bincount(at, training, len(first))


def _vocabulary(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, its count in training texts, for every distinct token of all texts."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(rows, "text", PIECE_BYTES):
            words, counts = _distinct(piece)
            trained = int(piece.column("training").to_numpy(zero_copy_only=False).sum())
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words, pa.array([END], pa.binary())]), pa.array([*counts.astype(np.int64), trained], pa.int64())], ["word", "n"])

    return texts.mapInArrow(batches, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _spelled(words: DataFrame, letters: int, asked_items: int) -> DataFrame:
    """Each word's context and log10 of its spelling's chance, packed for so many items."""
    places = letters * (LETTERS_BEFORE + 2)

    def together(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(gathered(rows, PIECE_LETTERS), "word", PIECE_LETTERS):
            _, offsets, data = piece.column("word").buffers()
            ends = np.frombuffer(offsets, np.int32)[piece.column("word").offset :][: len(piece) + 1].astype(np.int64)
            trained = (piece.column("n").to_numpy() > 0).astype(np.int64)
            parts = [np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0], trained]
            yield pa.RecordBatch.from_arrays([pa.array([squeezed(x)], pa.binary()) for x in parts], ["letters", "ends", "trained"])

    def asked(row: dict) -> tuple[np.ndarray, np.ndarray]:
        data, ends, trained = (unsqueezed(row[c].as_buffer(), t) for c, t in (("letters", np.uint8), ("ends", np.int64), ("trained", np.int64)))
        lengths = np.diff(ends)
        first = ends[:-1] + np.arange(len(lengths))
        is_letter = np.ones(len(data) + len(lengths), bool)
        is_letter[first] = False
        items = np.full(len(is_letter), START)
        items[is_letter] = data.astype(np.uint64) + np.uint64(2)
        beginning = np.full(len(items), np.uint64(3))
        beginning[is_letter] = mix(span_hashes(data, np.repeat(ends[:-1], lengths), np.arange(len(data)) + 1) + np.uint64(3))
        keys = np.vstack([contexts(items, first, LETTERS_BEFORE), beginning])
        return told_apart(keys, places), np.repeat(trained, lengths + 1)

    def scored(row: dict, sums: np.ndarray, _: np.ndarray) -> pa.Table:
        keys, _ = asked(row)
        data, ends = unsqueezed(row["letters"].as_buffer(), np.uint8), unsqueezed(row["ends"].as_buffer(), np.int64)
        counts = sums[distinct_contexts(keys)[1]]
        at = np.arange(len(data)) + np.repeat(np.arange(1, len(ends)), np.diff(ends))
        before = np.vstack([np.full(len(at), letters), counts[:LETTERS_BEFORE, at - 1], counts[-1, at - 1]])
        found = np.log10(chances(np.full(len(at), 1 / 256), counts[:, at], before, LETTER_STRENGTHS))
        bare = np.where(data[ends[1:] - 1] == 32, ends[1:] - 1, ends[1:])
        own = item_keys(told_apart(span_hashes(data, ends[:-1], bare)))
        order = np.argsort(own)
        return pa.Table.from_batches([packed(-1, own[order], np.add.reduceat(found, ends[:-1])[order].astype(np.float32), asked_items)])

    pieces = checkpointed(words.mapInArrow(together, "letters binary, ends binary, trained binary"))
    pieces = pieces.withColumn("piece", F.monotonically_increasing_id())
    return with_totals(pieces, totals(pieces, asked, places), scored, PACKED)


def _coded(texts: DataFrame) -> DataFrame:
    """Pieces of many texts each: their ids, lengths, and tokens as places in a list of distinct ones."""
    end = _token(END)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(rows, "text", PIECE_BYTES):
            data, starts, stops, ends = word_spans(piece.column("text"))
            n_words = np.diff(ends)
            letters = np.concatenate([[0], np.cumsum(stops - starts + 1)])
            firsts = ends[:-1] + 2 * np.arange(len(n_words))
            tokens = np.zeros(len(starts) + 2 * len(n_words), np.uint64)
            inner = np.ones(len(tokens), bool)
            inner[firsts] = inner[firsts + n_words + 1] = False
            tokens[inner] = span_hashes(data, starts, stops)
            tokens[firsts], tokens[firsts + n_words + 1] = START, end
            at, own = pd.factorize(told_apart(tokens))
            order = np.argsort(-np.bincount(at), kind="stable")  # frequent ones get small numbers, which take less room
            own, at = own[order], np.argsort(order)[at]
            whole = pa.array([0, len(piece)], pa.int32())
            lists = [piece.column("doc_id"), piece.column("training"), pa.array(n_words), pa.array(np.diff(letters[ends]))]
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(whole, x) for x in lists), *(pa.array([squeezed(x)], pa.binary()) for x in (own, at.astype(np.int32)))],
                ["doc_id", "training", "n_words", "n_bytes", "distinct", "tokens"])

    schema = texts.select(
        F.array("doc_id").alias("doc_id"), F.array("training").alias("training"), *(F.array(F.lit(0).cast("long")).alias(c) for c in ("n_words", "n_bytes")),
        *(F.lit(None).cast("binary").alias(c) for c in ("distinct", "tokens"))).schema
    return texts.mapInArrow(batches, schema)


def _word_contexts(row: dict, items: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = row["n_words"].values.to_numpy() + 2
    tokens = unsqueezed(row["distinct"].as_buffer(), np.uint64)[unsqueezed(row["tokens"].as_buffer(), np.int32)]
    keys = contexts(tokens, np.cumsum(lengths) - lengths, WORDS_BEFORE)
    keys[1:] = told_apart(keys[1:], items)
    training = row["training"].values.to_numpy(zero_copy_only=False).astype(np.int64)
    return keys, np.repeat(training, lengths)


def text_log_probabilities(docs: DataFrame, training: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model of those for which the expression ``training`` holds.

    Tokens are the words, with A-Z as a-z, and an end after the last one. Returns the
    id, ``training``, ``n_tokens``, ``n_known`` (tokens that training texts hold),
    ``train_tokens`` (all of those), ``base_score`` (the sum of the tokens' log10
    chances by their counts, each raised by one), ``score`` (log10 of the model's
    chance of the text, each token after the ones before it) and ``bits_per_byte``
    (the same in bits, for each byte of its words, the spaces after them and the end).

    A null text counts as empty: it has only an end. A null ``training`` counts as
    true. Rows are scored one by one, whatever their ids. Other columns aren't read.
    """
    texts = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.expr(training), F.lit(True)).alias("training"))
    words = checkpointed(_vocabulary(texts))
    trained = F.col("n") > 0
    tokens, kinds, single, letters = words.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in (
        F.col("n"), trained.cast("long"), (F.col("n") == 1).cast("long"), F.when(trained, F.length("word"))))).first()
    pieces = checkpointed(_coded(texts)).withColumn("piece", F.monotonically_increasing_id())
    asked = int((WORDS_BEFORE + 1) * tokens)
    # New words together have the chance that words seen once had.
    strengths = [single + 1.0, *WORD_STRENGTHS]

    def scored(row: dict, sums: np.ndarray, spelled: np.ndarray) -> pa.Table:
        at = distinct_contexts(_word_contexts(row, asked)[0])[1]
        counts = sums[at]
        n_tokens = row["n_words"].values.to_numpy() + 1
        ends = np.cumsum(n_tokens)
        place = np.arange(ends[-1]) + np.repeat(np.arange(1, len(ends) + 1), n_tokens)
        before = np.vstack([np.full(len(place), tokens), counts[:-1, place - 1]])
        spelling = spelled[at[0, place]].astype(np.float64)
        own = counts[0, place]
        # The chance of a word that no training text holds is its spelling's times a factor, so what
        # a float can't hold of a long one is added afterwards. For other words it doesn't matter.
        held = np.maximum(spelling, -200)
        beyond = np.where(own == 0, spelling - held, 0)
        score, base, known = (np.add.reduceat(x, ends - n_tokens) for x in (
            np.log10(chances(10.0**held, counts[:, place], before, strengths)) + beyond, np.log10(own + 1), (own > 0).astype(np.int64)))
        n_bytes = row["n_bytes"].values.to_numpy()
        return pa.table({
            "doc_id": row["doc_id"].values, "training": row["training"].values, "n_tokens": n_tokens, "n_known": known,
            "train_tokens": np.full(len(ends), tokens), "base_score": base - n_tokens * np.log10(tokens + kinds + 1.0), "score": score,
            "bits_per_byte": -score * np.log2(10) / (n_bytes + 1)})

    schema = texts.select("doc_id", "training", *(F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known", "train_tokens")),
                          *(F.lit(None).cast("double").alias(c) for c in ("base_score", "score", "bits_per_byte"))).schema
    found = totals(pieces, lambda row: _word_contexts(row, asked), asked, _spelled(words, letters, asked))
    return with_totals(pieces, found, scored, schema)


def log_probabilities_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; ids whose checksum leaves remainder 2 of 7 are held out of training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = text_log_probabilities(docs, "crc32(cast(doc_id as string)) % 7 <> 2")
    return found.select("doc_id", (~F.col("training")).alias("held_out"), *found.columns[2:])
