"""Periodic runs: stretches of a text in which a phrase repeats back to back.

A run is a stretch of words that repeats with a smallest period of q words, at least
four times over and at least six words long, and that can't be extended.

The search goes through the words in order and keeps, for each lag at which a word
recurs, the length up to which it has matched. A lag ends where the next word doesn't
match any more, and gives a run if the match is long enough. Of a word's earlier
occurrences, only those count from which a run can grow: for lags over 2**(k-1) and up
to 2**k, the nearest one at which the following 2**k words recur too. Inside a run that
is always the word one period before. So each word has one lag for each k, however
often it occurs, and a text of n words takes n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.frames import text_pieces
from tripyard.llm.word_hashes import joined_words, mix, span_hashes, word_spans

LEAST_WORDS, LEAST_REPEATS = 6, 4


def _nearest_earlier(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How far back each key, at its place, occurred last; 0 where it is the first one."""
    order = np.argsort(keys, kind="stable")
    back = np.zeros(len(keys), np.int64)
    same = keys[order[1:]] == keys[order[:-1]]
    back[order[1:][same]] = (places[order[1:]] - places[order[:-1]])[same]
    return back


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Text, start, length and period of every run, by text, start and period.

    ``words`` holds a number for each word, text after text, and ``ends`` the number of
    words before each text's end, from 0 on. Starts count within a text.
    """
    texts = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    left = ends[1:][texts] - np.arange(len(words))  # words from here to the text's end
    # The keys of the words from each place on, as many as ``span``; a text's number is mixed in.
    places, keys = np.arange(len(words)), mix(words + mix(texts.astype(np.uint64)))
    found, span = [np.zeros((0, 4), np.int64)], 1
    while len(places):
        back = _nearest_earlier(keys, places)
        lags = np.flatnonzero((back > span // 2) & (back <= span))
        if len(lags):
            # A lag goes on from word to word as long as it stays the nearest one.
            new = np.concatenate([[True], (np.diff(places[lags]) != 1) | (np.diff(back[lags]) != 0)])
            first = np.flatnonzero(new)
            count = np.diff(first, append=len(lags))
            start, period = places[lags[first]], back[lags[first]]
            length = period + count - 1 + span
            enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
            text = texts[start[enough]]
            found.append(np.array([text, start[enough] - period[enough] - ends[text], length[enough], period[enough]]).T)
        # Longer spans recur only where these do.
        again = back > 0
        again[np.searchsorted(places, places[again] - back[again])] = True
        whole = np.zeros(len(words) + span, np.uint64)
        whole[places] = keys
        known = np.zeros(len(words) + span, bool)
        known[places[again]] = True
        places = places[again & (left[places] >= 2 * span)]
        places = places[known[places + span]]
        keys = mix(whole[places] + np.uint64(3) * whole[places + span])
        span *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    before = np.concatenate([[0], np.cumsum(kept)])[ends]
    gaps = np.ones(before[-1], np.int64)
    gaps[before[1:][np.diff(before) > 0] - 1] = 0  # none after a text's last word
    out, to = joined_words(data, starts[kept], stops[kept], gaps)
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(to[before]), pa.py_buffer(out))


def periodic_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``runs``, ``collapsed`` for each row of ``docs``.

    ``runs`` lists every run's ``start`` (a word number from 0), ``length`` and
    ``period`` in words, by start, then period. ``collapsed`` is the text with each
    run cut to its first period and the words joined by single spaces; a word goes if
    any run holds it after that run's first period.

    Words are runs of characters other than spaces and control characters from tab to
    carriage return; letter case counts. Null texts and texts without words have no
    runs and collapse to an empty text. Repeated rows and rows without an id give a row
    each. Other columns are not read.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(rows, "text"):
            data, starts, stops, ends = word_spans(piece.column("text"), fold=False)
            runs = find_runs(span_hashes(data, starts, stops), ends)
            covered = np.zeros(len(starts) + 1, np.int64)
            first = ends[runs[:, 0]] + runs[:, 1]
            np.add.at(covered, first + runs[:, 3], 1)
            np.add.at(covered, first + runs[:, 2], -1)
            kept = np.cumsum(covered[:-1]) == 0
            numbers = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            of_text = np.searchsorted(runs[:, 0], np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(of_text), numbers),
                 _collapsed(data, starts, stops, ends, kept).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    docs = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(batches, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For each document, its number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times length by
    period, rounded down) describe the run with the greatest length by period; of equal
    ones the first, then that with the smallest period. They are null without a run.
    ``runs_sha256`` is taken of a line ``start,length,period`` for each run.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-best.start).alias("start"),
        best.length.alias("length"),
        (-best.period).alias("period"),
        F.floor(1000 * best.length / -best.period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
