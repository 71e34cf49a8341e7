"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes that are neither a space nor one of the control
characters from tab to carriage return; A-Z count as a-z. A hash stands for its
word: two different words of a corpus share one with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACES = (32, 9, 10, 11, 12, 13)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(_SPACES)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_weights = np.zeros(0, np.uint64)


def _place_weights(length: int) -> np.ndarray:
    """A random factor for each place in a word; kept between calls and grown on demand."""
    global _weights
    if len(_weights) < length:
        places = np.arange(max(length, 1 << 12), dtype=np.uint64)
        _weights = mix(mix(places + np.uint64(0x9E3779B97F4A7C15)) + np.uint64(0xD1B54A32D192ED03))
    return _weights


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each starts and ends; no text may be null."""
    wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each word starts and stops, and the number of words before each text's end.

    The bytes are in lower case unless ``fold`` is off.
    """
    data, ends = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:]
    last[:-1] &= ~inside[1:] | edge[1:]
    starts = np.flatnonzero(first)
    return _LOWER[data] if fold else data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, ends)


def joined_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words end to end, each followed by as many spaces as ``gaps`` says, and where each starts, with the end of all."""
    lengths = stops - starts
    to = np.concatenate([[0], np.cumsum(lengths + gaps)])
    out = np.full(to[-1], 32, np.uint8)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(to[:-1], lengths) + inside] = data[np.repeat(starts, lengths) + inside]
    return out, to


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hash of each run of bytes: its bytes, each times the factor of its place, added up.

    The runs are in the order of their starts and overlap only where they start together.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = starts[np.concatenate([[True], starts[1:] != starts[:-1]])]
    lengths = np.diff(first, append=len(data))
    place = np.arange(first[0], len(data)) - np.repeat(first, lengths)
    running = np.zeros(len(data) + 1 - first[0], np.uint64)
    terms = data[first[0] :].astype(np.uint64) + np.uint64(1)
    terms *= _place_weights(int(lengths.max()))[place]
    np.cumsum(terms, out=running[1:])
    return mix(running[stops - first[0]] - running[starts - first[0]])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, text after text, and the number of words before each text's end."""
    data, starts, stops, ends = word_spans(texts)
    return span_hashes(data, starts, stops), ends


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The set of runs of ``width`` words of one text, sorted.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    if not len(words):
        return words
    width, salt = min(width, len(words)), np.uint64(max(0, width - len(words)))
    total = np.full(len(words) - width + 1, salt, np.uint64)
    for i in range(width):
        total = mix(total + words[i : len(words) - width + 1 + i] * np.uint64(2 * i + 3))
    return np.unique(total)
