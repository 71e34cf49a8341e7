"""Byte-level BPE encoding and decoding with the vocabulary written as a sentencepiece model.

The vocabulary is a file of byte strings and their merge ranks. Each byte string
becomes a piece of printable characters, one for each byte, whose score is its
negative rank; a sentencepiece BPE model merges the pair with the highest score
first, which is the pair of lowest rank. Nothing is normalised, so the ids are
those of a rank-merging encoder, and the inverse mapping returns the exact bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tripyard.llm.frames import read_table, text_pieces

# How the vocabulary's texts were cut before merging; merges never cross these cuts.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_KNOWN = 500_000  # pre-tokens that a task remembers at a time

# One printable character for each byte, none of them white space.
BYTE_TO_CHAR = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a vocabulary file by rank; ranks must run from 0 without gaps."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, filter(bytes.strip, file))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model; a piece's id is its rank."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=piece.decode("latin-1").translate(BYTE_TO_CHAR), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size, spec.unk_id = spec.BPE, len(model.pieces), len(vocabulary)
    spec.bos_id = spec.eos_id = spec.pad_id = -1
    norm = model.normalizer_spec
    norm.name = "identity"
    norm.add_dummy_prefix = norm.remove_extra_whitespaces = norm.escape_whitespaces = False
    return model.SerializeToString()


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class _Encoder:
    """Encodes pre-tokens; keeps the ids of those met lately."""

    def __init__(self, model: bytes) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cut = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, new: list[str]) -> None:
        if len(self.known) + len(new) > MOST_KNOWN:
            self.known, self.ids, self.ends = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)
        coded = self.pieces.encode([x.encode().decode("latin-1").translate(BYTE_TO_CHAR) for x in new], num_threads=1)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(coded), np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in coded])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start and end."""
        parts = [self.cut(x) for x in texts]
        flat = [x for part in parts for x in part]
        if new := set(flat).difference(self.known):
            before = self.known
            self.learn(sorted(new))
            if self.known is not before and (again := set(flat).difference(self.known)):
                self.learn(sorted(again))
        at = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        lengths = self.ends[at + 1] - self.ends[at]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[_runs(self.ends[at], lengths)], total[np.cumsum([0, *map(len, parts)])]


def _encoded(rows: Iterator[pa.RecordBatch], model: bytes, into: str) -> Iterator[pa.RecordBatch]:
    """Replace the last column, ``_encoded``, by its texts' token ids."""
    encoder = _Encoder(model)
    for piece in text_pieces(rows, "_encoded"):
        ids, ends = encoder.encode(piece.column("_encoded").to_pylist())
        column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
        yield pa.RecordBatch.from_arrays([*piece.columns[:-1], column], [*piece.schema.names[:-1], into])


def _decoded(rows: Iterator[pa.RecordBatch], vocabulary: list[bytes], ids: str, into: str) -> Iterator[pa.RecordBatch]:
    """Add the bytes of each list of ids."""
    all_bytes = np.frombuffer(b"".join(vocabulary), np.uint8)
    lengths = np.array([len(x) for x in vocabulary])
    starts = np.cumsum(lengths) - lengths
    for batch in rows:
        for at in range(0, batch.num_rows, 1000):
            piece = batch.slice(at, 1000)
            lists = piece.column(ids)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths[flat])])[np.concatenate([[0], np.cumsum(sizes)])]
            data = all_bytes[_runs(starts[flat], lengths[flat])]
            column = pa.Array.from_buffers(
                pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*piece.columns, column], [*piece.schema.names, into])


def encode(
    docs: DataFrame, vocabulary_file: str, text: str = "text", into: str = "token_ids", decoded: str | None = None, keep_text: bool = True
) -> DataFrame:
    """Add the token ids of each whole text, as ``array<int>``.

    ``decoded`` names a further column for the bytes that the ids stand for, which
    are decoded where they were encoded. Without ``keep_text`` the texts themselves
    are left out of the result. A null or empty text has no ids. Columns
    that already have a new column's name are replaced. Special tokens are ordinary
    text here.
    """
    rows = docs.drop(into, *([decoded] if decoded else [])).withColumn("_encoded", F.col(text))
    rows = rows if keep_text else rows.drop(text)
    vocabulary = read_ranks(vocabulary_file)
    model = sentencepiece_model(vocabulary)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _encoded(parts, model, into)
        return _decoded(found, vocabulary, into, decoded) if decoded else found

    result = rows.drop("_encoded").withColumn(into, F.lit(None).cast("array<int>"))
    return rows.mapInArrow(batches, (result.withColumn(decoded, F.lit(None).cast("binary")) if decoded else result).schema)


def decode(tokens: DataFrame, vocabulary_file: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for; null lists count as empty."""
    tokens = tokens.drop(into)
    vocabulary = read_ranks(vocabulary_file)
    return tokens.mapInArrow(
        lambda rows: _decoded(rows, vocabulary, ids, into), tokens.withColumn(into, F.lit(None).cast("binary")).schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual byte-level vocabulary in a tokenizer folder (by default, TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of ids and bytes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = encode(docs, vocabulary_path(), decoded="decoded", keep_text=False)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
