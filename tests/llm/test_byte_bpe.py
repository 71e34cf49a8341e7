"""Token ids against the tiktoken library, and exact round trips."""

import os
import random

import pytest
import tiktoken

from tripyard.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "  \n\n x", "it's we'll I'VE", "tab\tand\r\nline   end  ", "\x1c\x1d a\x1f", "\x00\x01 \x85  b",
    "naïve Größe 東京 １２３ ½ ௧", "👩‍👩‍👧 family <|endoftext|> é", "a" * 5000, "Straße " * 3000, "　wide​zero",
]


@pytest.fixture(scope="module")
def path():
    return byte_bpe.vocabulary_path(os.environ["TOKENIZER_DIR"])


def reference(path):
    ranks = {piece: rank for rank, piece in enumerate(byte_bpe.read_ranks(path))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(spark, path):
    rng = random.Random(5)
    alphabet = "ab Z'st\n\t  09é漢🙂 \x1c.,-—̀ßд"
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, token_ids long")
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    own = reference(path)
    for row in rows:
        assert row.token_ids == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_empty_table_and_forgetting(spark, path, monkeypatch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(empty, path), path).columns == ["doc_id", "text", "token_ids", "decoded"]
    assert byte_bpe.encode(empty, path).count() == 0
    monkeypatch.setattr(byte_bpe, "MOST_KNOWN", 3)
    encoder = byte_bpe._Encoder(byte_bpe.sentencepiece_model(byte_bpe.read_ranks(path)))
    own = reference(path)
    for texts in (["one two three"], ["three four", "one"], ["a b c d e f"]):
        ids, ends = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [own.encode_ordinary(t) for t in texts]


def test_digests_of_all_documents(spark, data_dir):
    rows = byte_bpe.token_digests(spark, os.path.join(data_dir, "sf0.001"))
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    from pyspark.sql import functions as F

    both = rows.join(docs, "doc_id").filter(F.col("decoded_sha256") == F.sha2(F.col("text").cast("binary"), 256))
    assert both.count() == docs.count() == rows.count()
