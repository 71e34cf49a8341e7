"""From raw documents to token ids: four stages, each on all that the one before kept.

``run`` applies them to a folder's ``documents``. Each stage takes the session, the
documents and the folder with the other tables, and its result is stored as Parquet
before the next one reads it. All stages but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm import benchmark_leaks, byte_bpe, near_duplicates, toxicity
from tripyard.llm.frames import read_table
from tripyard.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model trained on the folder's labels doesn't find toxic."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which no benchmark item stands."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids, sources and token ids of the documents that are left, and the bytes that the token ids stand for."""
    texts = docs.select("doc_id", "lang", "source", "text")
    return byte_bpe.encode(texts, byte_bpe.vocabulary_path(), decoded="decoded", keep_text=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
