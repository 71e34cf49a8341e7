"""Raw landing tables: the landed rows kept as columnar tables.

A folder of raw landing tables holds ``yellow_feed``, ``green_feed``,
``fhv_feed`` (trip rows with the ``source_file`` that carried each row),
``fhv_bases`` (the nested base listing) and ``rate_code_lines`` (``line_no``,
``line``), each as ``<name>.parquet``. They carry the same rows as the
landing files, so every job can run from either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.feeds import Feed
from tripyard.session import path_join
from tripyard.sources.landing import read_feed_table

FEED_TABLES = {"yellow": "yellow_feed", "green": "green_feed", "fhv": "fhv_feed"}
BASES_TABLE = "fhv_bases"
RATE_CODE_TABLE = "rate_code_lines"


def table_path(folder: str, name: str) -> str:
    return path_join(folder, f"{name}.parquet")


class RawTables:
    """Reader for a folder of raw landing tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def feed(self, feed: Feed, month: str | None = None, keep_source_file: bool = False) -> DataFrame:
        """Raw rows of one feed, optionally of one landing month."""
        return read_feed_table(
            self.spark, feed, table_path(self.folder, FEED_TABLES[feed.name]), month,
            keep_source_file=keep_source_file,
        )

    def bases(self) -> DataFrame:
        """Every record of the base listing, nested fields as they are."""
        return self.spark.read.parquet(table_path(self.folder, BASES_TABLE))

    def rate_code_lines(self) -> DataFrame:
        """Lines of the rate-code file with their 1-based line numbers."""
        return self.spark.read.parquet(table_path(self.folder, RATE_CODE_TABLE))
