"""Rate-code file: clean lookup and quarantine of malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.session import fresh_dir
from tripyard.sources.json import split_json_lines


def quarantine_rate_codes(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Parse the rate-code file, writing bad lines with raw text and file name aside.

    Returns the good rows. Every line is either returned or quarantined,
    never both; the quarantine is written once, as JSON lines.
    """
    good, bad = split_json_lines(spark, path)
    target = quarantine_path or fresh_dir(spark, "quarantine", "rate_codes")
    bad.select("line", F.col("file_path").alias("file_name")).write.mode("errorifexists").json(target)
    return good
