"""Landing-folder inspection: file listing, row counts and raw header lines.

These replace looking at files by hand before parsing them. Everything is
read with Spark's text and binary-file sources, so the work is spread over
the cluster and nothing passes through the driver but the results.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.landing import feed_of_file, file_name_of_path, month_of_file, shard_of_file


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Files below ``path`` with their size and modification time (content not read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .drop("content")
    )


def raw_lines(spark: SparkSession, path: str, n: int | None = None) -> DataFrame:
    """Unparsed lines of text files, optionally only the first ``n`` rows."""
    df = spark.read.text(path)
    return df.limit(n) if n is not None else df


def _lines_with_origin(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def landing_inventory(spark: SparkSession, path: str) -> DataFrame:
    """One row per landing file: feed, month, shard and data rows (header excluded).

    A landing file may be a folder of part files that each start with the
    header; every physical file's first line is the header and is not counted.
    Blank lines are not rows.
    """
    lines = _lines_with_origin(spark, path).filter(F.col("value") != "")
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("_lines"))
    per_landing = per_file.groupBy(file_name_of_path("file_path").alias("file_name")).agg(
        F.sum(F.col("_lines") - 1).cast("long").alias("data_rows")
    )
    return per_landing.filter(F.col("file_name") != "").select(
        "file_name",
        feed_of_file("file_name").alias("feed"),
        month_of_file("file_name").alias("month"),
        shard_of_file("file_name").alias("shard"),
        "data_rows",
    )


def header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each landing file's first line with its delimiter and field count.

    Only the start of each file is read; of a folder of part files, the first that isn't
    empty. The delimiter is a tab when the header holds one, else a comma.
    """
    files = file_listing(spark, path).filter("length > 0").groupBy(file_name_of_path("path").alias("file_name")).agg(F.min("path").alias("path"))
    landed = files.filter(F.col("file_name") != "").collect()

    def header(file: str) -> str:
        return spark.read.text(file).filter("_metadata.file_block_start = 0").head().value

    with ThreadPoolExecutor(8) as pool:
        rows = [*zip([r.file_name for r in landed], pool.map(header, [r.path for r in landed]))]
    delim = F.when(F.instr("header", "\t") > 0, F.lit("\t")).otherwise(F.lit(","))
    return spark.createDataFrame(rows, "file_name string, header string").select(
        "file_name",
        "header",
        delim.alias("delimiter"),
        F.when(delim == "\t", F.size(F.split("header", "\t")))
        .otherwise(F.size(F.split("header", ",")))
        .cast("int")
        .alias("field_count"),
    )
