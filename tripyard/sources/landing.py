"""Readers for the monthly trip landing files and the raw landing tables.

A landing file is a CSV (or tab-separated) text file with a header line,
named ``<Feed>TaxiTripData_<yyyymm>[_NN].csv``. It may also be a folder of
part files named like it, as Spark writes them. The same raw rows may be kept
in a columnar *raw landing table* that records, for every row, the name of the
landing file that carried it (``source_file``); both give the same frames.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.feeds import Feed, check_month
from tripyard.functions.landing import file_name_of_path, month_of_file
from tripyard.session import path_join

SOURCE_FILE = "source_file"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# CSV options that keep text exactly as written (Spark trims by default on write).
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def month_glob(root: str, feed: Feed, month: str) -> str:
    """Glob of a month's landing files (or folders named like them) below ``root``."""
    return path_join(root, "*" + feed.file_glob(check_month(month)))


def all_files_glob(root: str, feed: Feed) -> str:
    """Glob of every landing file of a feed below ``root``."""
    return path_join(root, f"*{feed.file_prefix}_*.csv")


def _csv(spark: SparkSession, feed: Feed) -> DataFrameReader:
    return spark.read.options(header="true", sep=feed.sep, timestampFormat=TIMESTAMP_FORMAT, mode="PERMISSIVE", **_KEEP_SPACES)


def layouts(spark: SparkSession, feed: Feed, paths: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The header names of the landing files, each layout with the part files that have it.

    Only the first line of each landing file is read, in the part file with the most
    bytes; the other parts of a landing file have the same layout.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "length")
    parts = files.groupBy(file_name_of_path("path").alias("name"), F.regexp_extract("path", "^.*/", 0).alias("folder")).agg(
        F.max_by("path", "length").alias("largest"), F.collect_list("path").alias("parts"))

    def header(path: str) -> tuple[str, ...]:
        line = next(iter(spark.read.text(path).head(1)), None)
        return tuple(c.strip() for c in next(csv.reader([line.value.removeprefix("\ufeff")], delimiter=feed.sep), [])) if line else ()

    found: dict[tuple[str, ...], list[str]] = {}
    landed = parts.collect()
    with ThreadPoolExecutor(8) as pool:
        for row, names in zip(landed, pool.map(header, [r.largest for r in landed])):
            found.setdefault(names, []).extend(row.parts)
    return found


def _layout_schema(feed: Feed, names: tuple[str, ...]) -> T.StructType:
    """The columns of a header, with the feed's names and types where it knows them."""
    known = {f.name.lower(): f for f in [*feed.schema.fields, *(T.StructField(n, t) for n, t in feed.optional.items())]}
    fields = [known.get(n.lower(), T.StructField(n.lower(), T.StringType())) for n in names]
    held = [f.name for f in fields]
    missing = [c for c in feed.columns if c not in held]
    if missing:
        raise ValueError(f"a {feed.name} landing file has no column {', '.join(missing)}; its header is {', '.join(names)}")
    repeated = sorted({c for c in held if held.count(c) > 1})
    if repeated:
        raise ValueError(f"a {feed.name} landing file has more than one column {', '.join(repeated)}")
    return T.StructType(fields)


def read_feed_files(
    spark: SparkSession,
    feed: Feed,
    paths: str | list[str],
    *,
    infer: bool = False,
    new_columns: bool = False,
    with_source_file: bool = False,
) -> DataFrame:
    """Read landing files of one feed into a raw frame with the feed's columns.

    Columns are bound by the names in each file's header, in any order and letter case,
    so files whose layout changed between months can be read together. A file without
    one of the feed's columns is an error that names it. Only feeds whose headers differ
    in wording (``feed.by_position``) are bound by the columns' order. Types are the declared ones,
    so no inference pass is needed and a cell that does not fit its type reads as null;
    ``infer=True`` infers them from the data instead.

    ``new_columns`` keeps columns that the feed doesn't declare, in lower case: with the
    types in ``feed.optional``, or else as text, and null for files without them.
    ``with_source_file`` adds the landing file name of every row.
    """
    frames = []
    if feed.by_position:
        found = {tuple(feed.columns): paths}
    else:
        found = layouts(spark, feed, paths)
    for names, files in sorted(found.items()):
        if not names:
            continue  # no header, no rows
        schema = _layout_schema(feed, names)
        df = _csv(spark, feed).option("inferSchema", "true").csv(files).toDF(*schema.names) if infer else _csv(spark, feed).schema(schema).csv(files)
        extra = [c for c in schema.names if c not in feed.columns] if new_columns else []
        if with_source_file:
            df = df.withColumn(SOURCE_FILE, file_name_of_path(F.col("_metadata.file_path")))
            extra.append(SOURCE_FILE)
        frames.append(df.select(*feed.columns, *extra))
    if not frames:
        empty = spark.createDataFrame([], feed.schema)
        return empty.withColumn(SOURCE_FILE, F.lit(None).cast("string")) if with_source_file else empty
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_feed_month(
    spark: SparkSession, feed: Feed, root: str, month: str, **kwargs
) -> DataFrame:
    """All landing files of one feed and month as one raw frame (every header skipped).

    A month without files raises Spark's path-not-found error.
    """
    return read_feed_files(spark, feed, month_glob(root, feed, month), **kwargs)


def read_feed_table(
    spark: SparkSession,
    feed: Feed,
    path: str,
    month: str | None = None,
    *,
    keep_source_file: bool = False,
) -> DataFrame:
    """Raw rows of a feed from its raw landing table, optionally of one landing month.

    The month test on ``source_file`` starts with a prefix comparison that the
    Parquet scan can use to skip row groups.
    """
    df = spark.read.parquet(path)
    if month is not None:
        m = check_month(month)
        df = df.filter(
            F.col(SOURCE_FILE).startswith(f"{feed.file_prefix}_{m}")
            & (month_of_file(SOURCE_FILE) == F.lit(m))
        )
    cols = feed.columns + ([SOURCE_FILE] if keep_source_file else [])
    return df.select(*cols)
