"""Structured Streaming over arriving landing files.

Landing files of a feed are read as a file stream; every micro-batch knows
each row's landing file, hence its landing month. Progress (which files were
read) is kept by Spark in the checkpoint folder, so a restarted query resumes
where it stopped and never reads a file twice.

* ``ingest_feed`` keeps a multi-month fact table per feed, partitioned by
  landing month. Each micro-batch is cleaned with the monthly rules and only
  rows not yet stored for their month are appended (a null-safe anti join on
  the feed's columns), so a batch replayed after a stop adds nothing twice and a
  row carried by several files or batches is stored once per month.
* ``base_trip_time_stream`` and ``daily_pickups_stream`` keep aggregates in
  Spark's checkpointed state and rewrite their small result table in full
  after every batch (complete output mode).
* ``hourly_window_counts`` counts trips per hourly pickup window with an
  event-time watermark for each feed; rows arriving after their feed's watermark
  passed their window are dropped, and closed windows are appended once.
  ``read_hourly_windows`` returns these and the windows still open, and
  ``late_trips`` counts the rows that were dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.utils import AnalysisException

from tripyard.feeds import DEFAULT_MONTH, FEEDS, FHV, Feed, check_month
from tripyard.functions.landing import file_name_of_path, month_of_file
from tripyard.functions.trips import trip_seconds
from tripyard.operators.bases import sort_report
from tripyard.operators.cleaning import enrich_trips, facts_of_all_months
from tripyard.session import path_join, use_utc
from tripyard.sources.landing import SOURCE_FILE, TIMESTAMP_FORMAT, all_files_glob, month_glob, read_feed_files

MONTH = "month"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def feed_stream(
    spark: SparkSession, feed: Feed, landing_root: str, max_files_per_trigger: int | None = None, month: str | None = None
) -> DataFrame:
    """Raw rows of a feed's landing files (of one month, if given) as they arrive, with ``source_file``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _landed(reader, feed, landing_root, month)


def _landed(reader: DataFrameReader | DataStreamReader, feed: Feed, landing_root: str, month: str | None = None) -> DataFrame:
    reader = (
        reader.schema(feed.schema)
        .option("header", "true")
        .option("enforceSchema", str(feed.by_position).lower())  # elsewhere, a file with other columns is an error
        .option("sep", feed.sep)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    df = reader.csv(month_glob(landing_root, feed, month) if month else all_files_glob(landing_root, feed))
    return df.withColumn(SOURCE_FILE, file_name_of_path(F.col("_metadata.file_path")))


def _start(df: DataFrame, checkpoint: str, handler, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def fact_schema_with_month(feed: Feed, spark: SparkSession) -> T.StructType:
    """Schema of the multi-month fact table: the monthly fact's columns plus ``month``."""
    empty = spark.createDataFrame([], feed.schema)
    fact = enrich_trips(empty, feed)
    return T.StructType(fact.schema.fields + [T.StructField(MONTH, T.StringType())])


def read_month_facts(spark: SparkSession, feed: Feed, table_path: str) -> DataFrame:
    """The multi-month fact table (empty when nothing has been stored yet)."""
    schema = fact_schema_with_month(feed, spark)
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def store_new_rows(batch: DataFrame, feed: Feed, table_path: str, months: list[str]) -> None:
    """Clean one micro-batch, with landing files of ``months``, and append the rows its months do not hold yet.

    Rows are told apart by the feed's own columns, since the others follow from them.
    """
    spark = batch.sparkSession
    use_utc(spark)
    new = facts_of_all_months(batch, feed)
    new = new.select(*[c for c in new.columns if c != MONTH], MONTH)
    stored = read_month_facts(spark, feed, table_path)
    files = stored.inputFiles()
    held = [m for m in months if any(f"/{MONTH}={m}/" in file for file in files)]
    if held:
        stored = stored.filter(F.col(MONTH).isin(held))
        told = [*(feed.renames.get(c, c) for c in feed.columns), MONTH]
        new = new.join(stored, [new[c].eqNullSafe(stored[c]) for c in told], "left_anti")
    new.write.mode("append").partitionBy(MONTH).parquet(table_path)


def ingest_feed(
    spark: SparkSession,
    feed: Feed,
    landing_root: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream a feed's landing files into its multi-month fact table.

    The stream itself carries the names of new files. Each batch reads its files like
    the monthly job, with columns bound by the names in their headers.
    """
    use_utc(spark)
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(all_files_glob(landing_root, feed)).select("path")

    def handler(batch: DataFrame, _id: int) -> None:
        landed = batch.select("path", month_of_file(file_name_of_path("path")).alias(MONTH)).collect()
        if landed:
            rows = read_feed_files(batch.sparkSession, feed, [r.path for r in landed], with_source_file=True)
            store_new_rows(rows, feed, table_path, sorted({r.month for r in landed if r.month}))

    return _start(files, checkpoint, handler, available_now=available_now)


def _overwrite_result(path: str):
    def handler(df: DataFrame, _id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    return handler


def base_trip_time_stream(
    spark: SparkSession,
    landing_root: str,
    bases: DataFrame,
    result_path: str,
    checkpoint: str,
    month: str = DEFAULT_MONTH,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the base trip-time report of one month current as FHV files arrive.

    Raw trips (repeats counted) are joined with the fixed base listing on the
    exact licence and summed per (city, type) in checkpointed state.
    """
    use_utc(spark)
    m = check_month(month)
    trips = feed_stream(spark, FHV, landing_root, max_files_per_trigger, m).select(
        F.col("Dispatching_base_number").alias("_licence"),
        trip_seconds(FHV.pickup, FHV.dropoff).alias("_seconds"),
    )
    b = bases.select(
        F.col("license_number").alias("_licence"),
        F.col("address.city").alias("AddressCity"),
        F.col("type_of_base").alias("BaseType"),
    )
    report = trips.join(b, "_licence", "inner").groupBy("AddressCity", "BaseType").agg(
        F.sum("_seconds").alias("_seconds")
    )
    return _start(report, checkpoint, _overwrite_result(result_path), mode="complete",
                  available_now=available_now)


def read_base_trip_time(spark: SparkSession, result_path: str) -> DataFrame:
    """The current streamed base report, sorted with nulls first."""
    df = spark.read.parquet(result_path)
    out = df.select("AddressCity", "BaseType", (F.col("_seconds") / 60).cast("double").alias("TotalTripTime"))
    return sort_report(out, ["AddressCity", "BaseType"])


def _feed_pickups(rows: DataFrame, feed: Feed) -> DataFrame:
    end = F.add_months(F.to_date(month_of_file(SOURCE_FILE), "yyyyMM"), 1)
    return rows.select(
        F.lit(feed.name).alias("feed"), F.col(feed.pickup).alias("pickup"), (F.col(feed.pickup) < end).alias("in_time"))


def _pickups(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None) -> DataFrame:
    parts = [_feed_pickups(feed_stream(spark, f, landing_root, max_files_per_trigger), f) for f in FEEDS.values()]
    return reduce(DataFrame.unionByName, parts)


def daily_pickups_stream(
    spark: SparkSession,
    landing_root: str,
    result_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep raw pickup counts per feed and pickup date (UTC) as files of all feeds arrive."""
    use_utc(spark)
    counts = _pickups(spark, landing_root, max_files_per_trigger).groupBy(
        "feed", F.to_date("pickup").alias("pickup_date")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return _start(counts, checkpoint, _overwrite_result(result_path), mode="complete",
                  available_now=available_now)


class FeedQueries(list[StreamingQuery]):
    """The running queries of several feeds."""

    def awaitTermination(self) -> None:
        for query in self:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self:
            query.stop()


def hourly_window_counts(
    spark: SparkSession,
    landing_root: str,
    result_path: str,
    checkpoint: str,
    lateness: str = "6 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> FeedQueries:
    """Count trips per feed and hourly pickup window, dropping rows later than the feed's watermark.

    Each feed has a query and a watermark of its own, so that no feed closes another's
    windows. The watermark stays ``lateness`` behind the feed's newest pickup: where
    files arrive out of order, ``lateness`` must cover the time between the pickups of
    an early file and those of the oldest one that follows it.

    Closed windows are written to ``result_path`` once, each batch to a folder of
    its own that a repeated batch replaces; the state holds only windows still open
    under the watermark. Trips without a pickup, or with one after the month of their
    landing file, are left out, since a single wrong date would close all windows;
    ``untimely_pickups_stream`` counts them.
    """
    use_utc(spark)

    def start(feed: Feed) -> StreamingQuery:
        counts = (
            _feed_pickups(feed_stream(spark, feed, landing_root, max_files_per_trigger), feed)
            .filter("in_time")
            .withWatermark("pickup", lateness)
            .groupBy("feed", F.window("pickup", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select("feed", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips")
        )

        def handler(df: DataFrame, batch: int) -> None:
            df.write.mode("overwrite").parquet(path_join(result_path, f"batch={feed.name}-{batch}"))

        return _start(counts, path_join(checkpoint, feed.name), handler, mode="append", available_now=available_now)

    return FeedQueries(start(feed) for feed in FEEDS.values())


def read_hourly_windows(spark: SparkSession, result_path: str, checkpoint: str) -> DataFrame:
    """All windows that ``hourly_window_counts`` has counted, with ``closed``; false where trips may still be added.

    Open windows are read from the queries' state, so none of them may be running.
    """
    schema = "feed string, window_start timestamp, window_end timestamp, trips bigint"
    found = [spark.read.schema(schema).parquet(result_path).drop("batch").withColumn("closed", F.lit(True))]
    for feed in FEEDS.values():
        state = spark.read.format("statestore").load(path_join(checkpoint, feed.name))
        window = next(f.name for f in state.schema["key"].dataType if isinstance(f.dataType, T.StructType))
        found.append(state.select(
            F.lit(feed.name).alias("feed"), F.col("key")[window]["start"].alias("window_start"),
            F.col("key")[window]["end"].alias("window_end"), F.col("value")["count"].alias("trips"), F.lit(False).alias("closed")))
    return reduce(DataFrame.unionByName, found)


def late_trips(spark: SparkSession, landing_root: str, result_path: str, checkpoint: str) -> DataFrame:
    """Per feed, the trips that came after their window had closed and are in no count.

    They are the landed trips, without untimely ones, that no window holds; so all
    landed files must have been read, and no query may be running.
    """
    use_utc(spark)
    landed = reduce(DataFrame.unionByName, [_feed_pickups(_landed(spark.read, f, landing_root), f) for f in FEEDS.values()])
    trips = landed.filter("in_time").select("feed", F.lit(1).cast("long").alias("trips"))
    counted = read_hourly_windows(spark, result_path, checkpoint).select("feed", (-F.col("trips")).alias("trips"))
    return trips.unionByName(counted).groupBy("feed").agg(F.sum("trips").alias("trips"))


def untimely_pickups_stream(
    spark: SparkSession,
    landing_root: str,
    result_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count each feed's trips without a pickup or with one after the month of their landing file."""
    use_utc(spark)
    untimely = _pickups(spark, landing_root, max_files_per_trigger).filter("not coalesce(in_time, false)")
    counts = untimely.groupBy("feed").agg(F.count(F.lit(1)).alias("trips"))
    return _start(counts, checkpoint, _overwrite_result(result_path), mode="complete", available_now=available_now)
