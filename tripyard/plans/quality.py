"""Data-quality reports over raw landed rows.

These reports look at rows as they landed, before cleaning, to account for
every record the monthly jobs keep or drop. Counts of several conditions are
taken in one scan with ``count_if``; grouping is by landing file or month,
which partial aggregation reduces to a few rows per task before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_MONTH, FHV, GREEN, YELLOW, Feed, check_month
from tripyard.functions.landing import month_of_file
from tripyard.functions.trips import trip_seconds
from tripyard.operators import copies as copy_ops
from tripyard.operators.cleaning import clean_trips
from tripyard.session import fresh_dir, use_utc
from tripyard.sources.landing import SOURCE_FILE
from tripyard.sources.tables import RawTables
from tripyard.warehouse.tables import WAREHOUSE_DB, create_database, publish_table

COPIES_TABLE = "IncompleteTripCopies"
ALL_FEEDS = (YELLOW, GREEN, FHV)
METERED = (YELLOW, GREEN)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _raw(spark: SparkSession, tables_dir: str, feed: Feed, month: str | None = None) -> DataFrame:
    use_utc(spark)
    return RawTables(spark, tables_dir).feed(feed, month, keep_source_file=True)


def rule_checks(feed: Feed) -> list[tuple[str, Column]]:
    """The monthly job's row rules in order, as (name, passes) with null failing."""
    checks = [
        (("passengers" if c == "passenger_count" else "distance"), F.coalesce(F.col(c) > 0, F.lit(False)))
        for c in feed.positive
    ]
    zones = F.col(feed.pickup_zone).isNotNull() & F.col(feed.dropoff_zone).isNotNull()
    checks.append(("zones", zones))
    return checks


def stage_row_counts(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Rows surviving each cumulative cleaning step, per feed.

    The filter steps are counted in one scan; the deduplicated count comes
    from the same cleaning the fact jobs use.
    """
    stage_names = {"passengers": "passengers_positive", "distance": "distance_positive", "zones": "zones_present"}
    out = []
    for feed in ALL_FEEDS:
        raw = _raw(spark, tables_dir, feed, check_month(month)).drop(SOURCE_FILE)
        aggs = [F.count(F.lit(1)).alias("s1")]
        passed = F.lit(True)
        names = ["read"]
        for i, (name, ok) in enumerate(rule_checks(feed), start=2):
            passed = passed & ok
            aggs.append(F.count_if(passed).alias(f"s{i}"))
            names.append(stage_names[name])
        counts = raw.agg(*aggs)
        pairs = ", ".join(f"'{n}', {i}, s{i}" for i, n in enumerate(names, start=1))
        steps = counts.select(F.expr(f"stack({len(names)}, {pairs}) as (stage, stage_no, row_count)"))
        dedup = clean_trips(raw, feed).agg(
            F.lit("deduplicated").alias("stage"),
            F.lit(len(names) + 1).alias("stage_no"),
            F.count(F.lit(1)).alias("row_count"),
        )
        out.append(steps.unionByName(dedup).select(F.lit(feed.name).alias("feed"), "stage", "stage_no", "row_count"))
    return _union(out).select(
        "feed", "stage", F.col("stage_no").cast("int").alias("stage_no"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def pickup_dropoff_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, earliest pickup and latest drop-off per feed and landing month."""
    out = []
    for feed in ALL_FEEDS:
        raw = _raw(spark, tables_dir, feed)
        out.append(
            raw.groupBy(month_of_file(SOURCE_FILE).alias("month")).agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min(feed.pickup).alias("min_pickup"),
                F.max(feed.dropoff).alias("max_dropoff"),
            ).select(F.lit(feed.name).alias("feed"), "month", "row_count", "min_pickup", "max_dropoff")
        )
    return _union(out)


def describe_trip_columns(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Count, mean, sample deviation, min and max of passengers and distance, typed."""
    cols = ["passenger_count", "trip_distance"]
    out = []
    for feed in METERED:
        raw = _raw(spark, tables_dir, feed, check_month(month))
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c).cast("double")
            aggs += [
                F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
            ]
        row = raw.agg(*aggs)
        pairs = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
        out.append(
            row.select(
                F.lit(feed.name).alias("feed"),
                F.expr(f"stack({len(cols)}, {pairs}) as (column_name, value_count, mean, stddev, min_value, max_value)"),
            )
        )
    return _union(out)


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and the largest copy count per landing file."""
    out = []
    for feed in ALL_FEEDS:
        raw = _raw(spark, tables_dir, feed)
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_file = copies.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
            F.sum("_n").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_n").cast("long").alias("max_copies"),
        )
        out.append(
            per_file.select(
                F.lit(feed.name).alias("feed"), "file_name", "row_count", "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies",
            )
        )
    return _union(out)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup month is before, in or after their landing file's month."""
    out = []
    for feed in ALL_FEEDS:
        raw = _raw(spark, tables_dir, feed)
        m = month_of_file(SOURCE_FILE)
        file_idx = m.substr(1, 4).cast("int") * 12 + m.substr(5, 2).cast("int")
        pick = F.col(feed.pickup)
        pick_idx = F.year(pick) * 12 + F.month(pick)
        out.append(
            raw.groupBy(m.alias("month")).agg(
                F.count_if(pick_idx == file_idx).alias("in_month"),
                F.count_if(pick_idx < file_idx).alias("earlier"),
                F.count_if(pick_idx > file_idx).alias("later"),
                F.count_if(pick.isNull()).alias("no_pickup"),
            ).select(F.lit(feed.name).alias("feed"), "month", "in_month", "earlier", "later", "no_pickup")
        )
    return _union(out)


def duration_outliers(spark: SparkSession, tables_dir: str, day_seconds: int = 86400) -> DataFrame:
    """Rows with no, negative, zero or over-a-day durations per feed and landing month."""
    out = []
    for feed in ALL_FEEDS:
        raw = _raw(spark, tables_dir, feed)
        secs = trip_seconds(feed.pickup, feed.dropoff)
        out.append(
            raw.groupBy(month_of_file(SOURCE_FILE).alias("month")).agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(secs.isNull()).alias("no_duration"),
                F.count_if(secs < 0).alias("negative"),
                F.count_if(secs == 0).alias("zero"),
                F.count_if(secs > day_seconds).alias("over_day"),
            ).select(F.lit(feed.name).alias("feed"), "month", "row_count", "no_duration", "negative", "zero", "over_day")
        )
    return _union(out)


def passenger_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw metered rows per feed, landing month and passenger count (null its own group)."""
    out = []
    for feed in METERED:
        raw = _raw(spark, tables_dir, feed)
        out.append(
            raw.groupBy(month_of_file(SOURCE_FILE).alias("month"), "passenger_count")
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.lit(feed.name).alias("feed"), "month", "passenger_count", "trips")
        )
    return _union(out)


def reject_reason(feed: Feed) -> Column:
    """The first rule a raw row breaks, or null when it passes them all."""
    out = F.lit(None).cast("string")
    for name, ok in reversed(rule_checks(feed)):
        out = F.when(~ok, F.lit(name)).otherwise(out)
    return out


def trip_rejects(
    spark: SparkSession,
    tables_dir: str,
    month: str = DEFAULT_MONTH,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Quarantine rejected raw rows with feed, file and reason; count them per feed and reason.

    Every raw row is either kept or written to the quarantine (as the JSON
    text of its fields, so all feeds share one table, partitioned by feed).
    The counts are read back from what was written.
    """
    m = check_month(month)
    path = quarantine_path or fresh_dir(spark, "quarantine", "trip_rejects")
    parts = []
    for feed in ALL_FEEDS:
        raw = _raw(spark, tables_dir, feed, m)
        reason = reject_reason(feed)
        parts.append(
            raw.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
                F.lit(feed.name).alias("feed"), F.col(SOURCE_FILE).alias("file_name"), "reason",
                F.to_json(F.struct(*feed.columns)).alias("record"),
            )
        )
    _union(parts).write.mode("errorifexists").partitionBy("feed").parquet(path)
    stored = spark.read.schema("file_name string, reason string, record string, feed string").parquet(path)
    return stored.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def kept_rows(spark: SparkSession, tables_dir: str, feed: Feed, month: str = DEFAULT_MONTH) -> DataFrame:
    """Raw rows of a month that pass every rule (before repeat removal)."""
    raw = _raw(spark, tables_dir, feed, check_month(month))
    return raw.filter(reject_reason(feed).isNull())


def incomplete_trip_copies(
    spark: SparkSession, tables_dir: str, location: str | None = None, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Per feed and landing month, the distinct raw rows and those of them that are incomplete copies of another.

    The copies themselves are kept in the table ``IncompleteTripCopies`` with their feed
    and month; a column that a feed lacks is null there.
    """
    counts, copies = [], []
    for feed in ALL_FEEDS:
        raw = _raw(spark, tables_dir, feed).withColumn("month", month_of_file(SOURCE_FILE)).drop(SOURCE_FILE)
        path = fresh_dir(spark, "distinct_rows")
        raw.filter("month is not null").distinct().write.parquet(path)
        rows = spark.read.parquet(path)
        telling = [feed.pickup, feed.dropoff, *(["total_amount"] if feed in METERED else ["Dispatching_base_number"]), *feed.zones]
        held = copy_ops.count_by_key_columns(rows, ["month"], telling)
        found = copy_ops.incomplete_copies(rows, ["month"], telling, held)
        copies.append(found.select(F.lit(feed.name).alias("feed"), *found.columns))
        counts.append(held.groupBy("month").agg(F.sum("count").alias("distinct_rows")).withColumn("feed", F.lit(feed.name)))
    create_database(spark, database)
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), copies)
    publish_table(spark, found, database, COPIES_TABLE, location or fresh_dir(spark, "warehouse"))
    stored = spark.table(f"{database}.{COPIES_TABLE}").groupBy("feed", "month").agg(F.count("*").alias("found"))
    return _union(counts).join(stored, ["feed", "month"], "left").select(
        "feed", "month", "distinct_rows", F.coalesce("found", F.lit(0)).cast("long").alias("incomplete_copies"))
