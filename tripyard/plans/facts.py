"""Monthly fact, dimension and consolidated table jobs.

Each job reads one landing month, cleans and enriches it with the functions
in ``tripyard.operators`` and replaces its warehouse table in full. Facts
for other reports can also be built straight from raw landing tables with
``month_fact``; both paths give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_MONTH, DERIVED_COLUMNS, FEEDS, FHV, GREEN, METERED, YELLOW, Feed, check_month
from tripyard.operators.bases import flatten_bases
from tripyard.operators.cleaning import fact_from_raw, facts_of_all_months
from tripyard.operators.consolidation import consolidate
from tripyard.session import fresh_dir, use_utc
from tripyard.sources.json import read_bases
from tripyard.sources.landing import SOURCE_FILE, all_files_glob, read_feed_files, read_feed_month
from tripyard.sources.tables import RawTables
from tripyard.warehouse.tables import WAREHOUSE_DB, create_database, publish_table

DIM_BASES_TABLE = "DimFHVBases"
ALL_TRIPS_TABLE = "AllTripData"
CONSOLIDATED_TABLE = "TaxiTripDataConsolidated"
MONTH_PROPERTY = "tripyard.month"


def month_fact(spark: SparkSession, tables_dir: str, feed: Feed, month: str = DEFAULT_MONTH) -> DataFrame:
    """Fact rows of one feed and landing month, from the raw landing tables."""
    use_utc(spark)
    return fact_from_raw(RawTables(spark, tables_dir).feed(feed, check_month(month)), feed)


def fact_from_files(spark: SparkSession, feed: Feed, landing_root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Fact rows of one feed and landing month, from its landing files.

    Yellow and FHV files are comma-separated, green files tab-separated; all
    shards of a month are read as one table. Columns are bound by the names in
    each file's header, and cells that do not fit their type read as null.
    """
    use_utc(spark)
    return fact_from_raw(read_feed_month(spark, feed, landing_root, check_month(month)), feed)


def metered_history(spark: SparkSession, landing_root: str) -> DataFrame:
    """Yellow and green facts of every landing month, from files whose layouts differ between months.

    Columns are bound by the names in each file's header. Columns that only some files
    have come last, null for the rest. ``feed`` and ``month`` come first; a column that
    a feed lacks is null.
    """
    use_utc(spark)
    facts = []
    for feed in METERED:
        raw = read_feed_files(spark, feed, all_files_glob(landing_root, feed), new_columns=True, with_source_file=True)
        new = [c for c in raw.columns if c not in (*feed.columns, SOURCE_FILE)]
        facts.append((facts_of_all_months(raw, feed, new).withColumn("feed", F.lit(feed.name)), new))
    (yellow, new), (green, more) = facts
    rows = yellow.unionByName(green, allowMissingColumns=True)
    new = [*new, *(c for c in more if c not in new)]
    return rows.select("feed", "month", *trip_columns(METERED), *new)


def trip_columns(feeds: Sequence[Feed]) -> list[str]:
    """The facts' columns of several feeds, the derived ones last."""
    named = [feed.renames.get(c, c) for feed in feeds for c in feed.columns]
    return [*dict.fromkeys(named), *DERIVED_COLUMNS]


def all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts of all feeds and landing months, stacked; a column that a feed lacks is null."""
    use_utc(spark)
    tables = RawTables(spark, tables_dir)
    facts = [facts_of_all_months(tables.feed(f, keep_source_file=True), f).withColumn("feed", F.lit(f.name)) for f in FEEDS.values()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    return rows.select("feed", "month", *trip_columns([*FEEDS.values()]))


def build_all_trips(spark: SparkSession, tables_dir: str, location: str | None = None, database: str = WAREHOUSE_DB) -> DataFrame:
    """Replace the table of all trips, so that one query can span feeds and months."""
    create_database(spark, database)
    publish_table(spark, all_trips(spark, tables_dir), database, ALL_TRIPS_TABLE, location or fresh_dir(spark, "warehouse"))
    return spark.table(f"{database}.{ALL_TRIPS_TABLE}")


def build_fact_table(
    spark: SparkSession,
    feed: Feed,
    landing_root: str,
    location: str,
    month: str = DEFAULT_MONTH,
    database: str = WAREHOUSE_DB,
) -> DataFrame:
    """Replace the feed's fact table with the rows of one landing month.

    Creates the warehouse database if missing; stores the table as external
    Parquet below ``location``. Returns the published table.
    """
    create_database(spark, database)
    fact = fact_from_files(spark, feed, landing_root, month)
    publish_table(spark, fact, database, feed.table, location, {MONTH_PROPERTY: check_month(month)})
    return spark.table(f"{database}.{feed.table}")


def build_yellow_trips(spark, landing_root, location, month=DEFAULT_MONTH, database=WAREHOUSE_DB):
    """Yellow fact table for one landing month."""
    return build_fact_table(spark, YELLOW, landing_root, location, month, database)


def build_green_trips(spark, landing_root, location, month=DEFAULT_MONTH, database=WAREHOUSE_DB):
    """Green fact table for one landing month (green-only columns kept)."""
    return build_fact_table(spark, GREEN, landing_root, location, month, database)


def build_fhv_trips(spark, landing_root, location, month=DEFAULT_MONTH, database=WAREHOUSE_DB):
    """For-hire fact table for one landing month, from all its shards."""
    return build_fact_table(spark, FHV, landing_root, location, month, database)


def build_dim_bases(
    spark: SparkSession, bases_path: str, location: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Replace the base dimension with the flattened listing (no deduplication)."""
    create_database(spark, database)
    dim = flatten_bases(read_bases(spark, bases_path))
    publish_table(spark, dim, database, DIM_BASES_TABLE, location)
    return spark.table(f"{database}.{DIM_BASES_TABLE}")


def consolidated_from_warehouse(spark: SparkSession, database: str = WAREHOUSE_DB) -> DataFrame:
    """Consolidated rows from the three fact tables stored in the warehouse."""
    fhv = spark.table(f"{database}.{FHV.table}")
    green = spark.table(f"{database}.{GREEN.table}")
    yellow = spark.table(f"{database}.{YELLOW.table}")
    return consolidate(fhv, green, yellow)


def build_consolidated(
    spark: SparkSession, location: str, database: str = WAREHOUSE_DB, month: str | None = None
) -> DataFrame:
    """Replace the consolidated table from the warehouse's three fact tables.

    Fails before joining when green and yellow share a column outside the
    key and the drop list.
    """
    rows = consolidated_from_warehouse(spark, database)
    props = {MONTH_PROPERTY: month} if month else None
    publish_table(spark, rows, database, CONSOLIDATED_TABLE, location, props)
    return spark.table(f"{database}.{CONSOLIDATED_TABLE}")
