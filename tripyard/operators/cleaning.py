"""Row filters, default filling, whole-row deduplication and enrichment.

Each function maps a DataFrame to a DataFrame and stays inside Spark's
built-in expressions, so the filters reach the scan and the projections fuse
into one generated stage. The only shuffle in a fact job is the whole-row
deduplication, which combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.feeds import DROPOFF, PICKUP, Feed
from tripyard.functions.landing import month_of_file
from tripyard.functions.trips import calendar_parts, trip_minutes, trip_type


def positive(col: str) -> Column:
    """``col > 0``. In a filter a null fails; the plain comparison reaches the scan."""
    return F.col(col) > F.lit(0)


def present(cols: list[str] | tuple[str, ...]) -> Column:
    """Every column in ``cols`` is not null."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def filter_positive(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep rows whose columns are all > 0 (null fails)."""
    for c in cols:
        df = df.filter(positive(c))
    return df


def filter_passengers(df: DataFrame, col: str = "passenger_count") -> DataFrame:
    """Keep trips with at least one passenger."""
    return filter_positive(df, [col])


def filter_distance(df: DataFrame, col: str = "trip_distance") -> DataFrame:
    """Keep trips with a positive distance."""
    return filter_positive(df, [col])


def drop_null_zones(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row when any of the zone columns is null."""
    return df.na.drop(how="any", subset=list(cols))


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls per column, keeping each column's type and name."""
    if not defaults:
        return df
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, nulls comparing equal."""
    return df.dropDuplicates()


def filter_period(df: DataFrame, pickup: str, dropoff: str, start, end) -> DataFrame:
    """Keep pickup >= start and drop-off < end (null fails)."""
    return df.filter((F.col(pickup) >= F.lit(start)) & (F.col(dropoff) < F.lit(end)))


def valid_trips(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply a feed's row rules: positive measures, then both zones present."""
    return drop_null_zones(filter_positive(df, feed.positive), feed.zones)


def clean_trips(df: DataFrame, feed: Feed) -> DataFrame:
    """Row rules, then defaults, then one copy per group of equal rows.

    Defaults are filled before deduplication, so rows that differ only by a
    null versus its default merge.
    """
    return dedupe_rows(fill_defaults(valid_trips(df, feed), feed.defaults))


def enrich_trips(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename to the shared names and append calendar parts, duration and trip type."""
    df = df.withColumnsRenamed(feed.renames)
    derived = calendar_parts(PICKUP)
    derived["TripTimeInMinutes"] = trip_minutes(PICKUP, DROPOFF)
    derived["TripType"] = trip_type(feed.shared_column, feed.shared_value)
    return df.withColumns(derived)


def fact_from_raw(raw: DataFrame, feed: Feed) -> DataFrame:
    """The monthly fact rows of a feed from its raw rows of one landing month."""
    return enrich_trips(clean_trips(raw.select(*feed.columns), feed), feed)


def facts_of_all_months(raw: DataFrame, feed: Feed, new_columns: list[str] | None = None) -> DataFrame:
    """The fact rows of every landing month in one pass, after ``month`` (yyyymm).

    ``raw`` names each row's landing file in ``source_file``. Rows are told apart by
    month, so each month's rows are exactly its monthly fact. ``new_columns`` are kept
    after the fact's columns.
    """
    extra = new_columns or []
    rows = raw.select(month_of_file("source_file").alias("month"), *feed.columns, *extra).filter("month is not null")
    fact = enrich_trips(clean_trips(rows, feed), feed)
    return fact.select("month", *[c for c in fact.columns if c not in ("month", *extra)], *extra)


def project_alias(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select columns under new names, in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in place (names resolve case-insensitively)."""
    return df.withColumnsRenamed(mapping)


def append_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Append computed columns in one projection."""
    return df.withColumns(exprs)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop every column whose name matches one of ``names``, in any letter case."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])
