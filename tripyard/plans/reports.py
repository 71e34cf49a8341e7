"""Reports over the cleaned monthly facts and the base listing.

Every report takes the folder of raw landing tables and a landing month,
builds the facts it needs with the monthly cleaning rules and aggregates them
with built-in functions. Aggregations combine map-side before their shuffle,
so skewed zones and a dominant base cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.feeds import (
    DEFAULT_MONTH, DROPOFF, DROPOFF_ZONE, FHV, GREEN, PICKUP, PICKUP_ZONE, ROUTE_DAY_KEY, YELLOW, Feed, check_month,
)
from tripyard.functions.landing import month_of_file
from tripyard.functions.text import fold_text
from tripyard.functions.trips import SHARED, SOLO, trip_seconds
from tripyard.operators import bases as base_ops
from tripyard.operators import consolidation, fares, sharing
from tripyard.operators.cleaning import enrich_trips, facts_of_all_months, fill_defaults, valid_trips
from tripyard.plans.facts import month_fact
from tripyard.session import use_utc
from tripyard.sources.json import RATE_CODE_SCHEMA, parse_json_lines
from tripyard.sources.landing import SOURCE_FILE
from tripyard.sources.tables import RawTables

ALL_FEEDS = (YELLOW, GREEN, FHV)
TRIPS_PER_TASK = 500_000


def _seconds() -> Column:
    return trip_seconds(PICKUP, DROPOFF)


def facts_union(
    spark: SparkSession, tables_dir: str, month: str, cols: dict[str, Column], feeds=ALL_FEEDS
) -> DataFrame:
    """The facts of several feeds, projected to ``cols`` and tagged with ``feed``.

    A column a feed lacks (distance for FHV) must be given as an expression
    that yields null for it; see ``_col_or_null``.
    """
    parts = []
    for feed in feeds:
        fact = month_fact(spark, tables_dir, feed, month)
        exprs = [F.lit(feed.name).alias("feed")]
        for name, expr in cols.items():
            exprs.append(_col_or_null(fact, expr, name))
        parts.append(fact.select(*exprs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _col_or_null(df: DataFrame, expr, name: str) -> Column:
    if isinstance(expr, str):
        if expr in df.columns:
            return F.col(expr).alias(name)
        return F.lit(None).cast("double").alias(name)
    return expr.alias(name)


def daily_trips_by_feed(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips, shared trips and minutes per feed and pickup day."""
    df = facts_union(
        spark, tables_dir, month,
        {"TripYear": "TripYear", "TripMonth": "TripMonth", "TripDay": "TripDay",
         "TripType": "TripType", "secs": _seconds()},
    )
    return df.groupBy("feed", "TripYear", "TripMonth", "TripDay").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("TripType") == SHARED).alias("shared_trips"),
        (F.sum("secs") / 60).cast("double").alias("total_minutes"),
        (F.avg("secs") / 60).cast("double").alias("mean_minutes"),
    )


def route_volumes(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips, mean minutes and mean distance per feed and zone pair (distance null for FHV)."""
    df = facts_union(
        spark, tables_dir, month,
        {"PickupLocationId": "PickupLocationId", "DropLocationId": "DropLocationId",
         "secs": _seconds(), "trip_distance": "trip_distance"},
    )
    return df.groupBy("feed", "PickupLocationId", "DropLocationId").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.avg("secs") / 60).cast("double").alias("mean_minutes"),
        F.avg("trip_distance").cast("double").alias("mean_distance"),
    )


def hourly_pickups_by_zone(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Pickups per feed, pickup zone and hour of day (UTC)."""
    df = facts_union(
        spark, tables_dir, month,
        {"PickupLocationId": "PickupLocationId", "pickup_hour": F.hour(PICKUP)},
    )
    return df.groupBy("feed", "PickupLocationId", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


def top_pickup_zones(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int = 5
) -> DataFrame:
    """The ``k`` busiest pickup zones per feed and pickup date; ties go to the lower zone id.

    Zones are counted first, so the ranking window sees at most one row per
    (feed, date, zone).
    """
    df = facts_union(
        spark, tables_dir, month,
        {"pickup_date": F.to_date(PICKUP), "PickupLocationId": "PickupLocationId"},
    )
    counts = df.groupBy("feed", "pickup_date", "PickupLocationId").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("feed", "pickup_date").orderBy(F.desc("trips"), F.asc("PickupLocationId"))
    ranked = counts.withColumn("zone_rank", F.row_number().over(w))
    return ranked.filter(F.col("zone_rank") <= k).select(
        "feed", "pickup_date", "zone_rank", "PickupLocationId", "trips"
    )


def fare_summary_by_payment(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips and sums of fares, tips and totals per metered feed and payment type."""
    df = facts_union(
        spark, tables_dir, month,
        {"payment_type": "payment_type", "fare_amount": "fare_amount",
         "tip_amount": "tip_amount", "total_amount": "total_amount"},
        feeds=(YELLOW, GREEN),
    )
    return df.groupBy("feed", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("total_amount").alias("total_amount_sum"),
    )


def vendor_month_summary(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Metered trips, distance and takings per provider and pickup month."""
    df = facts_union(
        spark, tables_dir, month,
        {"VendorID": "VendorID", "TripYear": "TripYear", "TripMonth": "TripMonth",
         "trip_distance": "trip_distance", "total_amount": "total_amount"},
        feeds=(YELLOW, GREEN),
    )
    return df.groupBy("feed", "VendorID", "TripYear", "TripMonth").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("distance_total"),
        F.sum("total_amount").alias("amount_total"),
    )


def fhv_base_month_summary(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """For-hire trips, shared rides and minutes per dispatching base and pickup month."""
    fact = month_fact(spark, tables_dir, FHV, month)
    return fact.groupBy("BaseLicenseNumber", "TripYear", "TripMonth").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"),
        (F.sum(_seconds()) / 60).cast("double").alias("total_minutes"),
    )


def approx_distinct_routes(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct zone pairs per feed and pickup day (HyperLogLog++ sketches).

    The sketches merge map-side, so the shuffle carries one small sketch per
    (task, day) rather than the pairs themselves.
    """
    df = facts_union(
        spark, tables_dir, month,
        {"TripYear": "TripYear", "TripMonth": "TripMonth", "TripDay": "TripDay",
         "route": F.struct(F.col("PickupLocationId"), F.col("DropLocationId"))},
    )
    return df.groupBy("feed", "TripYear", "TripMonth", "TripDay").agg(
        F.approx_count_distinct("route", rsd).alias("routes")
    )


def trip_minutes_quantiles(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, accuracy: int = 10000
) -> DataFrame:
    """Estimated median, 90th and 99th percentile trip minutes per feed and trip type."""
    df = facts_union(
        spark, tables_dir, month, {"TripType": "TripType", "minutes": "TripTimeInMinutes"}
    )
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy("feed", "TripType").agg(F.count("minutes").alias("n"), q.alias("q"))
    return agg.select(
        "feed", "TripType", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_base_licences(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, share: float = 0.01
) -> DataFrame:
    """Licences carrying at least ``share`` of the month's for-hire trips, with trip counts.

    Counts are exact: the per-licence counts combine map-side, so a licence
    holding a third of all trips costs one partial row per task. The month
    total is one scalar read back from the counts.
    """
    fact = month_fact(spark, tables_dir, FHV, month)
    counts = fact.groupBy("BaseLicenseNumber").agg(F.count(F.lit(1)).alias("trips"))
    total = counts.agg(F.sum("trips")).first()[0] or 0
    return counts.filter(F.col("trips") >= F.lit(share * total))


def _rate_code_lookup_of(lines: DataFrame) -> DataFrame:
    parsed = parse_json_lines(lines.select(F.col("line").alias("value")), RATE_CODE_SCHEMA)
    good = parsed.filter(~F.col("bad") & F.col("RateCodeID").isNotNull())
    return good.select("RateCodeID", "RateCode").distinct()


def rate_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (code, label) pairs of the good rate-code lines with a code."""
    return _rate_code_lookup_of(RawTables(spark, tables_dir).rate_code_lines())


def rate_code_trip_counts(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Metered trips per rate code, with every label the lookup lists for it.

    The lookup is a handful of rows, so it is joined after the trips are
    counted per code.
    """
    df = facts_union(spark, tables_dir, month, {"RatecodeID": "RatecodeID"}, feeds=(YELLOW, GREEN))
    counts = df.groupBy("feed", "RatecodeID").agg(F.count(F.lit(1)).alias("trips"))
    lookup = rate_code_lookup(spark, tables_dir)
    out = counts.join(lookup, counts["RatecodeID"] == lookup["RateCodeID"], "left")
    return out.select("feed", counts["RatecodeID"], "RateCode", "trips")


def trip_time_by_base(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Total for-hire minutes per base city and base type, from uncleaned trips, sorted."""
    use_utc(spark)
    raw = RawTables(spark, tables_dir)
    return base_ops.trip_time_by_base(raw.feed(FHV, month), raw.bases())


def trip_time_by_base_city_folded(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """As ``trip_time_by_base``, with city and type spellings folded (trim, upper case)."""
    use_utc(spark)
    raw = RawTables(spark, tables_dir)
    return base_ops.trip_time_by_base(raw.feed(FHV, month), raw.bases(), folded=True)


def trip_time_by_base_cleaned(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Base trip-time report from the cleaned for-hire fact instead of raw trips."""
    fact = month_fact(spark, tables_dir, FHV, month)
    return base_ops.trip_time_by_base(
        fact, RawTables(spark, tables_dir).bases(),
        licence="BaseLicenseNumber", pickup=PICKUP, dropoff=DROPOFF,
    )


def unmatched_base_trips(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips per licence that matches no listed base, and whether folding would match it."""
    raw = RawTables(spark, tables_dir)
    return base_ops.unmatched_licences(raw.feed(FHV, month), raw.bases())


def fhv_trips_with_base(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The month's for-hire trips with what the base listing said about their base when they began."""
    trips = month_fact(spark, tables_dir, FHV, month)
    return base_ops.with_base_in_force(trips, RawTables(spark, tables_dir).bases())


def base_peak_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most for-hire trips that each base had under way at once, over all landing months."""
    use_utc(spark)
    return base_ops.peak_trips(facts_of_all_months(RawTables(spark, tables_dir).feed(FHV, keep_source_file=True), FHV))


def _every_month(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """The feed's facts of all landing months, after ``month``."""
    use_utc(spark)
    return facts_of_all_months(RawTables(spark, tables_dir).feed(feed, keep_source_file=True), feed)


def base_taxi_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dispatching base's trip minutes beside those of taxis on the same routes and days, over all months."""
    fhv, *metered = (_every_month(spark, tables_dir, feed).select(*ROUTE_DAY_KEY, PICKUP, DROPOFF, *more)
                     for feed, more in ((FHV, ["BaseLicenseNumber"]), (YELLOW, []), (GREEN, [])))
    return base_ops.compare_with_taxis(fhv, metered[0].union(metered[1]))


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solo trips of each feed and route, and the most shared rides that pairs of them could have made.

    Records with the same times and zones are copies of one trip, in whatever month they landed.
    """
    use_utc(spark)
    copies, landed = [], 0
    for feed in ALL_FEEDS:
        table = RawTables(spark, tables_dir).feed(feed, keep_source_file=True)
        landed += table.count()
        raw = table.filter(month_of_file(SOURCE_FILE).isNotNull())
        trips = enrich_trips(fill_defaults(valid_trips(raw, feed), feed.defaults), feed).filter(F.col("TripType") == SOLO)
        copies.append(trips.select(F.lit(feed.name).alias("feed"), PICKUP_ZONE, DROPOFF_ZONE, PICKUP, DROPOFF))
    rows = copies[0].union(copies[1]).union(copies[2])
    return sharing.shareable_trips(rows, ["feed", PICKUP_ZONE, DROPOFF_ZONE], distinct=True, tasks=1 + landed // TRIPS_PER_TASK)


def fare_estimates(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The month's metered trips with the fare that trips of the landing months before it lead to expect."""
    columns = ["VendorID", PICKUP, DROPOFF, PICKUP_ZONE, DROPOFF_ZONE, "RatecodeID", "passenger_count", "trip_distance", "fare_amount"]
    yellow, green = (_every_month(spark, tables_dir, feed).select("month", F.lit(feed.name).alias("feed"), *columns) for feed in (YELLOW, GREEN))
    trips = yellow.union(green)
    return fares.expected_fares(trips.filter(F.col("month") == check_month(month)).drop("month"), trips.filter(F.col("month") < month))


def repeated_base_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences listed more than once, with records and distinct versions."""
    return base_ops.repeated_licences(RawTables(spark, tables_dir).bases())


def fhv_zone_pair_shares(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips of each pickup-to-drop-off zone pair and their share of the month's for-hire trips.

    The total is summed over the pairs, of which there are at most as many as zones squared.
    """
    pairs = month_fact(spark, tables_dir, FHV, month).groupBy("PickupLocationId", "DropLocationId").agg(F.count("*").alias("trips"))
    return pairs.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def monthly_feed_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips per feed and landing month, and the change from the calendar month before."""
    use_utc(spark)
    parts = []
    for feed in ALL_FEEDS:
        raw = RawTables(spark, tables_dir).feed(feed, keep_source_file=True)
        raw = raw.withColumn("month", month_of_file(SOURCE_FILE)).drop(SOURCE_FILE).filter("month is not null")
        trips = fill_defaults(valid_trips(raw, feed), feed.defaults).distinct().groupBy("month").agg(F.count("*").alias("trips"))
        months = raw.select("month").distinct().join(trips, "month", "left")
        parts.append(months.select(F.lit(feed.name).alias("feed"), "month", F.coalesce("trips", F.lit(0)).cast("long").alias("trips")))
    before = Window.partitionBy("feed").orderBy("month")
    follows = F.add_months(F.to_date(F.lag("month").over(before), "yyyyMM"), 1) == F.to_date("month", "yyyyMM")
    counts = parts[0].union(parts[1]).union(parts[2]).withColumn("earlier", F.when(follows, F.lag("trips").over(before)))
    change = F.col("trips") - F.col("earlier")
    return counts.select("feed", "month", "trips", change.alias("change"), F.when(F.col("earlier") > 0, change / F.col("earlier")).alias("growth"))


def base_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of a licence's listed city, type or endorsement between its successive filing dates.

    Values are compared as sets, without surrounding white space and letter case.
    Records without a filing date that can be read are left out.
    """
    date = F.coalesce(*(F.when(F.col("filed_date").rlike(shape), F.try_to_date("filed_date", form)) for shape, form in (
        ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"), ("^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"))))
    fields = {"city": "address.city", "type": "type_of_base", "endorsement": "shl_endorsed"}
    values = F.inline(F.array(*(F.struct(F.lit(name).alias("field"), fold_text(column).alias("value")) for name, column in fields.items())))
    filed = RawTables(spark, tables_dir).bases().withColumn("filed_on", date).filter("filed_on is not null")
    filed = filed.select(F.col("license_number").alias("licence"), "filed_on", values)
    sets = filed.groupBy("licence", "field", "filed_on").agg(F.sort_array(F.collect_set(F.struct("value")))["value"].alias("new_values"))
    before = Window.partitionBy("licence", "field").orderBy("filed_on")
    pairs = sets.withColumn("previous_filed_on", F.lag("filed_on").over(before)).withColumn("old_values", F.lag("new_values").over(before))
    return pairs.filter("previous_filed_on is not null and not (old_values <=> new_values)").select(
        "licence", "field", "filed_on", "previous_filed_on", "old_values", "new_values")


def _three_facts(spark: SparkSession, tables_dir: str, month: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        month_fact(spark, tables_dir, FHV, month),
        month_fact(spark, tables_dir, GREEN, month),
        month_fact(spark, tables_dir, YELLOW, month),
    )


def consolidated_size_check(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per route-day key with FHV rows: rows per fact and the consolidated rows it will yield."""
    return consolidation.size_check(*_three_facts(spark, tables_dir, month))


def consolidated_key_profile(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Route-day keys and consolidated rows by which feeds share the key."""
    return consolidation.key_profile(*_three_facts(spark, tables_dir, month))


def consolidated_trip_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's consolidated rows spread over affiliated bases, shared rides and green trip types."""
    facts = (_every_month(spark, tables_dir, feed) for feed in (FHV, GREEN, YELLOW))
    return consolidation.value_shares(*facts, "month", ["Dispatching_base_num", "SR_Flag", "trip_type"])


def consolidated_rows(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Consolidated rows computed straight from the raw landing tables (no warehouse)."""
    return consolidation.consolidate(*_three_facts(spark, tables_dir, month))


def fact_rows(feed: Feed):
    """A ``(spark, tables_dir, month)`` function giving one feed's month fact."""

    def run(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
        return month_fact(spark, tables_dir, feed, month)

    run.__name__ = f"{feed.name}_fact_rows"
    run.__doc__ = f"Fact rows of the {feed.name} feed for one landing month."
    return run
