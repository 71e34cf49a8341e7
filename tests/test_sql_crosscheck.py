"""Each report equals its plain-SQL definition, run by DuckDB on the same raw tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from tripyard.feeds import FHV, GREEN, YELLOW
from tripyard.plans import quality, reports, sql_definitions as sql

TABLES = ["yellow_feed", "green_feed", "fhv_feed", "fhv_bases", "rate_code_lines"]

CASES = {
    "trip_time_by_base": (reports.trip_time_by_base, sql.TRIP_TIME_BY_BASE_SQL),
    "trip_time_by_base_city_folded": (reports.trip_time_by_base_city_folded, sql.TRIP_TIME_BY_BASE_CITY_FOLDED_SQL),
    "trip_time_by_base_cleaned": (reports.trip_time_by_base_cleaned, sql.TRIP_TIME_BY_BASE_CLEANED_SQL),
    "consolidated_rows": (reports.consolidated_rows, sql.CONSOLIDATED_TRIPS_SQL),
    "consolidated_size_check": (reports.consolidated_size_check, sql.CONSOLIDATED_SIZE_CHECK_SQL),
    "consolidated_key_profile": (reports.consolidated_key_profile, sql.CONSOLIDATED_KEY_PROFILE_SQL),
    "daily_trips_by_feed": (reports.daily_trips_by_feed, sql.DAILY_TRIPS_BY_FEED_SQL),
    "route_volumes": (reports.route_volumes, sql.ROUTE_VOLUMES_SQL),
    "hourly_pickups_by_zone": (reports.hourly_pickups_by_zone, sql.HOURLY_PICKUPS_BY_ZONE_SQL),
    "top_pickup_zones": (reports.top_pickup_zones, sql.TOP_PICKUP_ZONES_SQL),
    "fare_summary_by_payment": (reports.fare_summary_by_payment, sql.FARE_SUMMARY_BY_PAYMENT_SQL),
    "vendor_month_summary": (reports.vendor_month_summary, sql.VENDOR_MONTH_SUMMARY_SQL),
    "fhv_base_month_summary": (reports.fhv_base_month_summary, sql.FHV_BASE_MONTH_SUMMARY_SQL),
    "rate_code_lookup": (reports.rate_code_lookup, sql.RATE_CODE_LOOKUP_SQL),
    "rate_code_trip_counts": (reports.rate_code_trip_counts, sql.RATE_CODE_TRIP_COUNTS_SQL),
    "unmatched_base_trips": (reports.unmatched_base_trips, sql.UNMATCHED_BASE_TRIPS_SQL),
    "repeated_base_licences": (reports.repeated_base_licences, sql.REPEATED_BASE_LICENCES_SQL),
    "yellow_fact": (reports.fact_rows(YELLOW), sql.fact_sql(YELLOW)),
    "green_fact": (reports.fact_rows(GREEN), sql.fact_sql(GREEN)),
    "fhv_fact": (reports.fact_rows(FHV), sql.fact_sql(FHV)),
    "stage_row_counts": (quality.stage_row_counts, sql.STAGE_ROW_COUNTS_SQL),
    "pickup_dropoff_bounds": (quality.pickup_dropoff_bounds, sql.PICKUP_DROPOFF_BOUNDS_SQL),
    "late_row_report": (quality.late_row_report, sql.LATE_ROW_REPORT_SQL),
    "duration_outliers": (quality.duration_outliers, sql.DURATION_OUTLIERS_SQL),
    "passenger_distribution": (quality.passenger_distribution, sql.PASSENGER_DISTRIBUTION_SQL),
    "duplicate_row_report": (quality.duplicate_row_report, sql.DUPLICATE_ROW_REPORT_SQL),
    "consolidated_trip_shares": (reports.consolidated_trip_shares, sql.CONSOLIDATED_TRIP_SHARES_SQL),
    "base_taxi_comparison": (reports.base_taxi_comparison, sql.BASE_TAXI_COMPARISON_SQL),
    "shareable_trips": (reports.shareable_trips, sql.SHAREABLE_TRIPS_SQL),
    "trip_rejects": (quality.trip_rejects, sql.TRIP_REJECTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, scale, name):
    folder, con = scale
    fn, text = CASES[name]
    expected = Counter(tuple(_norm(v) for v in r) for r in con.execute(text).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in fn(spark, folder).collect())
    assert got == expected
