"""Hand-built rows with hand-computed answers for the cleaning, joins and readers.

All trip, base and rate-code rows here are made up for the tests.
"""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripyard.feeds import FHV, GREEN, YELLOW
from tripyard.functions.text import text_to_int
from tripyard.operators.cleaning import clean_trips, fact_from_raw
from tripyard.operators.consolidation import consolidate, key_profile, size_check
from tripyard.plans import catalog
from tripyard.sources.landing import read_feed_month

T0 = datetime(2018, 12, 3, 10, 0, 0)


def yellow_row(**kw):
    row = {c: None for c in YELLOW.columns}
    row.update(
        VendorID=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=datetime(2018, 12, 3, 10, 1, 30),
        passenger_count=1, trip_distance=1.0, RatecodeID=1, store_and_fwd_flag="N",
        PULocationID=10, DOLocationID=20, payment_type=1, fare_amount=5.0,
    )
    row.update(kw)
    return tuple(row[c] for c in YELLOW.columns)


def fhv_row(**kw):
    row = {c: None for c in FHV.columns}
    row.update(Pickup_DateTime=T0, DropOff_datetime=datetime(2018, 12, 3, 10, 5, 0),
               PUlocationID=10, DOlocationID=20, Dispatching_base_number="B000001")
    row.update(kw)
    return tuple(row[c] for c in FHV.columns)


def test_durations_keep_sign_and_null(spark):
    rows = [
        yellow_row(tpep_dropoff_datetime=datetime(2018, 12, 3, 10, 1, 30)),
        yellow_row(tpep_dropoff_datetime=T0, fare_amount=6.0),
        yellow_row(tpep_dropoff_datetime=datetime(2018, 12, 3, 9, 59, 0), fare_amount=7.0),
        yellow_row(tpep_dropoff_datetime=None, fare_amount=8.0),
    ]
    fact = fact_from_raw(spark.createDataFrame(rows, YELLOW.schema), YELLOW)
    got = sorted((r.fare_amount, r.TripTimeInMinutes) for r in fact.collect())
    assert got == [(5.0, 1.5), (6.0, 0.0), (7.0, -1.0), (8.0, None)]


def test_filters_defaults_and_dedupe(spark):
    rows = [
        yellow_row(passenger_count=0), yellow_row(passenger_count=-1), yellow_row(passenger_count=None),
        yellow_row(trip_distance=0.0), yellow_row(trip_distance=None),
        yellow_row(PULocationID=None),
        yellow_row(payment_type=None), yellow_row(payment_type=5),  # merge after the default
        yellow_row(RatecodeID=6, fare_amount=9.0), yellow_row(RatecodeID=None, fare_amount=10.0),
    ]
    fact = fact_from_raw(spark.createDataFrame(rows, YELLOW.schema), YELLOW)
    got = sorted((r.fare_amount, r.payment_type, r.RatecodeID, r.TripType) for r in fact.collect())
    assert got == [(5.0, 5, 1, "SoloTrip"), (9.0, 1, 6, "SharedTrip"), (10.0, 1, 1, "SoloTrip")]
    # Cleaning is idempotent.
    raw_again = fact.select(*[F.col(YELLOW.renames.get(c, c)).alias(c) for c in YELLOW.columns])
    assert clean_trips(raw_again, YELLOW).count() == fact.count()


def test_fhv_trip_type_and_zones(spark):
    rows = [fhv_row(SR_Flag=1), fhv_row(SR_Flag=2, PUlocationID=11), fhv_row(SR_Flag=None, PUlocationID=12),
            fhv_row(DOlocationID=None), fhv_row(SR_Flag=1)]
    fact = fact_from_raw(spark.createDataFrame(rows, FHV.schema), FHV)
    got = sorted((r.PickupLocationId, r.TripType) for r in fact.collect())
    assert got == [(10, "SharedTrip"), (11, "SoloTrip"), (12, "SoloTrip")]
    assert fact.columns[:7] == ["PickupTime", "DropTime", "PickupLocationId", "DropLocationId",
                                "SR_Flag", "BaseLicenseNumber", "Dispatching_base_num"]


def test_text_to_int_accepts_whole_numbers_only(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("0.5",), ("abc",), (None,)], "v string")
    assert [r[0] for r in df.select(text_to_int("v")).collect()] == [1, 1, None, None, None]


def test_period_bounds(spark):
    text = spark.createDataFrame(
        [
            ("1", "2018-12-01 00:00:00", "2018-12-01 00:10:00", "1.0", "2.0", "1", "N", "1", "2", "1",
             "5", "0", "0", "0", "0", "0", "5"),
            ("1", "2018-12-31 23:50:00", "2019-01-01 00:00:00", "1", "2.0", "1", "N", "1", "2", "1",
             "6", "0", "0", "0", "0", "0", "6"),
            ("1", "2018-12-05 00:00:00", "2018-12-05 00:10:00", "0.5", "2.0", "1", "N", "1", "2", "1",
             "7", "0", "0", "0", "0", "0", "7"),
        ],
        ", ".join(f"{c} string" for c in YELLOW.columns),
    )
    rows = catalog.period_extract_rows(text, "201812").collect()
    assert [r.fare_amount for r in rows] == [5.0]


def test_consolidation_counts_and_columns(spark):
    key = dict(PickupLocationId=1, DropLocationId=2, TripYear=2018, TripMonth=12, TripDay=3)
    fhv = spark.createDataFrame(
        [dict(key, SR_Flag=1, Dispatching_base_num="B1", BaseLicenseNumber="B1", PickupTime=T0),
         dict(key, SR_Flag=None, Dispatching_base_num=None, BaseLicenseNumber="B2", PickupTime=T0),
         dict(key, PickupLocationId=9, SR_Flag=None, Dispatching_base_num=None, BaseLicenseNumber="B3",
              PickupTime=T0)]
    ).select(*key, "SR_Flag", "Dispatching_base_num", "BaseLicenseNumber", "PickupTime")
    green = spark.createDataFrame(
        [dict(key, ehail_fee=float(i), trip_type=1, fare_amount=1.0, TripType="SoloTrip") for i in range(3)]
    ).select(*key, "ehail_fee", "trip_type", "fare_amount", "TripType")
    yellow = spark.createDataFrame(
        [dict(key, VendorID=1, fare_amount=float(i)) for i in range(4)]
        + [dict(key, PickupLocationId=7, VendorID=1, fare_amount=0.0)]
    )
    out = consolidate(fhv, green, yellow)
    assert out.columns == ["PickupLocationId", "DropLocationId", "TripYear", "TripMonth", "TripDay",
                           "SR_Flag", "Dispatching_base_num", "ehail_fee", "trip_type"]
    assert out.filter(F.col("PickupLocationId") == 1).count() == 2 * 3 * 4
    assert out.filter(F.col("PickupLocationId") == 9).count() == 1
    assert out.filter(F.col("PickupLocationId") == 7).count() == 0
    sizes = size_check(fhv, green, yellow)
    assert sizes.agg(F.sum("expected_rows")).first()[0] == out.count()
    profile = {r.branch: (r.keys, r.output_rows) for r in key_profile(fhv, green, yellow).collect()}
    assert profile == {"all_three": (1, 24), "fhv_only": (1, 1), "no_fhv": (1, 0)}


def test_consolidation_expands_large_multiplicity_in_chunks(spark):
    key = dict(PickupLocationId=1, DropLocationId=2, TripYear=2018, TripMonth=12, TripDay=3)
    fhv = spark.range(300).select(*[F.lit(v).alias(k) for k, v in key.items()], F.lit(1).alias("SR_Flag"))
    green = spark.range(300).select(*[F.lit(v).alias(k) for k, v in key.items()])
    yellow = spark.range(2).select(*[F.lit(v).alias(k) for k, v in key.items()])
    assert consolidate(fhv, green, yellow).count() == 300 * 300 * 2


def test_shared_column_fails_before_join(spark):
    key = dict(PickupLocationId=1, DropLocationId=2, TripYear=2018, TripMonth=12, TripDay=3)
    fhv = spark.createDataFrame([dict(key, SR_Flag=1)])
    green = spark.createDataFrame([dict(key, extra_col=1)])
    yellow = spark.createDataFrame([dict(key, EXTRA_COL=2)])
    with pytest.raises(ValueError, match="(?i)extra_col"):
        consolidate(fhv, green, yellow)


def test_landing_files_by_month_with_bad_cells(spark, tmp_dir):
    # Two FHV shards of 201812 with a lower-case header and a bad zone cell, plus a decoy month.
    header = "pickup_datetime,dropoff_datetime,pulocationid,dolocationid,sr_flag,base,base_num\n"
    for name, body in [
        ("FHVTaxiTripData_201812_01.csv", "2018-12-01 10:00:00,2018-12-01 10:01:30,5,6,1,B000001,\n"),
        ("FHVTaxiTripData_201812_02.csv", "2018-12-02 10:00:00,2018-12-02 10:00:00,x,6,,B000002 ,B1\n"),
        ("FHVTaxiTripData_201811_01.csv", "2018-11-02 10:00:00,2018-11-02 10:00:00,1,6,,B000003,\n"),
    ]:
        with open(os.path.join(tmp_dir, name), "w") as fh:
            fh.write(header + body)
    raw = read_feed_month(spark, FHV, tmp_dir, "201812").collect()
    assert sorted((r.PUlocationID, r.Dispatching_base_number) for r in raw if r.PUlocationID) == [(5, "B000001")]
    assert [r.Dispatching_base_number for r in raw if r.PUlocationID is None] == ["B000002 "]
    with pytest.raises(AnalysisException):
        read_feed_month(spark, FHV, tmp_dir, "201701").count()


def test_green_tab_separated(spark, tmp_dir):
    path = os.path.join(tmp_dir, "GreenTaxiTripData_201812.csv")
    values = ["2", "2018-12-01 10:00:00", "2018-12-01 10:10:00", "N", "6", "1", "2", "1", "1.5",
              "5", "0", "0", "0", "0", "", "0.3", "6", "1", "2"]
    with open(path, "w") as fh:
        fh.write("\t".join(GREEN.columns) + "\n" + "\t".join(values) + "\n")
    fact = fact_from_raw(read_feed_month(spark, GREEN, tmp_dir, "201812"), GREEN).collect()
    assert len(fact) == 1 and fact[0].TripType == "SharedTrip" and fact[0].trip_type == 2
    assert fact[0].ehail_fee is None and fact[0].TripTimeInMinutes == 10.0
