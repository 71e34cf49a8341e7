"""Landing files whose columns change between months. The trips are made up for the test."""

import os

import pytest

from tripyard.feeds import GREEN, YELLOW
from tripyard.plans import facts
from tripyard.sources.landing import read_feed_files

OLD = ",".join(YELLOW.columns)
OLD_ROW = "1,2018-11-02 10:00:00,2018-11-02 10:30:00,2,3.5,,N,7,8,,10.0,0.5,0.5,1.0,0.0,0.3,12.3"
NEW = "CONGESTION_SURCHARGE,airport_fee," + ",".join(c.upper() for c in reversed(YELLOW.columns))
NEW_ROW = "2.5,later," + ",".join(reversed(OLD_ROW.replace("2018-11", "2018-12").split(",")))


def write(folder, name, *lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def green_file(folder, month):
    row = dict.fromkeys(GREEN.columns, "1") | {
        "lpep_pickup_datetime": f"{month[:4]}-{month[4:]}-01 00:00:00", "lpep_dropoff_datetime": f"{month[:4]}-{month[4:]}-01 00:01:00"}
    write(folder, GREEN.file_name(month), "\t".join(GREEN.columns), "\t".join(row.values()))


def test_columns_are_bound_by_name(spark, tmp_dir):
    write(tmp_dir, YELLOW.file_name("201811"), OLD, OLD_ROW, OLD_ROW)
    write(tmp_dir, YELLOW.file_name("201812"), "﻿" + NEW, NEW_ROW)
    write(tmp_dir, YELLOW.file_name("201901"), OLD)
    green_file(tmp_dir, "201811")
    found = facts.metered_history(spark, tmp_dir)
    assert found.columns[:3] == ["feed", "month", "VendorID"] and found.columns[-2:] == ["congestion_surcharge", "airport_fee"]
    old, new = found.filter("feed = 'yellow'").orderBy("month").collect()
    same = [c for c in found.columns[2:-2] if c not in ("PickupTime", "DropTime", "TripMonth")]
    assert [old[c] for c in same] == [new[c] for c in same]
    assert (old.VendorID, old.trip_distance, old.RatecodeID, old.payment_type, old.total_amount, old.TripTimeInMinutes) == (1, 3.5, 1, 5, 12.3, 30.0)
    assert (old.month, old.congestion_surcharge, old.airport_fee) == ("201811", None, None)
    assert (new.month, new.congestion_surcharge, new.airport_fee, new.TripMonth) == ("201812", 2.5, "later", 12)
    one = facts.fact_from_files(spark, YELLOW, tmp_dir, "201812").collect()
    assert [r.asDict() for r in one] == [{k: v for k, v in new.asDict().items() if k in one[0]}]
    assert facts.fact_from_files(spark, YELLOW, tmp_dir, "201901").count() == 0


def test_missing_and_repeated_columns_are_named(spark, tmp_dir):
    write(tmp_dir, "a.csv", OLD.replace("trip_distance,", ""), "1")
    write(tmp_dir, "b.csv", OLD + ",VENDORID", OLD_ROW + ",1")
    with pytest.raises(ValueError, match="no column trip_distance;"):
        read_feed_files(spark, YELLOW, os.path.join(tmp_dir, "a.csv"))
    with pytest.raises(ValueError, match="more than one column VendorID"):
        read_feed_files(spark, YELLOW, os.path.join(tmp_dir, "b.csv"))


def test_all_trips_hold_each_monthly_fact(spark, data_dir, tmp_dir):
    small = os.path.join(data_dir, "sf0.001")
    stored = facts.build_all_trips(spark, small, tmp_dir, "tripyard_test_all")
    assert stored.columns[:2] == ["feed", "month"] and len(stored.columns) == 29
    for feed in (YELLOW, GREEN, facts.FHV):
        for month in ("201810", "201812"):
            fact = facts.month_fact(spark, small, feed, month)
            rows = stored.filter(f"feed = '{feed.name}' and month = '{month}'")
            assert rows.count() == fact.count() > 0
            assert rows.select(fact.columns).exceptAll(fact).isEmpty()
            assert rows.select([c for c in stored.columns[2:] if c not in fact.columns]).dropDuplicates().collect() == [
                tuple([None] * (27 - len(fact.columns)))]
    facts.build_all_trips(spark, small, tmp_dir, "tripyard_test_all")
    assert spark.table("tripyard_test_all.AllTripData").count() == stored.count()
