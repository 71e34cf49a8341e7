"""Base details in force, trips under way at once and incomplete copies, against plain Python on made-up rows."""

import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripyard.feeds import FHV
from tripyard.operators import copies
from tripyard.operators.bases import peak_trips, with_base_in_force
from tripyard.operators.copies import incomplete_copies
from tripyard.plans import quality, reports
from tripyard.plans.facts import month_fact

START = datetime(2018, 12, 1)


def test_base_in_force(spark):
    schema = "license_number string, filed_date string, filed_time string, type_of_base string, address struct<city: string>, shl_endorsed string"
    bases = spark.createDataFrame([
        ("B1", "2018-12-05", "08:00", "LIVERY", ("A",), "NO"), ("B1", "12/05/2018", "09:00", "BLACK-CAR", ("B",), None),
        ("B1", "2018-12-10", None, "LUXURY", None, "YES"), ("B1", "2018-12-10", None, "LUXURY", ("é",), "NO"), ("B1", "2018-12-10", None, None, ("z",), "NO"),
        ("B1", "2018-02-30", "10:00", "VAN", ("C",), "NO"), ("B1", None, "10:00", "VAN", ("C",), "NO"), ("B1", "5 Dec 2018", "10:00", "VAN", ("C",), "NO"),
        ("b2", "2018-12-01", "10:00", "VAN", ("C",), "NO")], schema)
    at = lambda day, hour=0: datetime(2018, 12, day, hour)
    trips = spark.createDataFrame([
        (1, "B1", at(4, 23)), (2, "B1", at(5)), (3, "B1", at(9, 23)), (4, "B1", at(10)), (5, "B1", None), (6, None, at(10)), (7, "B2", at(10)), (7, "b2", at(10))],
        "id int, BaseLicenseNumber string, PickupTime timestamp")
    found = with_base_in_force(trips, bases)
    assert found.columns == ["id", "BaseLicenseNumber", "PickupTime", "BaseFiledOn", "BaseType", "AddressCity", "ShlEndorsed"]
    nothing, fifth = (None,) * 4, (date(2018, 12, 5), "BLACK-CAR", "B", None)
    assert sorted((r.id, *r[3:]) for r in found.filter("BaseLicenseNumber is null or BaseLicenseNumber <> 'b2'").collect()) == [
        (1, *nothing), (2, *fifth), (3, *fifth), (4, date(2018, 12, 10), "LUXURY", "é", "NO"), (5, *nothing), (6, *nothing), (7, *nothing)]
    assert found.filter("BaseLicenseNumber = 'b2'").first().BaseType == "VAN"


def peaks_by_hand(trips):
    out = {}
    for base in {b for b, _, _ in trips}:
        mine = [(p, d) for b, p, d in trips if b == base and p and d and p < d]
        counts = [(-sum(p <= at < d for p, d in mine), at) for at, _ in mine]
        if counts:
            n, at = min(counts)
            out[base] = (-n, at)
    return out


def test_peak_trips(spark):
    rng, trips = random.Random(3), [(None, START, START + timedelta(days=40)), ("x", START, START), ("x", None, START), ("x", START, None), ("y", START, START - timedelta(1))]
    for _ in range(400):
        pickup = START + timedelta(minutes=rng.randrange(60 * 24 * 5))
        trips.append((rng.choice(["a", "a", "a", "b", "B ", None]), pickup, pickup + timedelta(minutes=rng.choice([-5, 0, 10, 60, 600, 5000]))))
    found = peak_trips(spark.createDataFrame(trips, "BaseLicenseNumber string, PickupTime timestamp, DropTime timestamp"))
    assert {r[0]: (r.peak_trips, r.peak_time) for r in found.collect()} == peaks_by_hand(trips)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("sent", [0, 40, copies.MOST_SENT])
def test_incomplete_copies(spark, seed, sent, monkeypatch):
    monkeypatch.setattr(copies, "MOST_SENT", sent)
    rng = random.Random(seed)
    rows = {tuple(rng.choice([None, 1, 2]) for _ in range(5)) + (rng.choice(["m", "n", None]),) for _ in range(150)}
    less = lambda r, s: r != s and r[5] == s[5] and all(a is None or a == b for a, b in zip(r[:5], s[:5]))
    expected = {r for r in rows if any(less(r, s) for s in rows)}
    df = spark.createDataFrame([*rows], "a int, b int, c int, d int, e int, month string")
    assert sorted(map(str, map(tuple, incomplete_copies(df, ["month"], ["C", "a"]).collect()))) == sorted(map(str, expected))
    assert incomplete_copies(df.limit(0), ["month"], ["a"]).count() == 0


@pytest.mark.parametrize("sent", [0, copies.MOST_SENT])
def test_incomplete_copies_reads_its_rows_few_times(spark, sent, monkeypatch):
    monkeypatch.setattr(copies, "MOST_SENT", sent)
    rows = [(i, None if i % 3 else i % 7, None if i % 5 else 1, m) for i in range(60) for m in ("m", None)]
    rows += [(i, 8, 1, "m") for i in range(0, 60, 2)]
    read = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(lambda r: (read.add(1), r)[1]), "a int, b int, c int, month string")
    counts = copies.count_by_key_columns(df, ["month"], ["a"])
    assert {r[0]: r[1] for r in counts.groupBy("month").agg(F.sum("count")).collect()} == {"m": 90, None: 60}
    less = lambda r, s: r != s and r[3] == s[3] and all(a is None or a == b for a, b in zip(r[:3], s[:3]))
    assert incomplete_copies(df, ["month"], ["a"], counts).count() == sum(any(less(r, s) for s in rows) for r in rows) > 0
    assert read.value <= 4 * len(rows)  # to count, for rare keys, for all keys, and for the rows that share one


def test_reports_on_the_tables(spark, data_dir, tmp_dir):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_dir, folder)
        if not os.path.isdir(path):
            continue
        fact = month_fact(spark, path, FHV, "201812")
        found = reports.fhv_trips_with_base(spark, path)
        assert found.count() == fact.count()
        assert found.select(fact.columns).exceptAll(fact).isEmpty()
    path = os.path.join(data_dir, "sf0.001")
    counts = {(r.feed, r.month): (r.distinct_rows, r.incomplete_copies) for r in quality.incomplete_trip_copies(spark, path, tmp_dir, "tripyard_test_copies").collect()}
    assert len(counts) == 12 and all(found < rows for rows, found in counts.values())
    assert spark.table("tripyard_test_copies.IncompleteTripCopies").count() == sum(found for _, found in counts.values()) > 0
    raw = spark.read.parquet(os.path.join(path, "yellow_feed.parquet"))
    december = raw.filter(F.col("source_file").contains("201812")).drop("source_file").distinct().count()
    assert counts["yellow", "201812"][0] == december
