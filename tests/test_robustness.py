"""Shard numbers, line shapes, text forms, hot keys, empty loads and wrong dates that loads must survive."""

import datetime as dt
import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from tripyard.feeds import FHV, GREEN, YELLOW
from tripyard.functions.text import fold_text, text_to_double, text_to_timestamp
from tripyard.operators.consolidation import consolidate
from tripyard.plans import catalog, quality
from tripyard.sources import files
from tripyard.sources.landing import read_feed_month, read_feed_table
from tripyard.streaming import ingest
from tripyard.warehouse import tables as wh

HEADER = ",".join(FHV.columns)


def write_shards(root, month, shards, pickup="2018-12-03 10:00:00"):
    os.makedirs(root, exist_ok=True)
    for n in shards:
        with open(os.path.join(root, f"FHVTaxiTripData_{month}_{n:02d}.csv"), "w") as f:
            f.write(f"{HEADER}\n{pickup},2018-12-03 10:10:00,{n},7,,B0000{n % 10},\n")


def test_any_shard_number(spark, tmp_dir):
    shards = [1, 99, 100, 1000]
    write_shards(tmp_dir, "201812", shards)
    rows = read_feed_month(spark, FHV, tmp_dir, "201812", with_source_file=True)
    assert sorted(r.PUlocationID for r in rows.collect()) == shards
    table = os.path.join(tmp_dir, "table")
    rows.write.parquet(table)
    assert read_feed_table(spark, FHV, table, "201812").count() == 4
    landed = os.path.join(tmp_dir, "*.csv")
    assert sorted(r.shard for r in files.landing_inventory(spark, landed).collect()) == shards
    assert files.header_lines(spark, landed).count() == 4
    stored = os.path.join(tmp_dir, "facts")
    ingest.ingest_feed(spark, FHV, tmp_dir, stored, os.path.join(tmp_dir, "progress")).awaitTermination()
    assert {r.month for r in ingest.read_month_facts(spark, FHV, stored).collect()} == {"201812"}


def test_stored_batches(spark, tmp_dir, monkeypatch):
    """Rows come once per month, however often they land, and each batch is read once and not cached."""
    stored, read, day = os.path.join(tmp_dir, "facts"), spark.sparkContext.accumulator(0), dt.datetime(2018, 12, 3)
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda self, *level: pytest.fail("a batch was cached"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FHV.schema) + ", source_file string"
    trips = [(day, day, 1, 7, None, "B1", None), (day, None, 1, 7, 1, None, "b"), (None,) * 2 + (1, 7, None, None, None), (day, day, None, 7, None, "B1", None)]

    def land(rows, *months):
        landed = [(*r, f"FHVTaxiTripData_{m}_01.csv") for m in months for r in rows]
        batch = spark.sparkContext.parallelize(landed, 2).map(lambda r: (read.add(1), r)[1])
        ingest.store_new_rows(spark.createDataFrame(batch, schema), FHV, stored, [*months])
        return len(landed), sorted((r.month, r.BaseLicenseNumber or "", r.TripType) for r in ingest.read_month_facts(spark, FHV, stored).collect())

    kept = lambda *months: sorted((m, *x) for m in months for x in (("", "SharedTrip"), ("", "SoloTrip"), ("B1", "SoloTrip")))
    count, rows = land(trips[3:], "201812")
    assert rows == []
    for again, months, held in ((trips[:1] * 2, ["201812"], None), (trips * 2, ["201812"], ["201812"]), (trips, ["201812", "201901"], ["201812", "201901"])):
        more, rows = land(again, *months)
        count += more
        assert rows == (kept(*held) if held else [("201812", "B1", "SoloTrip")])
    assert read.value == count


def test_text_forms(spark):
    rows = spark.createDataFrame([(x,) for x in ["\t 1.5\n", "1d", "10:00", "2018-12-01 10:00:00", "2018-12-01", None]], "v string")
    assert [r[0] for r in rows.select(text_to_double("v")).collect()] == [1.5, None, None, None, None, None]
    day = dt.datetime(2018, 12, 1)
    assert [r[0] for r in rows.select(text_to_timestamp("v").cast("string")).collect()] == [
        None, None, None, str(day.replace(hour=10)), str(day), None]
    assert rows.select(fold_text(F.lit("\t new york\n"))).first()[0] == "NEW YORK"


def test_hot_route_day_is_spread(spark):
    key = {"PickupLocationId": 1, "DropLocationId": 2, "TripYear": 2018, "TripMonth": 12, "TripDay": 3}
    columns = [F.lit(v).alias(k) for k, v in key.items()]
    fhv = spark.range(2000).select(*columns, F.col("id").cast("string").alias("Dispatching_base_num"), F.lit("B1").alias("BaseLicenseNumber"))
    green = spark.range(30).select(*columns, F.col("id").alias("ehail_fee"))
    yellow = spark.range(2).select(*columns)
    rows = consolidate(fhv, green, yellow, partitions=16)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 * 30 * 2 and len(sizes) > 8 and max(sizes) < 20_000


def test_month_reloaded_without_rows(spark, tmp_dir):
    fact = spark.createDataFrame([(1,), (2,)], "trip int")
    catalog.load_month(fact, tmp_dir, "201811")
    catalog.load_month(fact, tmp_dir, "201812")
    catalog.load_month(fact.limit(0), tmp_dir, "201812")
    assert {(r.month, r.trip) for r in spark.read.parquet(tmp_dir).collect()} == {(201811, 1), (201811, 2)}


def test_no_rejects(spark, tmp_dir):
    for feed, table in ((YELLOW, "yellow_feed"), (FHV, "fhv_feed")):
        spark.createDataFrame([], feed.schema).withColumn("source_file", F.lit("")).write.parquet(f"{tmp_dir}/{table}.parquet")
    spark.createDataFrame([], GREEN.schema).withColumn("source_file", F.lit("")).write.parquet(f"{tmp_dir}/green_feed.parquet")
    assert quality.trip_rejects(spark, tmp_dir).collect() == []


def test_publishing_moves_the_entry(spark, tmp_dir):
    wh.create_database(spark, "robustness")
    for n in (3, 5):
        path = wh.publish_table(spark, spark.range(n), "robustness", "moved", tmp_dir, {"month": str(n)})
        assert spark.table("robustness.moved").count() == n
        assert wh.table_property(spark, "robustness.moved", "month") == str(n)
        assert os.path.basename(path) in spark.table("robustness.moved").inputFiles()[0]
    wh.publish_table(spark, spark.range(2).withColumn("more", F.lit(1)), "robustness", "moved", tmp_dir)
    assert spark.table("robustness.moved").columns == ["id", "more"]
    wh.drop_table(spark, "robustness.moved")


def test_wrong_dates_close_no_windows(spark, tmp_dir):
    inbox, result, progress = (os.path.join(tmp_dir, x) for x in ("in", "out", "progress"))
    for feed in ("YellowTaxiTripData_201801.csv", "GreenTaxiTripData_201801.csv"):
        os.makedirs(inbox, exist_ok=True)
        open(os.path.join(inbox, feed), "w").close()
    write_shards(inbox, "201812", [1], "2089-01-01 00:00:00")
    ingest.hourly_window_counts(spark, inbox, result, progress).awaitTermination()
    write_shards(inbox, "201812", [2, 3])
    ingest.hourly_window_counts(spark, inbox, result, progress).awaitTermination()
    write_shards(inbox, "201812", [4], "2018-12-09 10:00:00")
    ingest.hourly_window_counts(spark, inbox, result, progress).awaitTermination()
    rows = spark.read.parquet(result).collect()
    assert [(r.feed, r.window_start.day, r.trips) for r in rows] == [("fhv", 3, 2)]
    untimely = os.path.join(tmp_dir, "untimely")
    ingest.untimely_pickups_stream(spark, inbox, untimely, progress + "2").awaitTermination()
    assert [(r.feed, r.trips) for r in spark.read.parquet(untimely).collect()] == [("fhv", 1)]


def test_every_trip_is_accounted_for(spark, tmp_dir):
    inbox, result, progress = (os.path.join(tmp_dir, x) for x in ("in", "out", "progress"))
    os.makedirs(inbox)
    with open(os.path.join(inbox, "GreenTaxiTripData_201812.csv"), "w") as f:
        f.write("\t".join(GREEN.columns) + "\n")
    with open(os.path.join(inbox, "YellowTaxiTripData_201901.csv"), "w") as f:
        f.write(",".join(YELLOW.columns) + "\n" + ",".join("2019-01-31 10:00:00" if c == YELLOW.pickup else "" for c in YELLOW.columns) + "\n")
    # Made-up pickups: an older month after a newer one, one in a closed window, and one with a wrong date.
    for n, pickup in enumerate(["2018-12-03", "2018-12-20", "2018-11-29", "2018-12-21", "2089-01-01"]):
        write_shards(inbox, "201811" if "-11-" in pickup else "201812", [n], f"{pickup} 10:00:00")
        for lateness in ("6 hours", "2 months"):
            ingest.hourly_window_counts(spark, inbox, result + lateness[0], progress + lateness[0], lateness).awaitTermination()
    for lateness, expected in (("6 hours", (2, 1, 1)), ("2 months", (0, 4, 0))):
        paths = result + lateness[0], progress + lateness[0]
        windows = ingest.read_hourly_windows(spark, *paths).filter("feed = 'fhv'").collect()
        late = {r.feed: r.trips for r in ingest.late_trips(spark, inbox, *paths).collect()}
        closed, still_open = (sum(r.trips for r in windows if r.closed == x) for x in (True, False))
        assert (closed, still_open, late["fhv"]) == expected and late["yellow"] == 0
    ingest.untimely_pickups_stream(spark, inbox, result, progress).awaitTermination()
    assert [(r.feed, r.trips) for r in spark.read.parquet(result).collect()] == [("fhv", 1)]


@pytest.mark.parametrize("month", ["2018", "201813"])
def test_month_must_exist(spark, tmp_dir, month):
    with pytest.raises(ValueError):
        read_feed_month(spark, FHV, tmp_dir, month)


def test_header_of_a_file_that_is_still_arriving(spark, tmp_path):
    """Only the start of a file is read, so the rest may be missing. The rows are made up for the test."""
    folder = tmp_path / "YellowTaxiTripData_201812.csv"
    folder.mkdir()
    rng = random.Random(1)
    text = "VendorID,Fare\n" + "".join(f"{rng.random()},{rng.random()}\n" for _ in range(50_000))
    packed = gzip.compress(text.encode())
    (folder / "part-0.csv").write_text("")
    (folder / "part-1.csv.gz").write_bytes(packed[: len(packed) // 2])
    found = files.header_lines(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("YellowTaxiTripData_201812.csv", "VendorID,Fare", ",", 2)]
