"""Shared rides, taxi comparison, consolidated shares and expected fares, on made-up rows."""

import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripyard.operators.bases import compare_with_taxis
from tripyard.operators.fares import expected_fares
from tripyard.operators.sharing import shareable_trips
from tripyard.plans import reports

MIDNIGHT = datetime(2018, 12, 2)


def most_pairs(times):
    """The most pairs of times at most five minutes apart, by trying the last one alone and with each partner."""
    if len(times) < 2:
        return 0
    rest, last = times[:-1], times[-1]
    paired = [1 + most_pairs(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if abs(last - t) <= timedelta(minutes=5)]
    return max([most_pairs(rest), *paired])


def test_shared_rides(spark):
    rng, trips = random.Random(5), {}
    for route in range(60):
        at = MIDNIGHT - timedelta(minutes=rng.randrange(20))
        trips[route] = [at := at + timedelta(seconds=rng.choice([0, 60, 299, 300, 301, 400])) for _ in range(rng.randrange(1, 8))]
    rows = [(r, t) for r, times in trips.items() for t in times] + [(0, None), (0, None), (99, None)]
    found = {r.route: (r.solo_trips, r.shared_rides) for r in shareable_trips(spark.createDataFrame(rows, "route int, PickupTime timestamp"), ["route"]).collect()}
    expected = {r: (len(t) + 2 * (r == 0), most_pairs(t)) for r, t in trips.items()} | {99: (1, 0)}
    assert found == expected


def test_shared_rides_take_more_tasks_for_more_trips(spark, tmp_dir, monkeypatch, capsys):
    for feed in reports.ALL_FEEDS:
        columns = [(F.lit(MIDNIGHT) if f.dataType.simpleString() == "timestamp" else F.lit(1)).cast(f.dataType).alias(f.name) for f in feed.schema.fields]
        rows = spark.range(100).select("id", *columns, F.lit(feed.file_name("201812", 1)).alias("source_file"))
        rows = rows.withColumn(feed.dropoff_zone, F.lit(3)).withColumn(feed.shared_column, F.lit(2)).withColumn(feed.dropoff, F.timestamp_seconds(F.col("id") % 3)).drop("id")
        rows.write.parquet(f"{tmp_dir}/{feed.name}_feed.parquet")
    monkeypatch.setattr(reports, "TRIPS_PER_TASK", 10)
    found = reports.shareable_trips(spark, tmp_dir)
    found.explain()
    assert "31), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {tuple(r) for r in found.collect()} == {(feed.name, 1, 3, 3, 1) for feed in reports.ALL_FEEDS}


def test_base_and_taxi_minutes(spark):
    def trips(rows, schema):
        df = spark.createDataFrame([(*r[:-1], MIDNIGHT, r[-1] is not None and MIDNIGHT + timedelta(minutes=r[-1]) or None) for r in rows],
                                   f"{schema}PickupLocationId int, DropTo int, PickupTime timestamp, DropTime timestamp")
        return df.withColumnRenamed("DropTo", "DropLocationId").selectExpr("*", "2018 TripYear", "12 TripMonth", "2 TripDay")

    taxis = trips([(1, 2, 10), (1, 2, 20), (1, 2, -5), (1, 2, None), (3, 4, 60), (5, 6, 0)], "")
    own = trips([("a", 1, 2, 30), ("a", 1, 2, 50), ("a", 3, 4, 10), ("a", 2, 1, 500), ("a", 1, 2, 0), (None, 5, 6, 7), ("b", 1, 2, None)], "BaseLicenseNumber string, ")
    assert {r[0]: tuple(r[1:]) for r in compare_with_taxis(own, taxis).collect()} == {"a": (4, 3, 30.0, 30.0), None: (1, 0, None, None)}


def test_fares(spark, data_dir):
    found = reports.fare_estimates(spark, os.path.join(data_dir, "sf0.01"))
    near = F.abs(F.col("expected_fare") - F.col("fare_amount")) <= F.greatest(F.lit(1.0), 0.1 * F.abs("fare_amount"))
    shares = found.groupBy("feed").agg(F.avg(near.cast("int")).alias("near"), F.count_if(F.col("expected_fare").isNull()).alias("nulls")).collect()
    assert len(shares) == 2 and all(r.near > 0.9 and r.nulls == 0 for r in shares)


def test_fares_of_odd_trips(spark):
    schema = "feed string, RatecodeID int, trip_distance double, PickupTime timestamp, DropTime timestamp, fare_amount double"
    after = lambda minutes: MIDNIGHT + timedelta(minutes=minutes)
    earlier = [("yellow", 1, float(d), MIDNIGHT, after(m), 3 + 2.0 * d + 0.5 * m) for d in range(1, 9) for m in (4, 10, 30)]
    earlier += [("yellow", 2, float(d), MIDNIGHT, after(3 * d), 52.0) for d in range(1, 9)] + [("yellow", 1, 5000.0, MIDNIGHT, after(9), -4.0)]
    trips = [("yellow", 1, 10.0, MIDNIGHT, after(20), 999.0), ("yellow", 1, 10.0, MIDNIGHT, after(20), None), ("yellow", 2, 3.0, MIDNIGHT, None, 1.0),
             ("yellow", None, 9999.0, None, None, 1.0), ("green", 1, 1.0, MIDNIGHT, after(5), 1.0)]
    earlier = spark.createDataFrame(earlier, schema)
    found = [r.expected_fare for r in expected_fares(spark.createDataFrame(trips, schema).coalesce(1), earlier).collect()]
    assert found[:3] == [33.0, 33.0, 52.0] and 10 < found[3] < 52 and found[4] == 0
    assert expected_fares(spark.createDataFrame(trips, schema), earlier.limit(0)).agg(F.max("expected_fare")).first()[0] == 0
