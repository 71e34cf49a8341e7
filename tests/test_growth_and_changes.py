"""Zone-pair shares, feed growth and listing changes on small hand-made tables."""

import datetime as dt
from pyspark.sql import types as T

from tripyard.feeds import FEEDS, ROUTE_DAY_KEY
from tripyard.functions.text import fold_text
from tripyard.operators.consolidation import key_profile
from tripyard.plans import reports

DAY = dt.datetime(2018, 12, 1, 10)


def write_feeds(spark, folder, fhv):
    """``fhv``: (month, pickup zone, drop-off zone, minute) of each for-hire trip."""
    for feed in FEEDS.values():
        rows = [(DAY, DAY.replace(minute=m), a, b, None, "B1", None, f"FHVTaxiTripData_{month}_01.csv") for month, a, b, m in fhv] if feed.name == "fhv" else []
        schema = T.StructType([*feed.schema.fields, T.StructField("source_file", T.StringType())])
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{feed.name}_feed.parquet")


def test_shares_and_growth(spark, tmp_dir):
    trips = [("201812", 1, 2, 5), ("201812", 1, 2, 5), ("201812", 1, 2, 6), ("201812", 2, 1, 5), ("201812", 264, 264, 5), ("201812", 1, None, 5),
             ("201901", 1, 2, 5), ("201901", 1, 2, 5), ("201903", 3, None, 5), ("201904", 3, 3, 5)]
    write_feeds(spark, tmp_dir, trips)
    shares = {(r.PickupLocationId, r.DropLocationId): (r.trips, r.share) for r in reports.fhv_zone_pair_shares(spark, tmp_dir).collect()}
    assert shares == {(1, 2): (2, 0.5), (2, 1): (1, 0.25), (264, 264): (1, 0.25)}
    growth = sorted(tuple(r) for r in reports.monthly_feed_growth(spark, tmp_dir).collect())
    assert growth == [("fhv", "201812", 4, None, None), ("fhv", "201901", 1, -3, -0.75), ("fhv", "201903", 0, None, None), ("fhv", "201904", 1, 1, None)]


def test_any_white_space_is_stripped(spark):
    rows = spark.createDataFrame([(" Bronx　\t",), (" a b ",), (None,)], "t string")
    assert [r[0] for r in rows.select(fold_text("t")).collect()] == ["BRONX", "A B", None]


def test_a_key_with_a_null_counts_once(spark):
    """Made-up route-days: one in all feeds, and one without a year in all feeds."""
    keys = ", ".join(f"{c} int" for c in ROUTE_DAY_KEY)
    rows = spark.createDataFrame([(1, 2, 2018, 12, 1), (1, 2, None, None, None), (1, 2, None, None, None)], keys)
    alone = spark.createDataFrame([(3, 3, None, 12, 1)], keys)
    found = key_profile(rows, rows.union(alone), rows.union(alone))
    assert {r.branch: (r["keys"], r.output_rows) for r in found.collect()} == {"all_three": (1, 1), "fhv_only": (1, 2), "no_fhv": (1, 0)}
