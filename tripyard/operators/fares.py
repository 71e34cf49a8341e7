"""What metered trips should cost, learned from earlier trips.

A fare grows with distance and minutes, at prices that depend on the rate code. The
prices are fitted by least squares from sums that Spark adds up in one pass. Trips
with impossible distances or times are left out of the fit, and are estimated from
what remains credible about them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.feeds import DROPOFF, PICKUP
from tripyard.functions.trips import trip_seconds

MOST_MILES, MOST_MINUTES = 100, 180  # of a credible trip
LEAST_SHARE = 0.0005  # of a feed's trips that a rate code needs for prices of its own


def _miles() -> Column:
    return F.when(F.col("trip_distance").between(0, MOST_MILES), F.col("trip_distance"))


def _minutes() -> Column:
    minutes = trip_seconds(PICKUP, DROPOFF) / 60
    return F.when((minutes > 0) & (minutes <= MOST_MINUTES), minutes)


def _prices(trips: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the start price and the prices of a mile and a minute, from trips with both, either one or neither."""
    sums = trips.groupBy(*by).agg(
        F.count("*").alias("n"), *(F.avg(c).alias(c) for c in ("fare", "miles", "minutes")),
        *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in (
            ("miles", "miles"), ("minutes", "minutes"), ("miles", "minutes"), ("miles", "fare"), ("minutes", "fare"))))
    square = F.col("miles_miles") * F.col("minutes_minutes") - F.col("miles_minutes") ** 2
    sloped = {
        "both": (F.try_divide(F.expr("miles_fare * minutes_minutes - minutes_fare * miles_minutes"), square),
                 F.try_divide(F.expr("minutes_fare * miles_miles - miles_fare * miles_minutes"), square)),
        "by_miles": (F.try_divide("miles_fare", "miles_miles"), F.lit(0.0)),
        "by_minutes": (F.lit(0.0), F.try_divide("minutes_fare", "minutes_minutes")),
        "alone": (F.lit(0.0), F.lit(0.0))}
    priced = []
    for name, slopes in sloped.items():
        mile, minute = (F.coalesce(s, F.lit(0.0)) for s in slopes)
        start = F.col("fare") - mile * F.col("miles") - minute * F.col("minutes")
        priced.append(F.struct(start.alias("start"), mile.alias("mile"), minute.alias("minute")).alias(name))
    return sums.select(*by, "n", F.struct(*priced).alias("prices"))


def expected_fares(trips: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add ``expected_fare``, in whole cents, to metered ``trips`` by what ``earlier`` ones cost.

    Both have ``feed`` and the facts' columns. Only feed, rate code, distance and times
    of ``trips`` are read. A rate code with few earlier trips has the prices of its feed,
    and without any earlier trip of the feed, 0 is expected.
    """
    known = earlier.select("feed", "RatecodeID", F.col("fare_amount").alias("fare"), _miles().alias("miles"), _minutes().alias("minutes"))
    known = known.filter("fare > 0 and miles is not null and minutes is not null")
    feeds = _prices(known, ["feed"]).withColumnsRenamed({"n": "total", "prices": "usual"})
    # Each feed has at most 1 / LEAST_SHARE such codes, so they can be sent to every task; most trips have the same code.
    codes = _prices(known, ["feed", "RatecodeID"]).join(feeds.select("feed", "total"), "feed").filter(F.col("n") >= LEAST_SHARE * F.col("total"))
    rows = trips.join(F.broadcast(feeds.select("feed", "usual")), "feed", "left").join(
        F.broadcast(codes.select("feed", "RatecodeID", "prices")), ["feed", "RatecodeID"], "left")
    prices, miles, minutes = F.coalesce("prices", "usual"), _miles(), _minutes()
    used = (F.when(miles.isNotNull() & minutes.isNotNull(), prices.both).when(miles.isNotNull(), prices.by_miles)
            .when(minutes.isNotNull(), prices.by_minutes).otherwise(prices.alone))
    fare = used.start + used.mile * F.coalesce(miles, F.lit(0)) + used.minute * F.coalesce(minutes, F.lit(0))
    return rows.select(*trips.columns, F.coalesce(F.round(fare, 2), F.lit(0.0)).alias("expected_fare"))
