"""How many solo trips could have been paired into shared rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_MINUTES_APART = 5


def shareable_trips(
    trips: DataFrame, route: list[str], pickup: str = "PickupTime", minutes: int = MOST_MINUTES_APART, *, distinct: bool = False, tasks: int | None = None
) -> DataFrame:
    """Per ``route``: its ``solo_trips`` and ``shared_rides``, the most pairs they could form.

    Two trips of a route can share a ride if their pickups lie at most ``minutes``
    apart; each trip is in one pair at most. A trip without a pickup time pairs with none.
    With ``distinct``, equal rows are copies of one trip and count once.

    Pickups that follow each other closely enough form a run, and a run of n trips has
    n // 2 pairs. Runs are found within each day first, and then joined over midnight.
    A day has few runs, as they lie further apart than ``minutes``, so a route with a large
    share of all trips is spread over tasks by day, with one row for each pickup time.
    ``tasks`` is their number; it should grow with the trips, so that a task's memory doesn't.
    """
    apart = minutes * 60 * 1_000_000

    def numbered(rows: DataFrame, of: list[str], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.col(first).asc_nulls_first())
        begins = F.coalesce(F.col(first) - F.lag(last).over(order) > apart, F.lit(True)).cast("long")
        return rows.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))

    days = trips.withColumn("day", F.to_date(pickup))
    if tasks:
        days = days.repartition(tasks, *route, "day")
    if distinct:
        days = days.distinct()
    times = days.groupBy(*route, "day", F.unix_micros(pickup).alias("at")).agg(F.count("*").alias("trips"))
    within = numbered(times, [*route, "day"], "at", "at").groupBy(*route, "day", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("trips").alias("trips"))
    whole = numbered(within.drop("run"), route, "first", "last").groupBy(*route, "run").agg(F.sum("trips").alias("trips"), F.max("last").alias("last"))
    pairs = F.when(F.col("last").isNotNull(), F.floor(F.col("trips") / 2)).otherwise(0)
    return whole.groupBy(*route).agg(F.sum("trips").alias("solo_trips"), F.sum(pairs).cast("long").alias("shared_rides"))
