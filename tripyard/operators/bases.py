"""Dispatch-base dimension and trip-time reports by base.

Trips are summed per licence before they meet the base listing: the partial
aggregate combines map-side, so a base that dispatches a third of all trips
costs one row per task, not a third of the shuffle. The base listing is small
and bounded; the planner's size check decides whether it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.feeds import DROPOFF, PICKUP, ROUTE_DAY_KEY
from tripyard.functions.text import fold_text
from tripyard.functions.trips import trip_seconds

# Flat dimension column <- nested listing field, in table order.
BASE_COLUMNS = {
    "BaseLicenseNumber": "license_number",
    "EntityName": "entity_name",
    "TelephoneNumber": "telephone_number",
    "ShlEndorsed": "shl_endorsed",
    "BaseType": "type_of_base",
    "AddressBuilding": "address.building",
    "AddressStreet": "address.street",
    "AddressCity": "address.city",
    "AddressState": "address.state",
    "AddressPostCode": "address.postcode",
    "GeoLocationLatitude": "geolocation.latitude",
    "GeoLocationLongitude": "geolocation.longitude",
    "GeoLocationLocation": "geolocation.location",
}


def flatten_bases(bases: DataFrame) -> DataFrame:
    """Lift the nested listing to the thirteen flat dimension columns.

    A null struct gives nulls in all its fields; text is kept exactly.
    """
    return bases.select(*[F.col(src).alias(dst) for dst, src in BASE_COLUMNS.items()])


def seconds_by_licence(trips: DataFrame, licence: str, seconds: Column) -> DataFrame:
    """Sum of whole trip seconds per licence (null when all are null); nulls dropped."""
    return (
        trips.filter(F.col(licence).isNotNull())
        .groupBy(F.col(licence).alias("_licence"))
        .agg(F.sum(seconds).alias("_seconds"))
    )


def minutes_by_base(
    per_licence: DataFrame,
    bases: DataFrame,
    groups: dict[str, Column],
    total: str = "TotalTripTime",
) -> DataFrame:
    """Join per-licence seconds with every base record of equal licence and sum by groups.

    A licence listed twice counts its trips twice; unmatched licences drop
    out. Whole seconds are summed exactly and divided by 60 once.
    """
    b = bases.select(F.col("license_number").alias("_licence"), *[c.alias(n) for n, c in groups.items()])
    joined = per_licence.join(b, "_licence", "inner")
    return joined.groupBy(*groups.keys()).agg((F.sum("_seconds") / F.lit(60)).cast("double").alias(total))


def filing_date(text: str | Column) -> Column:
    """The date of ``yyyy-MM-dd`` or ``MM/dd/yyyy``; null for any other text."""
    c = F.col(text) if isinstance(text, str) else text
    iso = F.regexp_replace(c, "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2")
    return F.when(iso.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso.try_cast("date"))


def base_history(bases: DataFrame) -> DataFrame:
    """``BaseLicenseNumber``, ``history``: what each licence's record said from each filing date on.

    Of several records filed on one day, the one with the latest time counts, then the
    one with the greatest type, city and endorsement; null is the lowest. Records
    without a readable filing date are left out.
    """
    record = F.struct("filed_time", "type_of_base", F.col("address.city").alias("city"), "shl_endorsed")
    dated = bases.select(F.col("license_number").alias("BaseLicenseNumber"), filing_date("filed_date").alias("filed"), record.alias("record"))
    days = dated.filter("filed is not null").groupBy("BaseLicenseNumber", "filed").agg(F.max("record").alias("record"))
    return days.groupBy("BaseLicenseNumber").agg(F.collect_list(F.struct("filed", "record")).alias("history"))


def with_base_in_force(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Add to each trip the filing date, type, city and endorsement of its base that were in force at pickup.

    In force is the last record filed up to the pickup's day (UTC). Each licence meets
    its trips once, with its whole history, so trips are never multiplied; a trip
    without a base, or from before its first filing, gets nulls.
    """
    joined = trips.join(base_history(bases), "BaseLicenseNumber", "left")
    filed = F.filter("history", lambda r: r.filed <= F.to_date("PickupTime"))
    last = F.array_max(filed)
    return joined.select(
        *trips.columns, last.filed.alias("BaseFiledOn"), last.record.type_of_base.alias("BaseType"),
        last.record.city.alias("AddressCity"), last.record.shl_endorsed.alias("ShlEndorsed"))


def peak_trips(trips: DataFrame, base: str = "BaseLicenseNumber", pickup: str = "PickupTime", dropoff: str = "DropTime") -> DataFrame:
    """The most trips that each base has under way at once, and the first instant with that many.

    A trip is under way from its pickup until just before its drop-off; trips without
    both times or without a duration are left out. A null base is a base of its own.

    Starts and ends are first added up per instant, then per day. Each day starts with
    the total of the days before, so even a base with a large share of all trips is
    spread over many tasks, which see at most one row for each second of a day.
    """
    under_way = trips.filter(F.col(dropoff) > F.col(pickup))
    changes = under_way.select(base, F.inline(F.array(
        F.struct(F.col(pickup).alias("at"), F.lit(1).cast("long").alias("change")),
        F.struct(F.col(dropoff).alias("at"), F.lit(-1).cast("long").alias("change")))))
    changes = changes.groupBy(base, F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy(base).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy(base, "day").agg(F.sum("change").alias("change")).select(
        F.col(base).alias("_base"), F.col("day").alias("_day"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(base, "day").orderBy("at")
    running = changes.select(base, "day", "at", F.sum("change").over(within).alias("trips"))
    peaks = running.groupBy(base, "day").agg(F.max("trips").alias("trips"), F.max_by("at", F.struct("trips", -F.unix_micros("at"))).alias("at"))
    peaks = peaks.join(days, F.col(base).eqNullSafe(F.col("_base")) & (F.col("day") == F.col("_day")))
    total = F.col("before") + F.col("trips")
    return peaks.groupBy(base).agg(
        F.max(total).alias("peak_trips"), F.max_by("at", F.struct(total.alias("n"), -F.unix_micros("at"))).alias("peak_time"))


def compare_with_taxis(trips: DataFrame, taxis: DataFrame, base: str = "BaseLicenseNumber") -> DataFrame:
    """Each base's mean trip minutes beside those of taxis on the same route and day.

    Only trips with a positive duration count. ``compared_trips`` are those whose
    route-day has a taxi trip, ``base_minutes`` is their mean duration, and
    ``taxi_minutes`` the mean, over the same trips, of the taxis' mean on each one's
    route-day. A null base is a base of its own.

    Both sides are added up per route-day before they meet, so that neither a busy
    route nor a dominant base brings its trips together in one task.
    """
    seconds = trip_seconds(PICKUP, DROPOFF)

    def per_route_day(df: DataFrame, *more: str) -> DataFrame:
        rows = df.select(*more, *ROUTE_DAY_KEY, seconds.alias("seconds")).filter("seconds > 0")
        return rows.groupBy(*more, *ROUTE_DAY_KEY).agg(F.count("*").alias("trips"), F.sum("seconds").alias("seconds"))

    taxi = per_route_day(taxis).select(*ROUTE_DAY_KEY, (F.col("seconds") / F.col("trips")).alias("taxi_seconds"))
    joined = per_route_day(trips, base).join(taxi, ROUTE_DAY_KEY, "left")
    compared = F.when(F.col("taxi_seconds").isNotNull(), F.col("trips"))
    sums = joined.groupBy(base).agg(
        F.sum("trips").alias("trips"), F.coalesce(F.sum(compared), F.lit(0)).alias("compared_trips"),
        F.sum(F.when(compared.isNotNull(), F.col("seconds"))).alias("own"), F.sum(compared * F.col("taxi_seconds")).alias("taxi"))
    minutes = (F.try_divide(c, F.col("compared_trips") * 60).cast("double") for c in ("own", "taxi"))
    return sums.select(base, "trips", "compared_trips", *(m.alias(name) for m, name in zip(minutes, ("base_minutes", "taxi_minutes"))))


def sort_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Global ascending sort, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def trip_time_by_base(
    trips: DataFrame,
    bases: DataFrame,
    licence: str = "Dispatching_base_number",
    pickup: str = "Pickup_DateTime",
    dropoff: str = "DropOff_datetime",
    folded: bool = False,
) -> DataFrame:
    """Total trip minutes per base city and base type, sorted with nulls first.

    ``folded`` groups city and type ignoring letter case and surrounding
    spaces (columns city, base_type); otherwise the text is kept as is
    (columns AddressCity, BaseType).
    """
    per_licence = seconds_by_licence(trips, licence, trip_seconds(pickup, dropoff))
    if folded:
        groups = {"city": fold_text("address.city"), "base_type": fold_text("type_of_base")}
    else:
        groups = {"AddressCity": F.col("address.city"), "BaseType": F.col("type_of_base")}
    return sort_report(minutes_by_base(per_licence, bases, groups), list(groups))


def unmatched_licences(trips: DataFrame, bases: DataFrame, licence: str = "Dispatching_base_number") -> DataFrame:
    """Trips whose licence matches no listed base, per licence text.

    ``fixable`` tells whether trimming and upper-casing would match a listed
    licence treated the same way. A null licence is its own, unfixable row.
    """
    counts = trips.groupBy(F.col(licence).alias("licence")).agg(F.count(F.lit(1)).alias("trips"))
    listed = bases.select(F.col("license_number").alias("_listed")).distinct()
    unmatched = counts.join(listed, F.col("licence") == F.col("_listed"), "left_anti")
    folded = bases.select(fold_text("license_number").alias("_folded")).distinct()
    out = unmatched.join(folded, fold_text("licence") == F.col("_folded"), "left")
    return out.select("licence", "trips", F.col("_folded").isNotNull().alias("fixable"))


def repeated_licences(bases: DataFrame) -> DataFrame:
    """Licences held by two or more records, with the count of distinct versions.

    Records are compared on every field, nested ones included, nulls equal.
    """
    versions = bases.groupBy(*bases.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy(F.col("license_number").alias("licence")).agg(
        F.sum("_n").cast("long").alias("records"), F.count(F.lit(1)).alias("versions")
    )
    return per.filter(F.col("records") >= 2)
