"""Plain-SQL statements of what the jobs and reports compute.

The statements run on any SQL engine that reads the raw landing tables as
views named ``yellow_feed``, ``green_feed``, ``fhv_feed``, ``fhv_bases`` and
``rate_code_lines`` (written for DuckDB). They restate each rule
independently of the DataFrame code and are used to cross-check it. Time
parts are taken from epoch microseconds, so they are UTC whatever the
engine's time zone.
"""

from __future__ import annotations

from tripyard.feeds import DEFAULT_MONTH, FHV, GREEN, YELLOW, Feed

TABLES = {"yellow": "yellow_feed", "green": "green_feed", "fhv": "fhv_feed"}


def _utc(col: str) -> str:
    return f"make_timestamp(epoch_us({col}))"


def _secs(pickup: str, dropoff: str) -> str:
    return f"(CAST(epoch({dropoff}) AS BIGINT) - CAST(epoch({pickup}) AS BIGINT))"


def _month_filter(feed: Feed, month: str) -> str:
    if feed.sharded:
        return f"source_file LIKE '{feed.file_prefix}_{month}\\_%.csv' ESCAPE '\\'"
    return f"source_file = '{feed.file_name(month)}'"


_MONTH_OF_FILE = "regexp_extract(source_file, '_([0-9]{6})', 1)"


def fact_sql(feed: Feed, month: str | None = DEFAULT_MONTH) -> str:
    """SELECT of one feed's monthly fact rows; every landing month, tagged, when ``month`` is None."""
    cols = []
    for c in feed.columns:
        if c in feed.defaults:
            cols.append(f"COALESCE({c}, {feed.defaults[c]}) AS {c}")
        else:
            cols.append(c)
    conds = [_month_filter(feed, month)] if month else ["true"]
    if month is None:
        cols.append(f"{_MONTH_OF_FILE} AS month")
    conds += [f"{c} > 0" for c in feed.positive]
    conds += [f"{c} IS NOT NULL" for c in feed.zones]
    inner = f"SELECT DISTINCT {', '.join(cols)} FROM {TABLES[feed.name]} WHERE {' AND '.join(conds)}"
    renames = feed.renames
    out = [f"{c} AS {renames[c]}" if c in renames else c for c in feed.columns]
    pu = _utc(feed.pickup)
    out += [
        f"CAST(year({pu}) AS INTEGER) AS TripYear",
        f"CAST(month({pu}) AS INTEGER) AS TripMonth",
        f"CAST(day({pu}) AS INTEGER) AS TripDay",
        f"CAST({_secs(feed.pickup, feed.dropoff)} AS DOUBLE) / 60 AS TripTimeInMinutes",
        f"CASE WHEN {feed.shared_column} = {feed.shared_value} THEN 'SharedTrip' ELSE 'SoloTrip' END AS TripType",
    ]
    if month is None:
        out.append("month")
    return f"SELECT {', '.join(out)} FROM ({inner}) d"


def _facts_cte(month: str = DEFAULT_MONTH) -> str:
    return (
        f"yellow AS ({fact_sql(YELLOW, month)}), "
        f"green AS ({fact_sql(GREEN, month)}), "
        f"fhv AS ({fact_sql(FHV, month)})"
    )


def _all_facts(select: str, feeds=("yellow", "green", "fhv"), fhv_select: str | None = None) -> str:
    parts = []
    for f in feeds:
        s = fhv_select if (f == "fhv" and fhv_select) else select
        parts.append(f"SELECT '{f}' AS feed, {s} FROM {f}")
    return " UNION ALL ".join(parts)


SECS = _secs("PickupTime", "DropTime")

TRIP_TIME_BY_BASE_SQL = f"""
WITH t AS (SELECT * FROM fhv_feed WHERE {_month_filter(FHV, DEFAULT_MONTH)})
SELECT b.address.city AS AddressCity, b.type_of_base AS BaseType,
       CAST(SUM({_secs('t.Pickup_DateTime', 't.DropOff_datetime')}) AS DOUBLE) / 60 AS TotalTripTime
FROM t JOIN fhv_bases b ON t.Dispatching_base_number = b.license_number
GROUP BY 1, 2
"""

TRIP_TIME_BY_BASE_CITY_FOLDED_SQL = f"""
WITH t AS (SELECT * FROM fhv_feed WHERE {_month_filter(FHV, DEFAULT_MONTH)})
SELECT upper(trim(b.address.city)) AS city, upper(trim(b.type_of_base)) AS base_type,
       CAST(SUM({_secs('t.Pickup_DateTime', 't.DropOff_datetime')}) AS DOUBLE) / 60 AS TotalTripTime
FROM t JOIN fhv_bases b ON t.Dispatching_base_number = b.license_number
GROUP BY 1, 2
"""

TRIP_TIME_BY_BASE_CLEANED_SQL = f"""
WITH fhv AS ({fact_sql(FHV)})
SELECT b.address.city AS AddressCity, b.type_of_base AS BaseType,
       CAST(SUM({_secs('fhv.PickupTime', 'fhv.DropTime')}) AS DOUBLE) / 60 AS TotalTripTime
FROM fhv JOIN fhv_bases b ON fhv.BaseLicenseNumber = b.license_number
GROUP BY 1, 2
"""

DIM_BASES_SQL = """
SELECT license_number AS BaseLicenseNumber, entity_name AS EntityName,
       telephone_number AS TelephoneNumber, shl_endorsed AS ShlEndorsed, type_of_base AS BaseType,
       address.building AS AddressBuilding, address.street AS AddressStreet, address.city AS AddressCity,
       address.state AS AddressState, address.postcode AS AddressPostCode,
       geolocation.latitude AS GeoLocationLatitude, geolocation.longitude AS GeoLocationLongitude,
       geolocation.location AS GeoLocationLocation
FROM fhv_bases
"""

CONSOLIDATED_TRIPS_SQL = f"""
WITH {_facts_cte()}
SELECT f.PickupLocationId, f.DropLocationId, f.TripYear, f.TripMonth, f.TripDay,
       f.SR_Flag, f.Dispatching_base_num, g.ehail_fee, g.trip_type
FROM fhv f
LEFT JOIN green g USING (PickupLocationId, DropLocationId, TripYear, TripMonth, TripDay)
LEFT JOIN yellow y USING (PickupLocationId, DropLocationId, TripYear, TripMonth, TripDay)
"""

_KEY = "PickupLocationId, DropLocationId, TripYear, TripMonth, TripDay"

CONSOLIDATED_SIZE_CHECK_SQL = f"""
WITH {_facts_cte()},
f AS (SELECT {_KEY}, COUNT(*) AS n FROM fhv GROUP BY ALL),
g AS (SELECT {_KEY}, COUNT(*) AS n FROM green GROUP BY ALL),
y AS (SELECT {_KEY}, COUNT(*) AS n FROM yellow GROUP BY ALL)
SELECT f.PickupLocationId, f.DropLocationId, f.TripYear, f.TripMonth, f.TripDay,
       f.n AS fhv_rows, COALESCE(g.n, 0) AS green_rows, COALESCE(y.n, 0) AS yellow_rows,
       f.n * GREATEST(COALESCE(g.n, 0), 1) * GREATEST(COALESCE(y.n, 0), 1) AS expected_rows
FROM f LEFT JOIN g USING ({_KEY}) LEFT JOIN y USING ({_KEY})
"""

CONSOLIDATED_KEY_PROFILE_SQL = f"""
WITH {_facts_cte()},
f AS (SELECT {_KEY}, COUNT(*) AS n FROM fhv GROUP BY ALL),
g AS (SELECT {_KEY}, COUNT(*) AS n FROM green GROUP BY ALL),
y AS (SELECT {_KEY}, COUNT(*) AS n FROM yellow GROUP BY ALL),
fg AS (SELECT COALESCE(f.PickupLocationId, g.PickupLocationId) AS PickupLocationId,
              COALESCE(f.DropLocationId, g.DropLocationId) AS DropLocationId,
              COALESCE(f.TripYear, g.TripYear) AS TripYear, COALESCE(f.TripMonth, g.TripMonth) AS TripMonth,
              COALESCE(f.TripDay, g.TripDay) AS TripDay, f.n AS fn, g.n AS gn
       FROM f FULL JOIN g ON f.PickupLocationId = g.PickupLocationId AND f.DropLocationId = g.DropLocationId
         AND f.TripYear = g.TripYear AND f.TripMonth = g.TripMonth AND f.TripDay = g.TripDay),
k AS (SELECT COALESCE(fg.PickupLocationId, y.PickupLocationId) AS a, COALESCE(fg.DropLocationId, y.DropLocationId) AS b,
             COALESCE(fg.TripYear, y.TripYear) AS c, COALESCE(fg.TripMonth, y.TripMonth) AS d, COALESCE(fg.TripDay, y.TripDay) AS e,
             COALESCE(fg.fn, 0) AS fn, COALESCE(fg.gn, 0) AS gn, COALESCE(y.n, 0) AS yn
      FROM fg FULL JOIN y ON fg.PickupLocationId = y.PickupLocationId AND fg.DropLocationId = y.DropLocationId
         AND fg.TripYear = y.TripYear AND fg.TripMonth = y.TripMonth AND fg.TripDay = y.TripDay)
SELECT branch, COUNT(*) AS keys, CAST(SUM(n) AS BIGINT) AS output_rows
FROM (SELECT ARG_MAX(CASE WHEN fn = 0 THEN 'no_fhv' WHEN gn > 0 AND yn > 0 THEN 'all_three'
                          WHEN gn > 0 THEN 'fhv_green' WHEN yn > 0 THEN 'fhv_yellow' ELSE 'fhv_only' END, fn) AS branch,
             SUM(fn * GREATEST(gn, 1) * GREATEST(yn, 1)) AS n
      FROM k GROUP BY a, b, c, d, e)
GROUP BY branch
"""

DAILY_TRIPS_BY_FEED_SQL = f"""
WITH {_facts_cte()}, u AS ({_all_facts(f"TripYear, TripMonth, TripDay, TripType, {SECS} AS secs")})
SELECT feed, TripYear, TripMonth, TripDay, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE TripType = 'SharedTrip') AS shared_trips,
       CAST(SUM(secs) AS DOUBLE) / 60 AS total_minutes, AVG(secs) / 60 AS mean_minutes
FROM u GROUP BY ALL
"""

ROUTE_VOLUMES_SQL = f"""
WITH {_facts_cte()}, u AS ({_all_facts(
    f"PickupLocationId, DropLocationId, {SECS} AS secs, trip_distance",
    fhv_select=f"PickupLocationId, DropLocationId, {SECS} AS secs, CAST(NULL AS DOUBLE) AS trip_distance")})
SELECT feed, PickupLocationId, DropLocationId, COUNT(*) AS trips,
       AVG(secs) / 60 AS mean_minutes, AVG(trip_distance) AS mean_distance
FROM u GROUP BY ALL
"""

HOURLY_PICKUPS_BY_ZONE_SQL = f"""
WITH {_facts_cte()}, u AS ({_all_facts(f"PickupLocationId, CAST(hour({_utc('PickupTime')}) AS INTEGER) AS pickup_hour")})
SELECT feed, PickupLocationId, pickup_hour, COUNT(*) AS trips FROM u GROUP BY ALL
"""

TOP_PICKUP_ZONES_SQL = f"""
WITH {_facts_cte()}, u AS ({_all_facts(f"CAST({_utc('PickupTime')} AS DATE) AS pickup_date, PickupLocationId")}),
c AS (SELECT feed, pickup_date, PickupLocationId, COUNT(*) AS trips FROM u GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY feed, pickup_date ORDER BY trips DESC, PickupLocationId) AS INTEGER) AS zone_rank FROM c)
SELECT feed, pickup_date, zone_rank, PickupLocationId, trips FROM r WHERE zone_rank <= 5
"""

FARE_SUMMARY_BY_PAYMENT_SQL = f"""
WITH {_facts_cte()}, u AS ({_all_facts("payment_type, fare_amount, tip_amount, total_amount", feeds=("yellow", "green"))})
SELECT feed, payment_type, COUNT(*) AS trips, SUM(fare_amount) AS fare_total,
       SUM(tip_amount) AS tip_total, SUM(total_amount) AS total_amount_sum
FROM u GROUP BY ALL
"""

VENDOR_MONTH_SUMMARY_SQL = f"""
WITH {_facts_cte()}, u AS ({_all_facts("VendorID, TripYear, TripMonth, trip_distance, total_amount", feeds=("yellow", "green"))})
SELECT feed, VendorID, TripYear, TripMonth, COUNT(*) AS trips,
       SUM(trip_distance) AS distance_total, SUM(total_amount) AS amount_total
FROM u GROUP BY ALL
"""

FHV_BASE_MONTH_SUMMARY_SQL = f"""
WITH fhv AS ({fact_sql(FHV)})
SELECT BaseLicenseNumber, TripYear, TripMonth, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE SR_Flag = 1) AS shared_trips,
       CAST(SUM({SECS}) AS DOUBLE) / 60 AS total_minutes
FROM fhv GROUP BY ALL
"""

# A rate-code line is good when it is a JSON object whose RateCodeID is an
# integer or null and whose RateCode is a string or null.
_GOOD_LINE = """json_valid(line) AND json_type(line) = 'OBJECT'
  AND COALESCE(json_type(line, '$.RateCodeID'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
  AND COALESCE(json_type(line, '$.RateCode'), 'NULL') IN ('VARCHAR', 'NULL')"""

RATE_CODE_LOOKUP_SQL = f"""
WITH good AS (SELECT line FROM rate_code_lines
              WHERE CASE WHEN json_valid(line) THEN {_GOOD_LINE} ELSE false END)
SELECT DISTINCT CAST(json_extract(line, '$.RateCodeID') AS BIGINT) AS RateCodeID,
       json_extract_string(line, '$.RateCode') AS RateCode
FROM good WHERE json_extract(line, '$.RateCodeID') IS NOT NULL
  AND json_type(line, '$.RateCodeID') <> 'NULL'
"""

RATE_CODES_DROP_MALFORMED_SQL = f"""
SELECT CAST(json_extract_string(line, '$.RateCodeID') AS BIGINT) AS RateCodeID,
       json_extract_string(line, '$.RateCode') AS RateCode
FROM rate_code_lines WHERE CASE WHEN json_valid(line) THEN {_GOOD_LINE} ELSE false END
"""

RATE_CODES_PERMISSIVE_SQL = f"""
WITH c AS (SELECT line, CASE WHEN json_valid(line) THEN {_GOOD_LINE} ELSE false END AS good FROM rate_code_lines)
SELECT CASE WHEN good THEN CAST(json_extract_string(line, '$.RateCodeID') AS BIGINT) END AS RateCodeID,
       CASE WHEN good THEN json_extract_string(line, '$.RateCode') END AS RateCode,
       CASE WHEN NOT good THEN line END AS corrupt_record
FROM c
"""

RATE_CODE_TRIP_COUNTS_SQL = f"""
WITH {_facts_cte()}, lookup AS ({RATE_CODE_LOOKUP_SQL}),
u AS ({_all_facts("RatecodeID", feeds=("yellow", "green"))}),
c AS (SELECT feed, RatecodeID, COUNT(*) AS trips FROM u GROUP BY ALL)
SELECT c.feed, c.RatecodeID, l.RateCode, c.trips FROM c LEFT JOIN lookup l ON c.RatecodeID = l.RateCodeID
"""

UNMATCHED_BASE_TRIPS_SQL = f"""
WITH t AS (SELECT Dispatching_base_number AS licence FROM fhv_feed WHERE {_month_filter(FHV, DEFAULT_MONTH)}),
u AS (SELECT licence, COUNT(*) AS trips FROM t
      WHERE licence IS NULL OR licence NOT IN (SELECT license_number FROM fhv_bases WHERE license_number IS NOT NULL)
      GROUP BY licence)
SELECT licence, trips,
       COALESCE(upper(trim(licence)) IN (SELECT upper(trim(license_number)) FROM fhv_bases WHERE license_number IS NOT NULL), false) AS fixable
FROM u
"""

REPEATED_BASE_LICENCES_SQL = """
WITH v AS (SELECT *, COUNT(*) AS n FROM fhv_bases GROUP BY ALL)
SELECT license_number AS licence, CAST(SUM(n) AS BIGINT) AS records, COUNT(*) AS versions
FROM v GROUP BY license_number HAVING SUM(n) >= 2
"""


def _raw_union(select: str, feeds=("yellow", "green", "fhv"), month_sql: str = "substr(regexp_extract(source_file, '_([0-9]{6})', 1), 1, 6)") -> str:
    parts = []
    for f in feeds:
        feed = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}[f]
        s = select.replace("{pickup}", feed.pickup).replace("{dropoff}", feed.dropoff)
        parts.append(f"SELECT '{f}' AS feed, {month_sql} AS month, source_file, {s} FROM {TABLES[f]}")
    return " UNION ALL ".join(parts)


PICKUP_DROPOFF_BOUNDS_SQL = f"""
WITH u AS ({_raw_union("{pickup} AS pu, {dropoff} AS dof")})
SELECT feed, month, COUNT(*) AS row_count, MIN(pu) AS min_pickup, MAX(dof) AS max_dropoff FROM u GROUP BY ALL
"""

LATE_ROW_REPORT_SQL = f"""
WITH u AS ({_raw_union(f"year({_utc('{pickup}')}) * 12 + month({_utc('{pickup}')}) AS p")}),
v AS (SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 5, 2) AS INTEGER) AS f FROM u)
SELECT feed, month, COUNT(*) FILTER (WHERE p = f) AS in_month, COUNT(*) FILTER (WHERE p < f) AS earlier,
       COUNT(*) FILTER (WHERE p > f) AS later, COUNT(*) FILTER (WHERE p IS NULL) AS no_pickup
FROM v GROUP BY ALL
"""

DURATION_OUTLIERS_SQL = f"""
WITH u AS ({_raw_union(f"{_secs('{pickup}', '{dropoff}')} AS s")})
SELECT feed, month, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE s IS NULL) AS no_duration,
       COUNT(*) FILTER (WHERE s < 0) AS negative, COUNT(*) FILTER (WHERE s = 0) AS zero,
       COUNT(*) FILTER (WHERE s > 86400) AS over_day
FROM u GROUP BY ALL
"""

PASSENGER_DISTRIBUTION_SQL = f"""
WITH u AS ({_raw_union("passenger_count", feeds=("yellow", "green"))})
SELECT feed, month, passenger_count, COUNT(*) AS trips FROM u GROUP BY ALL
"""

DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, source_file AS file_name, CAST(SUM(n) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_rows, CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows, MAX(n) AS max_copies
FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL) GROUP BY source_file"""
    for f, t in TABLES.items()
)

LANDING_FILE_INVENTORY_SQL = """
WITH u AS (SELECT source_file FROM yellow_feed UNION ALL SELECT source_file FROM green_feed
           UNION ALL SELECT source_file FROM fhv_feed)
SELECT source_file AS file_name,
       CASE WHEN source_file LIKE 'Yellow%' THEN 'yellow' WHEN source_file LIKE 'Green%' THEN 'green' ELSE 'fhv' END AS feed,
       regexp_extract(source_file, '_([0-9]{6})', 1) AS month,
       CAST(NULLIF(regexp_extract(source_file, '_[0-9]{6}_([0-9]{2})', 1), '') AS INTEGER) AS shard,
       COUNT(*) AS data_rows
FROM u GROUP BY source_file
"""


def _stage_sql(feed: Feed) -> str:
    names = ["read"]
    conds = []
    parts = [f"SELECT '{feed.name}' AS feed, 'read' AS stage, 1 AS stage_no, COUNT(*) AS row_count FROM r"]
    labels = {"passenger_count": "passengers_positive", "trip_distance": "distance_positive"}
    for c in feed.positive:
        conds.append(f"{c} > 0")
        names.append(labels[c])
        parts.append(f"SELECT '{feed.name}', '{labels[c]}', {len(names)}, COUNT(*) FROM r WHERE {' AND '.join(conds)}")
    conds += [f"{c} IS NOT NULL" for c in feed.zones]
    names.append("zones_present")
    parts.append(f"SELECT '{feed.name}', 'zones_present', {len(names)}, COUNT(*) FROM r WHERE {' AND '.join(conds)}")
    parts.append(f"SELECT '{feed.name}', 'deduplicated', {len(names) + 1}, COUNT(*) FROM ({fact_sql(feed)})")
    body = " UNION ALL ".join(parts)
    return f"SELECT * FROM (WITH r AS (SELECT * FROM {TABLES[feed.name]} WHERE {_month_filter(feed, DEFAULT_MONTH)}) {body})"


STAGE_ROW_COUNTS_SQL = " UNION ALL ".join(_stage_sql(f) for f in (YELLOW, GREEN, FHV))


def _reject_sql(feed: Feed) -> str:
    cases = []
    labels = {"passenger_count": "passengers", "trip_distance": "distance"}
    for c in feed.positive:
        cases.append(f"WHEN NOT COALESCE({c} > 0, false) THEN '{labels[c]}'")
    cases.append(f"WHEN {feed.pickup_zone} IS NULL OR {feed.dropoff_zone} IS NULL THEN 'zones'")
    return (
        f"SELECT '{feed.name}' AS feed, reason, COUNT(*) AS rejected FROM "
        f"(SELECT CASE {' '.join(cases)} END AS reason FROM {TABLES[feed.name]} "
        f"WHERE {_month_filter(feed, DEFAULT_MONTH)}) WHERE reason IS NOT NULL GROUP BY reason"
    )


TRIP_REJECTS_SQL = " UNION ALL ".join(_reject_sql(f) for f in (YELLOW, GREEN, FHV))

MONTHLY_REFRESH_SQL = f"""
WITH {_facts_cte()}
SELECT 'FhvTaxiTripData' AS table_name, (SELECT COUNT(*) FROM fhv) AS row_count
UNION ALL SELECT 'GreenTaxiTripData', (SELECT COUNT(*) FROM green)
UNION ALL SELECT 'YellowTaxiTripData', (SELECT COUNT(*) FROM yellow)
UNION ALL SELECT 'TaxiTripDataConsolidated', (SELECT COUNT(*) FROM ({CONSOLIDATED_TRIPS_SQL.replace('WITH ' + _facts_cte(), '')}))
"""


DAILY_PICKUPS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS feed, CAST({_utc(f.pickup)} AS DATE) AS pickup_date, COUNT(*) AS trips "
    f"FROM {TABLES[f.name]} GROUP BY 2"
    for f in (YELLOW, GREEN, FHV)
)


_EVERY_MONTH = ", ".join(f"{feed.name} AS ({fact_sql(feed, None)})" for feed in (YELLOW, GREEN, FHV))
_ROUTE_DAY = "PickupLocationId, DropLocationId, TripYear, TripMonth, TripDay"

CONSOLIDATED_TRIP_SHARES_SQL = f"""
WITH {_EVERY_MONTH},
y AS (SELECT month, {_ROUTE_DAY}, count(*) AS n FROM yellow GROUP BY ALL),
rows AS (
  SELECT month, f.Dispatching_base_num, f.SR_Flag, g.trip_type, coalesce(y.n, 1) AS n
  FROM fhv f LEFT JOIN green g USING (month, {_ROUTE_DAY}) LEFT JOIN y USING (month, {_ROUTE_DAY})),
counts AS (SELECT month, Dispatching_base_num, SR_Flag, trip_type, CAST(sum(n) AS BIGINT) AS row_count FROM rows GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY month) AS share FROM counts
"""

# favg makes up for most rounding errors, which would otherwise differ with the order of the rows.
BASE_TAXI_COMPARISON_SQL = f"""
WITH {_EVERY_MONTH},
taxis AS (
  SELECT {_ROUTE_DAY}, favg(TripTimeInMinutes) AS taxi
  FROM (SELECT {_ROUTE_DAY}, TripTimeInMinutes FROM yellow UNION ALL SELECT {_ROUTE_DAY}, TripTimeInMinutes FROM green)
  WHERE TripTimeInMinutes > 0 GROUP BY ALL)
SELECT BaseLicenseNumber, count(*) AS trips, count(taxi) AS compared_trips,
  favg(TripTimeInMinutes) FILTER (taxi IS NOT NULL) AS base_minutes, favg(taxi) AS taxi_minutes
FROM fhv LEFT JOIN taxis USING ({_ROUTE_DAY}) WHERE TripTimeInMinutes > 0 GROUP BY BaseLicenseNumber
"""

SHAREABLE_TRIPS_SQL = f"""
WITH {_EVERY_MONTH},
trips AS (
  {" UNION ALL ".join(
      f"(SELECT DISTINCT '{n}' AS feed, PickupLocationId, DropLocationId, PickupTime, DropTime FROM {n} WHERE TripType = 'SoloTrip')"
      for n in ("yellow", "green", "fhv"))}),
begins AS (
  SELECT *, coalesce(PickupTime - lag(PickupTime) OVER route > INTERVAL 5 MINUTE, true) AS begins FROM trips
  WINDOW route AS (PARTITION BY feed, PickupLocationId, DropLocationId ORDER BY PickupTime NULLS FIRST)),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY feed, PickupLocationId, DropLocationId ORDER BY PickupTime NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
  FROM begins),
runs AS (SELECT feed, PickupLocationId, DropLocationId, run, count(*) AS trips FROM numbered GROUP BY ALL)
SELECT feed, PickupLocationId, DropLocationId, CAST(sum(trips) AS BIGINT) AS solo_trips, CAST(sum(trips // 2) AS BIGINT) AS shared_rides
FROM runs GROUP BY ALL
"""


def by_query() -> dict[str, str]:
    """Reference SQL per query name, for the queries SQL can state exactly."""
    return {
        "trip_time_by_base": TRIP_TIME_BY_BASE_SQL,
        "trip_time_by_base_city_folded": TRIP_TIME_BY_BASE_CITY_FOLDED_SQL,
        "trip_time_by_base_cleaned": TRIP_TIME_BY_BASE_CLEANED_SQL,
        "report_global_view": TRIP_TIME_BY_BASE_SQL,
        "yellow_trips": fact_sql(YELLOW),
        "green_trips": fact_sql(GREEN),
        "fhv_trips": fact_sql(FHV),
        "dim_bases": DIM_BASES_SQL,
        "consolidated_trips": CONSOLIDATED_TRIPS_SQL,
        "consolidated_size_check": CONSOLIDATED_SIZE_CHECK_SQL,
        "consolidated_key_profile": CONSOLIDATED_KEY_PROFILE_SQL,
        "consolidated_trip_shares": CONSOLIDATED_TRIP_SHARES_SQL,
        "base_taxi_comparison": BASE_TAXI_COMPARISON_SQL,
        "shareable_trips": SHAREABLE_TRIPS_SQL,
        "daily_trips_by_feed": DAILY_TRIPS_BY_FEED_SQL,
        "route_volumes": ROUTE_VOLUMES_SQL,
        "hourly_pickups_by_zone": HOURLY_PICKUPS_BY_ZONE_SQL,
        "top_pickup_zones": TOP_PICKUP_ZONES_SQL,
        "fare_summary_by_payment": FARE_SUMMARY_BY_PAYMENT_SQL,
        "vendor_month_summary": VENDOR_MONTH_SUMMARY_SQL,
        "fhv_base_month_summary": FHV_BASE_MONTH_SUMMARY_SQL,
        "rate_code_lookup": RATE_CODE_LOOKUP_SQL,
        "rate_code_trip_counts": RATE_CODE_TRIP_COUNTS_SQL,
        "rate_codes_quarantine": RATE_CODES_DROP_MALFORMED_SQL,
        "unmatched_base_trips": UNMATCHED_BASE_TRIPS_SQL,
        "repeated_base_licences": REPEATED_BASE_LICENCES_SQL,
        "pickup_dropoff_bounds": PICKUP_DROPOFF_BOUNDS_SQL,
        "late_row_report": LATE_ROW_REPORT_SQL,
        "duration_outliers": DURATION_OUTLIERS_SQL,
        "passenger_distribution": PASSENGER_DISTRIBUTION_SQL,
        "duplicate_row_report": DUPLICATE_ROW_REPORT_SQL,
        "landing_file_inventory": LANDING_FILE_INVENTORY_SQL,
        "stage_row_counts": STAGE_ROW_COUNTS_SQL,
        "trip_rejects": TRIP_REJECTS_SQL,
        "monthly_refresh": MONTHLY_REFRESH_SQL,
        "monthly_refresh_resume": MONTHLY_REFRESH_SQL,
        "yellow_stream_ingest": fact_sql(YELLOW, None),
        "green_stream_ingest": fact_sql(GREEN, None),
        "fhv_stream_ingest": fact_sql(FHV, None),
        "trip_time_by_base_stream": TRIP_TIME_BY_BASE_SQL,
        "daily_pickups_stream": DAILY_PICKUPS_SQL,
    }
