"""Route-day matching of for-hire trips with green and yellow trips.

The consolidated table pairs every for-hire (FHV) row with every green row of
the same route-day key, or with none when the key has no green row, and then
pairs each result likewise with yellow rows. A key with f FHV, g green and y
yellow rows yields ``f * max(1, g) * max(1, y)`` rows, and rows are never
merged.

Joining the raw rows would shuffle every trip and build the product of a busy
key inside one task. After the drop list, though, a side contributes only a
few columns, so each side is first counted per (key, surviving columns)
with a map-side combine, the small count tables are joined, and each joined
combination is expanded back to its multiplicity. Expansion is done in
bounded chunks that are spread over tasks by all their columns and the chunk
number, so a hot route-day does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.feeds import ROUTE_DAY_KEY

# Columns removed, in any letter case, from the joined result: times, durations,
# trip type and fares of every feed, so only FHV's own dispatch columns and
# columns unique to green or yellow survive.
CONSOLIDATED_DROP = [
    "fare_amount", "droptime", "extra", "improvement_surcharge", "mta_tax",
    "passenger_count", "payment_type", "pickuptime", "ratecodeid",
    "store_and_fwd_flag", "tip_amount", "total_amount", "tolls_amount",
    "trip_distance", "triptimeinminutes", "triptype", "vendorid",
]
# FHV's licence column is removed before the joins.
FHV_PRE_DROP = ["BaseLicenseNumber"]

# Rows generated per chunk when expanding a joined combination.
CHUNK_ROWS = 65536


def _survivors(df: DataFrame, drop: list[str], keys: list[str]) -> list[str]:
    lower_drop = {d.lower() for d in drop}
    lower_keys = {k.lower() for k in keys}
    return [c for c in df.columns if c.lower() not in lower_drop and c.lower() not in lower_keys]


def check_shared_columns(
    fhv: DataFrame, green: DataFrame, yellow: DataFrame, keys: list[str] = ROUTE_DAY_KEY
) -> dict[str, list[str]]:
    """Surviving non-key columns per side; raises if two sides share a name.

    Names compare case-insensitively, as Spark resolves them. A shared name
    would make the joined table's columns ambiguous, so it is reported before
    any join runs.
    """
    fhv_cols = _survivors(fhv, CONSOLIDATED_DROP + FHV_PRE_DROP, keys)
    green_cols = _survivors(green, CONSOLIDATED_DROP, keys)
    yellow_cols = _survivors(yellow, CONSOLIDATED_DROP, keys)
    sides = {"fhv": fhv_cols, "green": green_cols, "yellow": yellow_cols}
    seen: dict[str, str] = {}
    for side, cols in sides.items():
        for c in cols:
            other = seen.get(c.lower())
            if other is not None:
                raise ValueError(
                    f"column {c!r} appears in both the {other} and {side} trips; "
                    "add it to the drop list or rename it before consolidating"
                )
            seen[c.lower()] = side
    return sides


def key_counts(df: DataFrame, keys: list[str], extra: list[str], name: str) -> DataFrame:
    """Row count per (key, extra columns); nulls group together."""
    return df.groupBy(*keys, *extra).agg(F.count(F.lit(1)).alias(name))


def consolidate(
    fhv: DataFrame,
    green: DataFrame,
    yellow: DataFrame,
    keys: list[str] = ROUTE_DAY_KEY,
    partitions: int | None = None,
) -> DataFrame:
    """The consolidated rows: FHV x matching green x matching yellow, per route-day.

    Output columns: the key, FHV's surviving columns, then green's and
    yellow's surviving columns (null when unmatched).
    """
    sides = check_shared_columns(fhv, green, yellow, keys)
    f = key_counts(fhv, keys, sides["fhv"], "_f")
    g = key_counts(green, keys, sides["green"], "_g")
    y = key_counts(yellow, keys, sides["yellow"], "_y")
    joined = f.join(g, keys, "left").join(y, keys, "left")
    mult = F.col("_f") * F.coalesce(F.col("_g"), F.lit(1)) * F.coalesce(F.col("_y"), F.lit(1))
    chunk = F.lit(CHUNK_ROWS).cast("long")
    chunks = joined.withColumn("_m", mult.cast("long")).withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_m") - 1) / chunk).cast("long")))
    )
    n = partitions or int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out_cols = keys + sides["fhv"] + sides["green"] + sides["yellow"]
    spread = chunks.repartition(n, *out_cols, "_c")
    size = F.least(chunk, F.col("_m") - F.col("_c") * chunk)
    rows = spread.withColumn("_r", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return rows.select(*out_cols)


def route_day_sizes(
    fhv: DataFrame, green: DataFrame, yellow: DataFrame, keys: list[str] = ROUTE_DAY_KEY
) -> DataFrame:
    """Per route-day key: rows in each fact and the consolidated rows it will yield.

    Covers every key present in any fact. A key holding a null never matches
    another, exactly as in the consolidation joins, so such keys stay apart.
    Columns: key, fhv_rows, green_rows, yellow_rows, expected_rows.
    """
    f = key_counts(fhv, keys, [], "fhv_rows")
    g = key_counts(green, keys, [], "green_rows")
    y = key_counts(yellow, keys, [], "yellow_rows")
    # Full outer joins on plain equality: null keys never match, as in the
    # left joins of the consolidation. Coalesce the key columns afterwards.
    fg = f.alias("f").join(g.alias("g"), [F.col(f"f.{k}") == F.col(f"g.{k}") for k in keys], "full")
    fg = fg.select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"g.{k}")).alias(k) for k in keys],
        "fhv_rows", "green_rows",
    )
    fgy = fg.alias("a").join(y.alias("y"), [F.col(f"a.{k}") == F.col(f"y.{k}") for k in keys], "full")
    out = fgy.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"y.{k}")).alias(k) for k in keys],
        F.coalesce(F.col("fhv_rows"), F.lit(0)).cast("long").alias("fhv_rows"),
        F.coalesce(F.col("green_rows"), F.lit(0)).cast("long").alias("green_rows"),
        F.coalesce(F.col("yellow_rows"), F.lit(0)).cast("long").alias("yellow_rows"),
    )
    return out.withColumn(
        "expected_rows",
        F.col("fhv_rows") * F.greatest(F.col("green_rows"), F.lit(1)) * F.greatest(F.col("yellow_rows"), F.lit(1)),
    )


def size_check(
    fhv: DataFrame, green: DataFrame, yellow: DataFrame, keys: list[str] = ROUTE_DAY_KEY
) -> DataFrame:
    """Keys with at least one FHV row and the consolidated rows each will yield.

    Uses the same left joins as the consolidation, so the expected rows summed
    over all keys equal the consolidated table's row count.
    """
    f = key_counts(fhv, keys, [], "fhv_rows")
    g = key_counts(green, keys, [], "green_rows")
    y = key_counts(yellow, keys, [], "yellow_rows")
    out = f.join(g, keys, "left").join(y, keys, "left").select(
        *keys,
        F.col("fhv_rows").cast("long").alias("fhv_rows"),
        F.coalesce(F.col("green_rows"), F.lit(0)).cast("long").alias("green_rows"),
        F.coalesce(F.col("yellow_rows"), F.lit(0)).cast("long").alias("yellow_rows"),
    )
    return out.withColumn(
        "expected_rows",
        F.col("fhv_rows") * F.greatest(F.col("green_rows"), F.lit(1)) * F.greatest(F.col("yellow_rows"), F.lit(1)),
    )


def key_profile(fhv: DataFrame, green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Keys and consolidated rows by which feeds share the key.

    A key holding a null matches no other feed's rows. It counts as one key all the
    same, with the for-hire trips if there are any.
    """
    sizes = route_day_sizes(fhv, green, yellow)
    has_f, has_g, has_y = (F.col(c) > 0 for c in ("fhv_rows", "green_rows", "yellow_rows"))
    branch = (
        F.when(~has_f, F.lit("no_fhv"))
        .when(has_g & has_y, F.lit("all_three"))
        .when(has_g, F.lit("fhv_green"))
        .when(has_y, F.lit("fhv_yellow"))
        .otherwise(F.lit("fhv_only"))
    )
    keys = sizes.groupBy(*ROUTE_DAY_KEY).agg(F.max_by(branch, "fhv_rows").alias("branch"), F.sum("expected_rows").alias("rows"))
    return keys.groupBy("branch").agg(F.count(F.lit(1)).alias("keys"), F.sum("rows").cast("long").alias("output_rows"))


def value_shares(fhv: DataFrame, green: DataFrame, yellow: DataFrame, month: str, values: list[str]) -> DataFrame:
    """How the consolidated rows of each ``month`` spread over ``values``, without building them.

    The facts hold several months, and rows only match within one. Each joined
    combination of per-key counts stands for the product of its counts. ``row_count``
    is their sum, ``share`` its part of the month's rows.
    """
    keys = [month, *ROUTE_DAY_KEY]
    sides = check_shared_columns(fhv, green, yellow, keys)
    f, g, y = (
        key_counts(df, keys, [c for c in sides[name] if c in values], f"_{name}")
        for name, df in (("fhv", fhv), ("green", green), ("yellow", yellow)))
    rows = F.col("_fhv") * F.coalesce("_green", F.lit(1)) * F.coalesce("_yellow", F.lit(1))
    counts = f.join(g, keys, "left").join(y, keys, "left").groupBy(month, *values).agg(F.sum(rows).alias("row_count"))
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy(month)))
