"""Records that were sent again with values missing.

A row is an incomplete copy of another one if it has the same value wherever it has
one, and lacks at least one that the other has. Removing exact repeats keeps both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.session import checkpointed

KEY_COLUMNS = 3  # values on which a row and its fuller version are brought together
MOST_SENT = 2_000_000  # keys that may be sent to every task


def _filled(columns: list[str]) -> Column:
    """A bit for each column that has a value."""
    bits = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        bits = bits.bitwiseOR(F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)))
    return bits


def _key_columns(filled: Column, ranked: list[int]) -> Column:
    """A bit for each of the first few ranked columns that have a value."""
    bits = F.array(*(F.lit(1 << i).cast("long") for i in ranked))
    held = F.slice(F.filter(bits, lambda bit: filled.bitwiseAND(bit) != 0), 1, KEY_COLUMNS)
    return F.aggregate(held, F.lit(0).cast("long"), lambda total, bit: total + bit)


def _ranked(rows: DataFrame, within: list[str], telling: list[str]) -> tuple[list[str], list[int]]:
    """The compared columns, and their places in the order in which they serve as keys."""
    columns = [c for c in rows.columns if c not in within]
    lower = [c.lower() for c in columns]
    first = [lower.index(c.lower()) for c in telling]
    return columns, first + [i for i in range(len(columns)) if i not in first]


def _incomplete(columns: list[str]) -> Column:
    return F.col("_filled") != (1 << len(columns)) - 1


def count_by_key_columns(rows: DataFrame, within: list[str], telling: list[str]) -> DataFrame:
    """How many rows (``count``) have each set of key columns (``_own``) and ``within`` values.

    Rows with all values have no key columns of their own: their ``_own`` is null. The
    counts are computed now, in one pass, and kept.
    """
    columns, ranked = _ranked(rows, within, telling)
    own = F.when(_incomplete(columns), _key_columns(F.col("_filled"), ranked))
    return checkpointed(rows.withColumn("_filled", _filled(columns)).groupBy(*within, own.alias("_own")).count())


def incomplete_copies(rows: DataFrame, within: list[str], telling: list[str], counts: DataFrame | None = None) -> DataFrame:
    """The rows that lack values which another row with the same values otherwise has.

    ``rows`` holds no exact repeats. Rows are compared if they agree in the ``within``
    columns, which count as values of their own even if null; all other columns are
    compared exactly. A row counts once, however many rows it copies. ``counts`` are those
    of ``count_by_key_columns``, if the caller needs them too.

    Rows meet only where they share the first three values that the incomplete one has,
    taken in the order of ``telling``, then of the other columns. Columns that tell rows
    apart well, such as times, should come first there. Incomplete rows use few such
    sets of columns, and a row has a key for each that it has values for. The keys are
    compared first: only rows that share one with a row of more values are read out, once,
    and compared themselves.
    """
    columns, ranked = _ranked(rows, within, telling)
    counts = count_by_key_columns(rows, within, telling) if counts is None else counts
    rows = rows.withColumn("_filled", _filled(columns))
    ways, few, held = [], [], 0
    used = counts.filter("_own is not null").groupBy("_own").agg(F.sum("count"))
    for way, count in sorted(used.collect(), key=lambda r: (r[1], r[0])):
        ways.append(way)
        held += count
        few += [way] if held <= MOST_SENT else []

    def key(on: Column) -> Column:
        return F.xxhash64(*within, on, *(F.when(on.bitwiseAND(1 << i) != 0, F.col(c)) for i, c in enumerate(columns)))

    on = F.filter(F.array(*map(F.lit, ways)).cast("array<long>"), lambda w: w.bitwiseAND(F.col("_filled")) == w)
    keyed = rows.withColumn("_on", F.explode(on)).withColumn("_key", key(F.col("_on")))
    keys = keyed
    if few:  # of the sets of columns that few incomplete rows use, only those rows' keys matter
        partial = rows.filter(_incomplete(columns)).withColumn("_on", _key_columns(F.col("_filled"), ranked))
        wanted = partial.filter(F.col("_on").isin(few)).select(key(F.col("_on")).alias("_key")).distinct().withColumn("_wanted", F.lit(True))
        keys = keyed.join(F.broadcast(wanted), "_key", "left").filter(F.col("_wanted") | ~F.col("_on").isin(few))
    values = F.bit_count("_filled")
    shared = checkpointed(keys.groupBy("_key").agg(F.min(values).alias("least"), F.max(values).alias("most")).filter("least < most").select("_key"))
    if shared.count() <= MOST_SENT:
        shared = F.broadcast(shared)
    fuller = checkpointed(keyed.join(shared, "_key", "left_semi"))
    partial = fuller.filter(_incomplete(columns) & (F.col("_on") == _key_columns(F.col("_filled"), ranked)))
    # The row stays in one piece: with a new name for each column, planning time would double with every column.
    fuller = fuller.select(F.struct(*rows.columns).alias("_other"), F.col("_on").alias("_o"), F.col("_key").alias("_k"))
    place = {c: F.col("_other")[c] for c in rows.columns}
    match = (F.col("_key") == F.col("_k")) & (F.col("_on") == F.col("_o"))
    fewer = (F.col("_filled") != place["_filled"]) & (F.col("_filled").bitwiseAND(place["_filled"]) == F.col("_filled"))
    same = [F.col(c).eqNullSafe(place[c]) for c in within] + [F.col(c).isNull() | (F.col(c) == place[c]) for c in columns]
    match &= F.forall(F.array(fewer, *same), lambda x: x)
    return partial.join(fuller, match, "left_semi").drop("_filled", "_on", "_key")
