"""Storing rows so that questions about one value of any of several columns read few files.

Each column's values are cut into ranges that hold about equally many rows. The bits of
a row's range numbers, dealt out in turns, give its place on a curve through all the
ranges; rows near each other on it are alike in every column. The table is stored in
stretches of that curve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 4  # each column is cut into 2**BITS ranges


def _range_number(value: Column, bounds: list) -> Column:
    """How many bounds lie below the value; 0 for null."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < value)), F.lit(0))


def along_curve(rows: DataFrame, columns: dict[str, Column], files: int) -> DataFrame:
    """``rows`` in ``files`` partitions of similar size, each a stretch of the curve through ``columns``.

    The columns are numbers. Rows that are alike in all of them are spread by their other
    values, so that no frequent combination makes a large file.
    """
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    bounds = rows.agg(*(F.percentile_approx(c, shares).alias(n) for n, c in columns.items())).first()
    place = F.lit(0).cast("long")
    numbers = [_range_number(c, sorted(set(bounds[n] or []))) for n, c in columns.items()]
    for bit in reversed(range(BITS)):
        for number in numbers:
            place = place * 2 + F.shiftright(number, bit).bitwiseAND(1)
    rows = rows.withColumn("_place", place)
    return rows.repartitionByRange(files, "_place", F.xxhash64(*rows.columns)).drop("_place")


def value_ranges(rows: DataFrame, file: Column, columns: dict[str, Column]) -> list[list[tuple]]:
    """For each column, the smallest and largest value in every file. ``file`` tells files apart."""
    ends = [end(c).alias(f"{end.__name__}_{n}") for n, c in columns.items() for end in (F.min, F.max)]
    found = rows.groupBy(file.alias("_file")).agg(*ends).collect()
    return [[(r[f"min_{n}"], r[f"max_{n}"]) for r in found] for n in columns]


def admitting_share(rows: DataFrame, values: list[Column], ranges: list[list[tuple]]) -> float | None:
    """The share of files whose ranges admit a row's own values, averaged over the rows without a null among them.

    Equal values are looked up once, and weigh as many times as there are rows.
    """
    names = [f"v{i}" for i in range(len(values))]
    held = rows.select(*(v.alias(n) for v, n in zip(values, names))).na.drop().groupBy(names).agg(F.count("*").alias("n"))
    files = F.array(*(F.struct(*(F.lit(x).alias(f"{end}{i}") for i, pair in enumerate(file) for end, x in zip(("low", "high"), pair)))
                      for file in zip(*ranges)))

    def admits(file: Column) -> Column:
        found = F.lit(True)
        for i, n in enumerate(names):
            found &= F.coalesce(F.col(n).between(file[f"low{i}"], file[f"high{i}"]), F.lit(False))
        return found

    share = F.size(F.filter(files, admits)) / len(ranges[0])
    return held.agg(F.sum(share * F.col("n")) / F.sum("n")).first()[0]
