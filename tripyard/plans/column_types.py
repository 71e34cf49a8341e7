"""Which type each column of each landing file really has, and which cells its declared type would lose.

Types are inferred by one aggregation for each feed: every task notes which types
still fit each column of each file, and these notes merge in any order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.feeds import FEEDS, Feed
from tripyard.functions.text import NUMBER
from tripyard.sources.landing import SOURCE_FILE

# From the narrowest type to the widest.
TYPES = ("int", "double", "timestamp", "string")


def fits(cell: Column, kind: str) -> Column:
    """Whether a cell's text, which is neither null nor empty, can be read as the type without loss."""
    if kind == "int":
        return cell.rlike("^[+-]?[0-9]+$") & cell.try_cast("int").isNotNull()
    if kind == "double":
        return cell.rlike(NUMBER)
    if kind == "timestamp":
        return cell.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & cell.try_cast("timestamp").isNotNull()
    return F.lit(True)


def column_types(text_rows: DataFrame, feed: Feed) -> DataFrame:
    """``file_name``, ``column_name``, ``declared_type``, ``inferred_type``, ``misfits`` for each column of each landing file.

    ``text_rows`` holds the feed's columns as text and the file name in ``source_file``.
    The inferred type is the narrowest of int, double, timestamp and string that takes
    every cell; null and empty cells fit any type, and a column of these has none.
    ``misfits`` counts the cells that the declared type doesn't take, repeated rows too.
    """
    notes = []
    for field in feed.schema.fields:
        cell = F.when(F.col(field.name) != "", F.col(field.name))
        notes.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("declared_type"),
            *(F.every(F.when(cell.isNotNull(), fits(cell, kind))).alias(kind) for kind in TYPES),
            F.count_if(cell.isNotNull() & ~fits(cell, field.dataType.simpleString())).alias("misfits")))
    files = text_rows.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.array(*notes).alias("notes")).select("file_name", F.inline("notes"))
    inferred = F.coalesce(*(F.when(F.col(kind), F.lit(kind)) for kind in TYPES))
    return files.select("file_name", "column_name", "declared_type", inferred.alias("inferred_type"), "misfits")


def landing_column_types(text_rows: dict[str, DataFrame]) -> DataFrame:
    """The column types of all landing files, from each feed's rows as text."""
    return reduce(DataFrame.unionByName, [column_types(rows, FEEDS[name]) for name, rows in text_rows.items()])
