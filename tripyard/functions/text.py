"""Text helpers: safe conversion of raw text and spelling-insensitive keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


# The shapes of text that count as a number or a point in time; casts alone accept more ("1d", "10:00").
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def stripped(x: str | Column) -> Column:
    """Text without the white space around it, of any kind in Unicode."""
    return F.regexp_replace(_c(x), r"(?U)^\s+|\s+$", "")


def fold_text(x: str | Column) -> Column:
    """Strip surrounding white space and upper-case; null stays null."""
    return F.upper(stripped(x))


def text_to_double(x: str | Column) -> Column:
    """Text to double; text that does not convert becomes null, never an error."""
    text = stripped(x)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def text_to_int(x: str | Column) -> Column:
    """Text to a whole number: '1' and '1.0' give 1; '0.5' and 'abc' give null."""
    d = text_to_double(x)
    whole = d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < F.lit(2147483648.0))
    return F.when(whole, d.try_cast("int"))


def text_to_timestamp(x: str | Column) -> Column:
    """Text to timestamp; unparseable text becomes null."""
    text = stripped(x)
    return F.when(text.rlike(TIMESTAMP), text.try_cast("timestamp"))
