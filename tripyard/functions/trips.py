"""Trip duration, calendar parts and trip type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARED = "SharedTrip"
SOLO = "SoloTrip"


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch (null stays null)."""
    return F.unix_timestamp(F.col(ts) if isinstance(ts, str) else ts)


def trip_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Drop-off minus pickup in whole epoch seconds; negative kept, null if either is null.

    Whole-second subtraction (not ``timestampdiff``) so that 0.9 s to 1.1 s
    counts as one second, as epoch arithmetic does.
    """
    return epoch_seconds(dropoff) - epoch_seconds(pickup)


def trip_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Trip duration in minutes as a double: whole seconds divided by 60."""
    return (trip_seconds(pickup, dropoff) / F.lit(60)).cast("double")


def trip_type(flag: str | Column, shared_value: int) -> Column:
    """'SharedTrip' when the flag equals ``shared_value``, else (null too) 'SoloTrip'."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c == F.lit(shared_value), F.lit(SHARED)).otherwise(F.lit(SOLO))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """TripYear, TripMonth and TripDay of a timestamp in the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {"TripYear": F.year(c), "TripMonth": F.month(c), "TripDay": F.dayofmonth(c)}
