"""Column expressions shared by the jobs. All are built-in Spark functions."""

from tripyard.functions.trips import (
    calendar_parts,
    epoch_seconds,
    trip_minutes,
    trip_seconds,
    trip_type,
)
from tripyard.functions.landing import feed_of_file, file_name_of_path, month_of_file, shard_of_file
from tripyard.functions.text import fold_text, text_to_double, text_to_int, text_to_timestamp

__all__ = [
    "calendar_parts",
    "epoch_seconds",
    "trip_minutes",
    "trip_seconds",
    "trip_type",
    "feed_of_file",
    "file_name_of_path",
    "month_of_file",
    "shard_of_file",
    "fold_text",
    "text_to_double",
    "text_to_int",
    "text_to_timestamp",
]
