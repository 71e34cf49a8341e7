"""Facts carried by a landing file's name: feed, month and shard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.feeds import FEED_BY_PREFIX, LANDING_FILE_PATTERN


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def file_name_of_path(path: str | Column) -> Column:
    """The landing file name inside a full file path.

    A landing file may be a single file or a folder of part files named like
    it (as Spark writes them), so the name is matched anywhere in the path.
    """
    return F.regexp_extract(_c(path), LANDING_FILE_PATTERN, 1)


def feed_of_file(name: str | Column) -> Column:
    """'yellow', 'green' or 'fhv' from the landing file's name prefix."""
    prefix = F.regexp_extract(_c(name), LANDING_FILE_PATTERN, 2)
    out = F.lit(None).cast("string")
    for p, feed in FEED_BY_PREFIX.items():
        out = F.when(prefix == p, F.lit(feed)).otherwise(out)
    return out


def month_of_file(name: str | Column) -> Column:
    """The yyyymm landing month named in the file name (null if none)."""
    m = F.regexp_extract(_c(name), LANDING_FILE_PATTERN, 3)
    return F.when(m != "", m)


def shard_of_file(name: str | Column) -> Column:
    """The trailing _NN shard number of a sharded landing file, else null."""
    s = F.regexp_extract(_c(name), LANDING_FILE_PATTERN, 5)
    return F.when(s != "", s.cast("int"))
