"""Monthly warehouse refresh, resumable after a stop.

A refresh rebuilds the three fact tables for one landing month and then the
consolidated table from them. Each step publishes its table to a fresh
version folder, registers it, and only then appends a line to a durable
progress log kept beside the tables. The consolidated table ends a run, so
the entries after its last one belong to a run that has stopped. A rerun for
the same month skips the steps that this run has completed (their tables are
re-registered from the logged folders, so a lost catalog is rebuilt) and does
all others anew. A step that stopped mid-write left only an unregistered,
unlogged folder, which is never read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripyard.feeds import DEFAULT_MONTH, FHV, GREEN, YELLOW, check_month
from tripyard.operators.consolidation import consolidate
from tripyard.plans.facts import CONSOLIDATED_TABLE, MONTH_PROPERTY, fact_from_files
from tripyard.session import path_join
from tripyard.warehouse.tables import WAREHOUSE_DB, create_database, publish_table, register_table

FACT_FEEDS = (FHV, GREEN, YELLOW)
REFRESH_TABLES = [FHV.table, GREEN.table, YELLOW.table, CONSOLIDATED_TABLE]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("inputs", T.StringType()),
        T.StructField("finished_at", T.StringType()),
    ]
)


def log_path(location: str) -> str:
    return path_join(location, "_refresh_log")


def stopped_run(spark: SparkSession, location: str) -> dict[str, dict]:
    """Each table's latest log entry since the last finished run (a few rows)."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).json(log_path(location)).collect()
    except AnalysisException:
        return {}
    latest: dict[str, dict] = {}
    for r in sorted(rows, key=lambda r: r["finished_at"]):
        if r["table_name"] == CONSOLIDATED_TABLE:
            latest = {}
        else:
            latest[r["table_name"]] = r.asDict()
    return latest


def _append_log(spark: SparkSession, location: str, table: str, month: str, path: str, inputs: str = "") -> None:
    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    row = [(table, month, path, inputs, stamp)]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").json(log_path(location))


def run_fact_step(spark, feed, landing_root, location, month, database) -> str:
    """Publish one fact table for ``month`` and log it; returns its version folder."""
    fact = fact_from_files(spark, feed, landing_root, month)
    path = publish_table(spark, fact, database, feed.table, location, {MONTH_PROPERTY: month})
    _append_log(spark, location, feed.table, month, path)
    return path


def run_consolidated_step(spark, location, month, database, fact_paths: dict[str, str]) -> str:
    """Publish the consolidated table from the given fact versions and log it."""
    fhv, green, yellow = (spark.read.parquet(fact_paths[f.table]) for f in FACT_FEEDS)
    rows = consolidate(fhv, green, yellow)
    path = publish_table(spark, rows, database, CONSOLIDATED_TABLE, location, {MONTH_PROPERTY: month})
    inputs = ",".join(fact_paths[f.table] for f in FACT_FEEDS)
    _append_log(spark, location, CONSOLIDATED_TABLE, month, path, inputs)
    return path


def row_counts(spark: SparkSession, database: str, tables: list[str] = REFRESH_TABLES) -> DataFrame:
    """(table_name, row_count) of the given warehouse tables."""
    parts = [
        spark.table(f"{database}.{t}").agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_refresh(
    spark: SparkSession,
    landing_root: str,
    location: str,
    month: str = DEFAULT_MONTH,
    database: str = WAREHOUSE_DB,
) -> DataFrame:
    """Rebuild FHV, green and yellow facts, then the consolidated table, for one month.

    Every table is replaced, never appended. Returns their row counts.
    """
    m = check_month(month)
    create_database(spark, database)
    paths = {f.table: run_fact_step(spark, f, landing_root, location, m, database) for f in FACT_FEEDS}
    run_consolidated_step(spark, location, m, database, paths)
    return row_counts(spark, database)


def resume_monthly_refresh(
    spark: SparkSession,
    landing_root: str,
    location: str,
    month: str = DEFAULT_MONTH,
    database: str = WAREHOUSE_DB,
) -> DataFrame:
    """Complete a refresh for ``month`` that may have stopped after any step.

    Steps that the stopped run has completed for this month are skipped; the rest are
    redone, and so is everything after a finished run, whose files may have changed
    since. Afterwards every table holds exactly the rows of an uninterrupted run.
    """
    m = check_month(month)
    create_database(spark, database)
    done = stopped_run(spark, location)
    paths: dict[str, str] = {}
    for feed in FACT_FEEDS:
        entry = done.get(feed.table)
        if entry and entry["month"] == m:
            register_table(spark, f"{database}.{feed.table}", entry["path"],
                           properties={MONTH_PROPERTY: m}, replace=True)
            paths[feed.table] = entry["path"]
        else:
            paths[feed.table] = run_fact_step(spark, feed, landing_root, location, m, database)
    run_consolidated_step(spark, location, m, database, paths)
    return row_counts(spark, database)
