"""Sinks and catalog helpers for the warehouse.

Fact, dimension and consolidated tables are external Parquet tables. A
publish writes the new rows to a fresh version folder below the table's
chosen location and only then points the catalog entry at it, so readers
never see a partly written table and a failed run leaves the previous
version in place. ``TableReplacer`` also deletes the versions it has replaced.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tripyard.session import path_join

WAREHOUSE_DB = "TaxiServiceWareHouse"
SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    parts = name.split(".")
    for p in parts:
        if not _NAME.match(p):
            raise ValueError(f"not a plain table or database name: {name!r}")
    return ".".join(f"`{p}`" for p in parts)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str = WAREHOUSE_DB, location: str | None = None) -> str:
    """Create the warehouse namespace if missing."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_ident(name)}"
    if location:
        sql += f" LOCATION {_quote(location)}"
    spark.sql(sql)
    return name


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def check_mode(mode: str) -> str:
    m = str(mode).lower()
    if m == "error":
        m = "errorifexists"
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return m


def save_table(
    df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None, fmt: str = "parquet"
) -> None:
    """Save a catalog table: managed without ``path``, external with it."""
    w = df.write.format(fmt).mode(check_mode(mode))
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",") -> None:
    """Export a CSV folder with a header, keeping text exactly as it is."""
    (
        df.write.mode(check_mode(mode))
        .option("header", "true")
        .option("sep", sep)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export a Parquet folder."""
    df.write.mode(check_mode(mode)).parquet(path)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
    replace: bool = False,
) -> None:
    """Register existing files as an external table; the schema comes from the files."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
    sql = f"CREATE TABLE IF NOT EXISTS {_ident(name)} USING {fmt} LOCATION {_quote(path)}"
    if properties:
        props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
        sql += f" TBLPROPERTIES ({props})"
    spark.sql(sql)


def drop_table(spark: SparkSession, name: str) -> None:
    """Unregister a table. Files of an external table survive."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")


def new_version_path(location: str, table: str) -> str:
    """A fresh folder for one version of a table below its chosen location."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return path_join(location, table, f"v{stamp}-{uuid.uuid4().hex[:8]}")


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    properties: dict[str, str] | None = None,
    path: str | None = None,
) -> str:
    """Replace ``database.table`` in full with ``df``, stored below ``location``.

    The rows go to a new version folder first; the catalog entry moves to it
    only after the write has completed. An entry with the same columns is pointed
    to the new folder, so that readers always find the table; one with others is
    dropped and made anew. Returns the version folder, ``path`` if given.
    """
    path = path or new_version_path(location, table)
    df.write.mode("errorifexists").parquet(path)
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name) and _same_columns(spark.table(name), df):
        spark.sql(f"ALTER TABLE {_ident(name)} SET LOCATION {_quote(path)}")
        if properties:
            props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
            spark.sql(f"ALTER TABLE {_ident(name)} SET TBLPROPERTIES ({props})")
        spark.catalog.refreshTable(name)
    else:
        register_table(spark, name, path, properties=properties, replace=True)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any file system that Spark can write to."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)


class TableReplacer:
    """Replaces tables in full, load after load, and keeps one version of each on disk.

    The table's name stays readable throughout. Once it points to the new rows, the
    version before is deleted, so queries that began before must have ended or be run
    again. A load that fails leaves the table as it was and deletes what it has written.
    Only versions that this object wrote are deleted; those of earlier runs are left.
    """

    def __init__(self, spark: SparkSession, location: str, database: str = WAREHOUSE_DB):
        self.spark, self.location, self.database = spark, location, create_database(spark, database)
        self._written: dict[str, str] = {}

    def replace(self, df: DataFrame, table: str, properties: dict[str, str] | None = None) -> None:
        path = new_version_path(self.location, table)
        try:
            publish_table(self.spark, df, self.database, table, self.location, properties, path)
        except BaseException:
            remove_folder(self.spark, path)
            raise
        before = self._written.get(table)
        self._written[table] = path
        if before:
            remove_folder(self.spark, before)

    def stored_rows(self, table: str) -> int:
        """Rows in all data files below the table's folder, of whatever version."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(path_join(self.location, table)).count()


def table_location(spark: SparkSession, name: str) -> str:
    """The folder with a table's files."""
    return next(r.data_type for r in describe_table(spark, name).collect() if r.col_name == "Location")


def _same_columns(table: DataFrame, df: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in df.schema]


def table_facts(spark: SparkSession, name: str) -> dict:
    """Stable facts about a table: kind (MANAGED/EXTERNAL) and column count."""
    t = spark.catalog.getTable(name)
    cols = spark.catalog.listColumns(name)
    return {"kind": (t.tableType or "").upper(), "column_count": len(cols)}


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """One table property, or None when the table or property is missing."""
    try:
        rows = spark.sql(f"SHOW TBLPROPERTIES {_ident(name)}").collect()
    except AnalysisException:
        return None
    for r in rows:
        if r["key"] == key:
            return r["value"]
    return None


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns, location and kind of a table, as ``DESCRIBE EXTENDED`` reports them."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}")
