"""Exports, write modes, table lifetime and views, shown on the yellow fact.

Each job writes real files and catalog entries below a folder it is given
(or a fresh one below the work root), reads them back and reports stable
facts: row counts, whether rows survived unchanged, table kinds. Paths and
times are never part of a result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripyard.feeds import DEFAULT_MONTH, FEEDS, YELLOW, Feed, check_month
from tripyard.functions.landing import month_of_file
from tripyard.functions.text import text_to_double, text_to_int, text_to_timestamp
from tripyard.operators.cleaning import clean_trips, facts_of_all_months, filter_period
from tripyard.operators.clustering import admitting_share, along_curve, value_ranges
from tripyard.plans.facts import MONTH_PROPERTY, month_fact
from tripyard.plans.reports import trip_time_by_base
from tripyard.session import fresh_dir, path_join, use_utc
from tripyard.sources.landing import month_glob
from tripyard.sources.tables import RawTables
from tripyard.warehouse import tables as wh

SCRATCH_DB = "tripyard_scratch"
CLUSTERED_TABLE = "YellowTripsByRoute"


def _same_rows(rows: DataFrame, *copies: DataFrame) -> list[bool]:
    """Whether each copy holds the same rows equally often, found in one pass over all of them."""
    marked = reduce(DataFrame.union, [df.withColumn("_copy", F.lit(i)) for i, df in enumerate((rows, *copies))])
    sign = [F.when(F.col("_copy") == 0, 1).when(F.col("_copy") == i + 1, -1).otherwise(0) for i in range(len(copies))]
    missing = marked.groupBy(*rows.columns).agg(*(F.sum(s).alias(f"_missing{i}") for i, s in enumerate(sign)))
    found = missing.agg(*(F.bool_and(F.col(f"_missing{i}") == 0) for i in range(len(copies)))).first()
    return [same is not False for same in found]  # null if there are no rows at all


def _materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, so later writes reuse it."""
    path = path_join(folder, "source")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def export_readback_counts(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, folder: str | None = None,
    database: str = SCRATCH_DB,
) -> DataFrame:
    """Write the yellow fact as a CSV folder, a Parquet folder and a table; read each back."""
    use_utc(spark)
    folder = folder or fresh_dir(spark, "exports")
    src = _materialize(spark, month_fact(spark, tables_dir, YELLOW, month), folder)
    csv_path, pq_path = path_join(folder, "csv"), path_join(folder, "parquet")
    wh.write_csv(src, csv_path)
    wh.write_parquet(src, pq_path)
    wh.create_database(spark, database)
    table = f"{database}.yellow_export"
    wh.save_table(src, table, "overwrite", path=path_join(folder, "table"))
    back = {
        "csv": spark.read.schema(src.schema).option("header", "true")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(csv_path),
        "parquet": spark.read.parquet(pq_path),
        "table": spark.table(table),
    }
    same = _same_rows(src, *(df.select(*src.columns) for df in back.values()))
    rows = [(form, df.count(), kept) for (form, df), kept in zip(back.items(), same)]
    schema = "form string, row_count bigint, same_rows boolean"
    return spark.createDataFrame(rows, schema)


def save_mode_sequence(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, folder: str | None = None,
    database: str = SCRATCH_DB,
) -> DataFrame:
    """Write the yellow fact to one table with overwrite, append, ignore, errorifexists, overwrite."""
    use_utc(spark)
    folder = folder or fresh_dir(spark, "save_modes")
    src = _materialize(spark, month_fact(spark, tables_dir, YELLOW, month), folder)
    wh.create_database(spark, database)
    table = f"{database}.yellow_save_modes"
    location = path_join(folder, "table")
    wh.drop_table(spark, table)
    wh.save_table(spark.createDataFrame([], src.schema), table, "overwrite", path=location)
    out = []
    for step, mode in enumerate(["overwrite", "append", "ignore", "errorifexists", "overwrite"], start=1):
        try:
            wh.save_table(src, table, mode, path=location)
            outcome = "ok"
        except AnalysisException:
            outcome = "error"
        out.append((step, mode, outcome, spark.table(table).count()))
    return spark.createDataFrame(out, "step int, mode string, outcome string, row_count bigint")


def drop_and_register_table(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, folder: str | None = None,
    database: str = SCRATCH_DB,
) -> DataFrame:
    """Save the yellow fact as an external table, drop it, and register its files again."""
    use_utc(spark)
    folder = folder or fresh_dir(spark, "drop_register")
    wh.create_database(spark, database)
    table = f"{database}.yellow_dropped"
    location = path_join(folder, "table")
    wh.drop_table(spark, table)
    wh.save_table(month_fact(spark, tables_dir, YELLOW, month), table, "overwrite", path=location)
    out = [("saved", 1, wh.table_exists(spark, table), spark.table(table).count())]
    wh.drop_table(spark, table)
    try:
        spark.table(table).count()
        raise RuntimeError(f"{table} is still readable after being dropped")
    except AnalysisException as e:
        if "not found" not in str(e).lower() and "TABLE_OR_VIEW_NOT_FOUND" not in str(e):
            raise
    out.append(("dropped", 2, wh.table_exists(spark, table), None))
    wh.register_table(spark, table, location)
    out.append(("registered", 3, wh.table_exists(spark, table), spark.table(table).count()))
    return spark.createDataFrame(out, "stage string, stage_no int, listed boolean, row_count bigint")


def fact_table_replacement(
    spark: SparkSession, tables_dir: str, location: str | None = None, database: str = wh.WAREHOUSE_DB
) -> DataFrame:
    """Load every landing month, in order, into its feed's fact table, each load replacing the whole table.

    After each load, reports the rows read through the table's name and those in all
    files that its loads have left on disk.
    """
    use_utc(spark)
    replacer = wh.TableReplacer(spark, location or fresh_dir(spark, "warehouse"), database)
    out = []
    for feed in FEEDS.values():
        for month in landing_months(spark, tables_dir, feed):
            replacer.replace(month_fact(spark, tables_dir, feed, month), feed.table, {MONTH_PROPERTY: month})
            out.append((feed.table, month, spark.table(f"{database}.{feed.table}").count(), replacer.stored_rows(feed.table)))
    return spark.createDataFrame(out, "table_name string, month string, row_count bigint, stored_rows bigint")


def managed_and_external_tables(
    spark: SparkSession, rows: DataFrame, folder: str | None = None, database: str = wh.WAREHOUSE_DB
) -> DataFrame:
    """Save ``rows`` as a managed and as an external table, drop both, and count the rows their files still hold.

    The catalog owns the files of the managed table and deletes them with it; the
    external table's files stay.
    """
    wh.create_database(spark, database)
    external = path_join(folder or fresh_dir(spark, "external"), "YellowDataTabla")
    out = []
    for table, path in (("YellowDataManaged", None), ("YellowDataTabla", external)):
        name = f"{database}.{table}"
        wh.save_table(rows, name, "overwrite", path=path)
        kind, files, count = wh.table_facts(spark, name)["kind"], wh.table_location(spark, name), spark.table(name).count()
        wh.drop_table(spark, name)
        try:
            left = spark.read.schema(rows.schema).parquet(files).count()
        except AnalysisException:  # the folder is gone
            left = 0
        out.append((table, kind, count, left))
    return spark.createDataFrame(out, "table_name string, kind string, row_count bigint, rows_after_drop bigint")


def route_clustered_facts(
    spark: SparkSession, tables_dir: str, location: str | None = None, files: int = 128, database: str = wh.WAREHOUSE_DB
) -> DataFrame:
    """Store the yellow trips of all months by zones and day at once, and report how many files a question reads.

    For a pickup zone, a drop-off zone, a day and all three together: the share of files
    that may hold a row's own value, on average over all rows, if the rows were stored by
    pickup time, and as they are stored. ``files`` should grow with the table, to keep
    files at a few hundred megabytes.
    """
    use_utc(spark)
    source = path_join(fresh_dir(spark, "clustering"), "facts")
    facts_of_all_months(RawTables(spark, tables_dir).feed(YELLOW, keep_source_file=True), YELLOW).drop("month").write.parquet(source)
    rows = spark.read.parquet(source)
    columns = {"pickup": F.col("PickupLocationId"), "dropoff": F.col("DropLocationId"), "day": F.unix_date(F.to_date("PickupTime"))}
    wh.create_database(spark, database)
    wh.publish_table(spark, along_curve(rows, columns, files), database, CLUSTERED_TABLE, location or fresh_dir(spark, "warehouse"))
    stored = spark.table(f"{database}.{CLUSTERED_TABLE}")
    after = value_ranges(stored, F.col("_metadata.file_path"), columns)
    before = value_ranges(rows.repartitionByRange(max(len(after[0]), 1), "PickupTime"), F.spark_partition_id(), columns)
    values, count = [*columns.values()], stored.count()
    questions = {"pickup_zone": [0], "dropoff_zone": [1], "day": [2], "route_day": [0, 1, 2]}
    out = [(name, count, *(admitting_share(rows, [values[i] for i in of], [ranges[i] for i in of]) for ranges in (before, after)))
           for name, of in questions.items()]
    return spark.createDataFrame(out, "question string, stored_rows bigint, share_before double, share_after double")


def report_global_view(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Publish the base trip-time report as a session view and an application-wide view.

    Returns the application-wide view read from a second session, after
    checking that the session view is invisible there.
    """
    report = trip_time_by_base(spark, tables_dir, month)
    report.createOrReplaceTempView("LocalTaxiTripData")
    report.createOrReplaceGlobalTempView("TaxiTripData")
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    if other.catalog.tableExists("LocalTaxiTripData"):
        raise RuntimeError("session view LocalTaxiTripData leaked into another session")
    gdb = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return other.table(f"{gdb}.TaxiTripData")


def catalog_facts(spark: SparkSession, database: str = wh.WAREHOUSE_DB) -> DataFrame:
    """Kind, column count and row count of every table in a database."""
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        name = f"{database}.{t.name}"
        facts = wh.table_facts(spark, name)
        rows.append((t.name.lower(), facts["kind"], facts["column_count"], spark.table(name).count()))
    return spark.createDataFrame(rows, "table_name string, kind string, column_count int, row_count bigint")


def typed_from_text(df: DataFrame, feed: Feed) -> DataFrame:
    """Convert text columns to the feed's types; text that does not convert becomes null.

    Whole-number columns accept '1' and '1.0' but not '0.5' or 'abc'.
    """
    exprs = []
    for f in feed.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            exprs.append(text_to_int(c).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            exprs.append(text_to_double(c).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            exprs.append(text_to_timestamp(c).alias(f.name))
        else:
            exprs.append(c.cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def month_bounds(month: str) -> tuple[str, str]:
    """First instant of the month and of the next one, as timestamp text."""
    m = check_month(month)
    y, mo = int(m[:4]), int(m[4:])
    ny, nmo = (y + 1, 1) if mo == 12 else (y, mo + 1)
    return f"{y:04d}-{mo:02d}-01 00:00:00", f"{ny:04d}-{nmo:02d}-01 00:00:00"


def period_extract_rows(text_rows: DataFrame, month: str, feed: Feed = YELLOW) -> DataFrame:
    """Clean text-typed trips and keep those picked up and dropped off within the month."""
    start, end = month_bounds(month)
    typed = typed_from_text(text_rows, feed)
    cleaned = clean_trips(typed, feed)
    return filter_period(
        cleaned, feed.pickup, feed.dropoff, F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    )


def yellow_period_extract(
    spark: SparkSession,
    landing_root: str,
    month: str = DEFAULT_MONTH,
    folder: str | None = None,
    database: str = SCRATCH_DB,
) -> DataFrame:
    """Read yellow trips as text, clean them, keep one calendar month, export three ways.

    Exports a CSV folder with a header, a Parquet folder and a table, all
    overwriting, checks each reads back with the same rows and returns them.
    """
    use_utc(spark)
    folder = folder or fresh_dir(spark, "period_extract")
    text_rows = spark.read.option("header", "true").option("sep", YELLOW.sep).option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(
        month_glob(landing_root, YELLOW, month))
    rows = period_extract_rows(text_rows, month)
    pq_path = path_join(folder, "parquet")
    wh.write_parquet(rows, pq_path)
    out = spark.read.parquet(pq_path)
    csv_path = path_join(folder, "csv")
    wh.write_csv(out, csv_path)
    wh.create_database(spark, database)
    table = f"{database}.yellow_period_extract"
    wh.save_table(out, table, "overwrite", path=path_join(folder, "table"))
    back_csv = spark.read.schema(out.schema).option("header", "true").option(
        "timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(csv_path)
    for form, same in zip(("csv", "table"), _same_rows(out, back_csv, spark.table(table))):
        if not same:
            raise RuntimeError(f"the {form} export of the period extract did not read back unchanged")
    return out


def landing_months(spark: SparkSession, tables_dir: str, feed: Feed) -> list[str]:
    """Landing months present in a feed's raw table (a handful of values)."""
    raw = RawTables(spark, tables_dir).feed(feed, keep_source_file=True)
    rows = raw.select(month_of_file("source_file").alias("m")).distinct().collect()
    return sorted(r["m"] for r in rows if r["m"])


def fact_month_upsert(
    spark: SparkSession,
    tables_dir: str,
    loads: list[tuple[str, str]] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Load (feed, month) pairs into per-feed multi-month fact tables; count rows per month.

    Each feed's table is partitioned by landing month. A load overwrites only
    its month's partition, so other months stay
    untouched and loading a month again changes nothing. By default every
    landing month of every feed is loaded, newest first, and the default month
    is then loaded a second time.
    """
    use_utc(spark)
    root = root or fresh_dir(spark, "month_facts")
    if loads is None:
        loads = []
        for feed in FEEDS.values():
            loads += [(feed.name, m) for m in reversed(landing_months(spark, tables_dir, feed))]
            loads.append((feed.name, DEFAULT_MONTH))
    for feed_name, month in loads:
        feed = FEEDS[feed_name]
        m = check_month(month)
        load_month(month_fact(spark, tables_dir, feed, m), path_join(root, feed.table), m)
    parts = []
    for feed in FEEDS.values():
        path = path_join(root, feed.table)
        try:
            t = spark.read.parquet(path)
        except AnalysisException:
            continue
        parts.append(t.groupBy(F.col("month").cast("string").alias("month"))
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(feed.name).alias("feed"), "month", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_month(fact: DataFrame, path: str, month: str) -> None:
    """Replace one landing month's partition of a multi-month fact table, also by no rows."""
    fact.write.mode("overwrite").parquet(path_join(path, f"month={month}"))

