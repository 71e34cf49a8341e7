"""Replacing tables without leftovers, managed and external tables, and column types. Rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from tripyard.feeds import FHV
from tripyard.plans import catalog
from tripyard.plans.column_types import column_types
from tripyard.warehouse.tables import TableReplacer


def test_each_load_leaves_one_version(spark, data_dir, tmp_dir):
    small = os.path.join(data_dir, "sf0.001")
    rows = catalog.fact_table_replacement(spark, small, tmp_dir, "tripyard_test_replace").collect()
    assert len(rows) == 12 and [(r.table_name, r.month) for r in rows][:2] == [("YellowTaxiTripData", "201810"), ("YellowTaxiTripData", "201811")]
    for r in rows:
        feed = next(f for f in catalog.FEEDS.values() if f.table == r.table_name)
        assert r.row_count == r.stored_rows == catalog.month_fact(spark, small, feed, r.month).count()


def test_a_failed_load_changes_nothing(spark, tmp_dir):
    replacer = TableReplacer(spark, tmp_dir, "tripyard_test_failed")
    replacer.replace(spark.range(5), "numbers")
    with pytest.raises(Exception, match="no luck"):
        replacer.replace(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("no luck")).cast("long")).otherwise(F.col("id")).alias("id")), "numbers")
    assert spark.table("tripyard_test_failed.numbers").count() == replacer.stored_rows("numbers") == 5
    replacer.replace(spark.range(0), "numbers")
    assert spark.table("tripyard_test_failed.numbers").count() == replacer.stored_rows("numbers") == 0
    replacer.replace(spark.range(3).withColumn("more", F.lit("x")), "numbers")
    assert spark.table("tripyard_test_failed.numbers").columns == ["id", "more"]
    assert replacer.stored_rows("numbers") == 3 and len(os.listdir(os.path.join(tmp_dir, "numbers"))) == 1


def test_managed_and_external_tables(spark, tmp_dir):
    for n in (7, 4):
        found = catalog.managed_and_external_tables(spark, spark.range(n), f"{tmp_dir}/{n}", "tripyard_test_kinds").collect()
        assert [tuple(r) for r in found] == [("YellowDataManaged", "MANAGED", n, 0), ("YellowDataTabla", "EXTERNAL", n, n)]


def test_column_types(spark):
    cells = {
        "Pickup_DateTime": (["2018-12-01 00:00:00", None, ""], "timestamp", 0),
        "DropOff_datetime": (["2018-12-01 00:00:00", "2018-13-01 00:00:00", "2018-12-01"], "string", 2),
        "PUlocationID": (["1", "-2147483648", "N/A"], "string", 1),
        "DOlocationID": (["1", "2147483648", "1.5"], "double", 2),
        "SR_Flag": ([None, "", None], None, 0),
        "Dispatching_base_number": (["1", "+2", "0003"], "int", 0),
        "Dispatching_base_num": (["1e5", ".5", "7."], "double", 0),
    }
    rows = [("a.csv", *(cells[c][0][i] for c in FHV.columns)) for i in range(3)] + [("b.csv", *["x"] * 7)] * 2
    df = spark.createDataFrame(rows, "source_file string, " + ", ".join(f"{c} string" for c in FHV.columns)).repartition(4)
    found = {(r.file_name, r.column_name): (r.inferred_type, r.misfits) for r in column_types(df, FHV).collect()}
    assert {c: found["a.csv", c] for c in FHV.columns} == {c: (kind, misfits) for c, (_, kind, misfits) in cells.items()}
    assert found["b.csv", "SR_Flag"] == ("string", 2) and found["b.csv", "Dispatching_base_num"] == ("string", 0)
