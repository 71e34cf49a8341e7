"""Warehouse behaviour: save modes, table lifetime, views, month upserts and refreshes.

Landing files written here hold made-up trips.
"""

import os

import pytest
from pyspark.sql import functions as F

from tripyard.feeds import FHV, GREEN, YELLOW
from tripyard.plans import catalog, facts, refresh
from tripyard.plans.reports import fact_rows


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_save_mode_sequence(spark, small):
    n = fact_rows(YELLOW)(spark, small).count()
    got = [(r.step, r.mode, r.outcome, r.row_count) for r in catalog.save_mode_sequence(spark, small).collect()]
    assert got == [(1, "overwrite", "ok", n), (2, "append", "ok", 2 * n), (3, "ignore", "ok", 2 * n),
                   (4, "errorifexists", "error", 2 * n), (5, "overwrite", "ok", n)]


def test_drop_and_register(spark, small):
    n = fact_rows(YELLOW)(spark, small).count()
    got = [(r.stage, r.listed, r.row_count) for r in catalog.drop_and_register_table(spark, small).collect()]
    assert got == [("saved", True, n), ("dropped", False, None), ("registered", True, n)]


def test_export_readback(spark, small):
    rows = {r.form: (r.row_count, r.same_rows) for r in catalog.export_readback_counts(spark, small).collect()}
    n = fact_rows(YELLOW)(spark, small).count()
    assert rows == {"csv": (n, True), "parquet": (n, True), "table": (n, True)}


def test_global_view_visible_from_other_session(spark, small):
    rows = catalog.report_global_view(spark, small).collect()
    assert len(rows) > 0
    other = spark.newSession()
    assert not other.catalog.tableExists("LocalTaxiTripData")
    assert spark.catalog.tableExists("LocalTaxiTripData")


def test_month_upsert_is_idempotent(spark, small, tmp_dir):
    once = catalog.fact_month_upsert(spark, small, [("fhv", "201812"), ("fhv", "201811")], root=tmp_dir)
    first = {(r.feed, r.month): r.row_count for r in once.collect()}
    again = catalog.fact_month_upsert(spark, small, [("fhv", "201812")], root=tmp_dir)
    assert {(r.feed, r.month): r.row_count for r in again.collect()} == first
    assert first[("fhv", "201812")] == fact_rows(FHV)(spark, small).count()


def _write_landing(root, month, day):
    ts = f"{month[:4]}-{month[4:]}-{day:02d} 10:00:00"
    te = f"{month[:4]}-{month[4:]}-{day:02d} 10:05:00"
    files = {
        f"YellowTaxiTripData_{month}.csv": ",".join(YELLOW.columns) + "\n"
        + f"1,{ts},{te},1,1.5,1,N,1,2,1,5,0,0,0,0,0,5\n" * 2,
        f"GreenTaxiTripData_{month}.csv": "\t".join(GREEN.columns) + "\n"
        + "\t".join(["2", ts, te, "N", "1", "1", "2", "1", "1.0", "5", "0", "0", "0", "0", "", "0", "5", "1", "1"]) + "\n",
        f"FHVTaxiTripData_{month}_01.csv": ",".join(FHV.columns) + "\n" + f"{ts},{te},1,2,1,B000001,\n",
        f"FHVTaxiTripData_{month}_02.csv": ",".join(FHV.columns) + "\n" + f"{ts},{te},1,2,,B000002,B1\n",
    }
    for name, body in files.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write(body)


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_refresh_replaces_months_and_resumes(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    _write_landing(landing, "201811", 5)
    _write_landing(landing, "201812", 6)
    loc = os.path.join(tmp_dir, "wh")
    db = "tripyard_test_refresh"
    expected = {"FhvTaxiTripData": 2, "GreenTaxiTripData": 1, "YellowTaxiTripData": 1,
                "TaxiTripDataConsolidated": 2}
    assert _counts(refresh.monthly_refresh(spark, landing, loc, "201811", db)) == expected
    assert _counts(refresh.monthly_refresh(spark, landing, loc, "201812", db)) == expected
    assert spark.table(f"{db}.YellowTaxiTripData").filter(F.col("TripMonth") != 12).count() == 0
    # Stop after the FHV step of 201811, then resume: nothing of 201812 may remain.
    refresh.run_fact_step(spark, FHV, landing, loc, "201811", db)
    assert _counts(refresh.resume_monthly_refresh(spark, landing, loc, "201811", db)) == expected
    for t in ("FhvTaxiTripData", "GreenTaxiTripData", "YellowTaxiTripData"):
        assert spark.table(f"{db}.{t}").filter(F.col("TripMonth") != 11).count() == 0
    # Nothing is left to resume, so a second one reads the files again, changed ones too.
    assert _counts(refresh.resume_monthly_refresh(spark, landing, loc, "201811", db)) == expected
    os.remove(os.path.join(landing, "YellowTaxiTripData_201811.csv"))
    with open(os.path.join(landing, "YellowTaxiTripData_201811.csv"), "w") as f:
        f.write(",".join(YELLOW.columns) + "\n")
    assert _counts(refresh.resume_monthly_refresh(spark, landing, loc, "201811", db))["YellowTaxiTripData"] == 0


def test_dim_bases_keeps_every_record(spark, small, tmp_dir):
    path = os.path.join(tmp_dir, "bases.json")
    # The listing is one JSON array document.
    spark.read.parquet(os.path.join(small, "fhv_bases.parquet")).select(
        F.to_json(F.struct("*")).alias("j")
    ).agg(F.concat(F.lit("["), F.concat_ws(",\n", F.collect_list("j")), F.lit("]")).alias("value")).write.text(path)
    dim = facts.flatten_bases(facts.read_bases(spark, path))
    assert dim.count() == spark.read.parquet(os.path.join(small, "fhv_bases.parquet")).count()
    assert len(dim.columns) == 13


def test_exports_are_compared_in_one_pass(spark):
    """Repeats count, nulls are equal, and the rows are read once for all copies."""
    read, schema = spark.sparkContext.accumulator(0), "a int, b double, c string"
    rows = [(1, 0.5, "x"), (1, 0.5, "x"), (None, None, None), (2, float("nan"), "")]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(lambda r: (read.add(1), r)[1]), schema)
    copies = [rows[::-1], rows[1:], [*rows, rows[2]], [*rows[:3], (2, float("nan"), None)], []]
    assert catalog._same_rows(df, *(spark.createDataFrame(c, schema) for c in copies)) == [True, False, False, False, False]
    assert read.value == len(rows)
    assert catalog._same_rows(df.limit(0), df.limit(0)) == [True]
