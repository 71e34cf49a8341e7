"""Tables stored along a curve through several columns."""

import os

from pyspark.sql import functions as F

from tripyard.feeds import YELLOW
from tripyard.operators.clustering import admitting_share, value_ranges
from tripyard.operators.cleaning import facts_of_all_months
from tripyard.plans import catalog
from tripyard.sources.tables import RawTables


def test_share_of_files(spark):
    rows = spark.createDataFrame([(0, 1, 5), (0, 3, None), (1, 3, 7), (1, None, 9), (2, None, None)], "file int, a int, b int")
    ranges = value_ranges(rows, F.col("file"), {"a": F.col("a"), "b": F.col("b")})
    assert sorted(map(str, ranges[0])) == ["(1, 3)", "(3, 3)", "(None, None)"]
    assert abs(admitting_share(rows, [F.col("a")], ranges[:1]) - (1 + 2 + 2) / 9) < 1e-9
    assert abs(admitting_share(rows, [F.col("a"), F.col("b")], ranges) - (1 + 1) / 6) < 1e-9


def test_questions_read_few_files(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = {r.question: r for r in catalog.route_clustered_facts(spark, folder, tmp_dir, database="tripyard_test_routes").collect()}
    fact = facts_of_all_months(RawTables(spark, folder).feed(YELLOW, keep_source_file=True), YELLOW).drop("month")
    stored = spark.table(f"tripyard_test_routes.{catalog.CLUSTERED_TABLE}")
    assert {r.stored_rows for r in found.values()} == {fact.count()} and stored.exceptAll(fact).isEmpty()
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) >= 64 and 32 * max(sizes) <= sum(sizes)
    assert all(found[q].share_after <= most for q, most in (("pickup_zone", 0.6), ("dropoff_zone", 0.6), ("day", 0.6), ("route_day", 0.15)))
    assert all(found[q].share_before > 0.9 for q in ("pickup_zone", "dropoff_zone"))
