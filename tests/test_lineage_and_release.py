"""The mart's lineage and its checked release, by the laws that tie them to the mart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.plans import hospital as H
from kpiforge.plans import reports as R
from kpiforge.plans.lineage import mart_lineage
from kpiforge.session import dataset_workspace
from kpiforge.sources.versions import read_current


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_named_lines_give_the_mart(spark, data_root, scale):
    feeds = f"{data_root}/{scale}"
    mart = R.kpi_mart(spark, feeds)
    lineage = mart_lineage(spark, feeds)
    whole = lambda c: F.round(c).cast("int").alias(c)
    lines = H.activity_rules(H.with_missing_as_null(H.landed(spark, feeds, H.ACTIVITY_SOURCE), H.ACTIVITY_COLUMNS)).select(
        F.col("submission_id").alias("activity_submission_id"), F.col("line_no").alias("activity_line_no"),
        "trust_name", "site_code", "ae_type", *map(whole, H.ACTIVITY_COUNTS))
    beds = H.capacity_rules(H.with_missing_as_null(H.landed(spark, feeds, H.CAPACITY_SOURCE), H.CAPACITY_COLUMNS)).select(
        F.col("submission_id").alias("bed_submission_id"), F.col("line_no").alias("bed_line_no"), *map(whole, H.CAPACITY_COUNTS))
    columns = ["reporting_month", "trust_code", "trust_name", "site_code", "ae_type", *H.ACTIVITY_COUNTS, *H.CAPACITY_COUNTS, "exact"]
    # Copies of a line have the same ids in the landed tables.
    rebuilt = lineage.withColumn("exact", F.col("bed_match") == "exact") \
        .join(lines.dropDuplicates(["activity_submission_id", "activity_line_no"]), ["activity_submission_id", "activity_line_no"]) \
        .join(beds.dropDuplicates(["bed_submission_id", "bed_line_no"]), ["bed_submission_id", "bed_line_no"], "left").select(*columns)
    expected = mart.withColumn("exact", F.col("beds_data_available")).select(*columns)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert lineage.where("activity_file is null or (bed_match = 'none') <> (bed_line_no is null)").count() == 0


def test_released_and_held_rows_are_the_mart(spark, data_root):
    feeds = f"{data_root}/odd"
    released = R.release_checked_mart(spark, feeds)
    held = read_current(spark, f"{dataset_workspace(spark, feeds)}/held_mart_rows")
    mart = R.kpi_mart(spark, feeds)
    assert released.count() + held.count() == mart.count() and held.count() > 0
    assert held.where(F.size("failed_checks") == 0).count() == 0


def test_held_rows_name_all_their_failures(spark, scratch):
    # Made-up rows: a sound one, one without a bed band, and one that fails four checks.
    row = {"reporting_month": dt.date(2024, 1, 1), "trust_code": "T1", "total_attendances": 1, "compliance_rate_pct": 50, "performance_band": "Red", "occupancy_risk_band": "Low risk"}
    bad = row | {"reporting_month": dt.date(2030, 1, 1), "trust_code": None, "compliance_rate_pct": 120, "performance_band": "Blue"}
    rows = [row, row | {"occupancy_risk_band": None}, bad]
    kinds = "reporting_month date, trust_code string, total_attendances int, compliance_rate_pct int, performance_band string, occupancy_risk_band string"
    mart = spark.createDataFrame([tuple(r[c.split()[0]] for c in kinds.split(", ")) for r in rows], kinds)
    released = H.release_checked(spark, mart, f"{scratch}/tables", f"{scratch}/held", dt.date(2027, 1, 9))
    assert released.count() == 2
    (held,) = read_current(spark, f"{scratch}/held").collect()
    assert held.failed_checks == ["M:not_null:trust_code", "M:accepted:performance_band", "M:range:compliance_rate_pct", "M:future:reporting_month"]
    H.release_checked(spark, mart.limit(0), f"{scratch}/tables", f"{scratch}/held", dt.date(2027, 1, 9))
    assert released.count() == 2
