"""Tables and datasets that are replaced all at once: failed writes, readers of earlier rows, other sessions.
The rows are made up for the test."""

import datetime as dt
import os

import pytest

from kpiforge.plans import hospital as H
from kpiforge.sources import tables, versions

STAMP = dt.datetime(2027, 1, 9, 12, 0, tzinfo=dt.timezone.utc)
ACTIVITY = ("period string, trust_code string, trust_name string, site_code string, ae_type string, "
            "total_attendances string, seen_within_4hrs string, emergency_admissions string")
CAPACITY = "quarter string, trust_code string, trust_name string, beds_available string, beds_occupied string"


def feeds(spark, trusts, occupied="90"):
    activity = [("2024-01", t, "Alpha", None, "Type 1", "100", "90", "10") for t in trusts]
    beds = [("2024Q1", t, "Alpha", "100", occupied) for t in trusts]
    return spark.createDataFrame(activity, ACTIVITY), spark.createDataFrame(beds, CAPACITY)


def trusts(df):
    return sorted(r.trust_code for r in df.select("trust_code").collect())


def refresh(spark, scratch, *args, **kwargs):
    return H.refresh(spark, *feeds(spark, *args, **kwargs), os.path.join(scratch, "clean"), os.path.join(scratch, "tables"), STAMP)


def test_a_version_counts_only_once_it_is_current(spark, scratch):
    folder = os.path.join(scratch, "data")
    assert versions.current_version(spark, folder) is None
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, folder)
    first = versions.replace_rows(spark.range(3), folder, rows=3)
    with pytest.raises(versions.CountMismatch):
        versions.replace_rows(spark.range(5), folder, rows=6)
    assert versions.read_current(spark, folder).count() == 3
    assert versions.replace_rows(spark.range(7), folder).count() == 7
    assert (first.count(), versions.read_current(spark, folder).count()) == (3, 7)


def test_frames_of_earlier_loads_stay_readable(spark, scratch):
    refresh(spark, scratch, ["T00001"])
    table, staged = spark.table(H.AE_TABLE.name), H.publish_staging(spark)[0]
    mart = H.build_mart(spark, os.path.join(scratch, "tables"))
    refresh(spark, scratch, ["T00002", "T00003"])
    H.build_mart(spark, os.path.join(scratch, "tables"))
    assert trusts(table) == trusts(staged) == trusts(mart) == ["T00001"]
    assert trusts(spark.table(H.AE_TABLE.name)) == trusts(spark.table(H.MART_TABLE)) == ["T00002", "T00003"]


@pytest.mark.parametrize("fails", ["a refused load", "a short write"])
def test_a_failed_refresh_changes_neither_table(spark, scratch, monkeypatch, fails):
    refresh(spark, scratch, ["T00001"])
    occupied = "90"
    if fails == "a refused load":
        occupied = "999999999"  # a rate too large for its column, in the second table only
    else:
        write = versions.write_version

        def short(df, folder, rows=None):
            return write(df.limit(0) if folder.endswith("bed_occupancy") and rows is not None else df, folder, rows)

        monkeypatch.setattr(tables, "write_version", short)
    with pytest.raises(RuntimeError):
        refresh(spark, scratch, ["T00002"], occupied=occupied)
    assert trusts(spark.table(H.AE_TABLE.name)) == trusts(spark.table(H.BED_TABLE.name)) == ["T00001"]


def test_a_table_is_created_with_the_rows_it_had(spark, scratch):
    refresh(spark, scratch, ["T00001"])
    spark.sql(f"DROP TABLE {H.AE_TABLE.name}")  # as in a new session whose catalog knows no tables
    tables.create_tables(spark, [H.AE_TABLE], os.path.join(scratch, "tables"))
    assert trusts(spark.table(H.AE_TABLE.name)) == ["T00001"]


def test_loads_match_columns_by_name(spark, scratch):
    root = os.path.join(scratch, "tables")
    cleaned = H.clean_activity(feeds(spark, ["T00001"])[0])
    with pytest.raises(ValueError, match="surprise"):
        tables.full_refresh_load(cleaned.selectExpr("*", "1 AS surprise"), H.AE_TABLE, root, STAMP)
    tables.full_refresh_load(cleaned.drop("site_code", "admission_rate_pct"), H.AE_TABLE, root, STAMP)
    row = spark.table(H.AE_TABLE.name).first()
    assert (row.trust_code, row.site_code, row.admission_rate_pct) == ("T00001", None, None)
    with pytest.raises(tables.LoadRefused, match="not_null:trust_code"):
        tables.full_refresh_load(cleaned.drop("trust_code"), H.AE_TABLE, root, STAMP)


def test_other_sessions_read_published_models(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "tables")
    refresh(spark, scratch, ["T00001", "T00002"])
    published = {r.model: (r.kind, r.rows) for r in H.publish_models(spark, root).collect()}
    names = ["staging.stg_ae_attendances", "staging.stg_bed_occupancy", "marts.kpi_mart"]
    assert published == dict(zip(names, [("view", 2), ("view", 2), ("table", 2)]))
    seen = lambda: [trusts(other.table(name)) for other in [spark.newSession()] for name in names]
    assert seen() == [["T00001", "T00002"]] * 3
    refresh(spark, scratch, ["T00003"])  # views follow the tables, the mart waits for its next run
    assert seen() == [["T00003"], ["T00003"], ["T00001", "T00002"]]
    monkeypatch.setattr(H, "kpi_mart", lambda *views: spark.sql("SELECT raise_error('stopped') AS trust_code"))
    with pytest.raises(Exception, match="stopped"):
        H.publish_models(spark, root)
    assert seen() == [["T00003"], ["T00003"], ["T00001", "T00002"]]
    monkeypatch.undo()
    H.publish_models(spark, root)
    assert seen() == [["T00003"]] * 3


def test_published_bands_are_those_of_the_band_functions(spark, scratch):
    from kpiforge.functions import performance_band, risk_band

    rates = spark.createDataFrame([(str(x),) for x in (None, 0, 84.99, 85, 91.99, 92, 94.99, 95, 100)], "rate string").selectExpr("try_cast(rate AS decimal(6,2)) rate")
    row = lambda c, spec: {x.name: f"CAST(NULL AS {x.spark_type}) AS {x.name}" for x in spec.columns} | {c: f"rate AS {c}"}
    ae = rates.selectExpr(*(row("compliance_rate_pct", H.AE_TABLE) | {"total_attendances": "1 AS total_attendances"}).values())
    beds = rates.selectExpr(*(row("occupancy_rate_pct", H.BED_TABLE) | {"beds_available": "1 AS beds_available"}).values())
    assert H.stage_activity(ae).where(performance_band("compliance_rate_pct", *H.PERFORMANCE_CUTS) != H.F.col("performance_band")).count() == 0
    assert H.stage_capacity(beds).where(risk_band("occupancy_rate_pct", *H.RISK_CUTS) != H.F.col("occupancy_risk_band")).count() == 0
