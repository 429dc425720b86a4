"""The edge-case feeds: every trap of the cleaning, load, mart and measures
in a handful of rows. The rows are made up for the test."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from kpiforge.operators import measures as M
from kpiforge.plans import hospital as H
from kpiforge.sources.files import csv_scan
from kpiforge.sources.versions import read_current

MONTHLY = """ Period ,Trust Code,Trust  Name,A&E Type,Total Attendances,Seen Within 4hrs,Emergency Admissions
2022-01,AAA,Alpha,Type 1,1000,950,200
2022-01,AAA,Alpha,Type 1,1000,950,200
2022-02, aaa , Alpha ,Type 1,1000,850,250
2022-02,AAA,Alpha,Type 1,1000,850,250
2022-04,AAA,Alpha,Type 1,32,1,-5
2022-07,AAA,Alpha,Type 1,100,oops,10
2023-01,AAA,Alpha,Type 1,100,120,NA
2022-01,BBB,"Beta, St Mary's",Type 1,10000,9499,1800
2022-12,CCC,Gamma,Type 1,100,80,30
,AAA,Alpha,Type 1,10,9,1
2022-03,NA,Nobody,Type 1,10,9,1
2022-03,AAA,Alpha,Type 1,0,0,0
2022-03,BBB,Beta,Type 1,-7,1,1
2022-03,CCC,Gamma,Type 1,"1,200",1000,100
"""

QUARTERLY = """Quarter,Trust Code,Trust Name,Beds Available,Beds Occupied
2022Q1,AAA,Alpha,100,92
2022Q1,AAA,Alpha,100,92
2022Q2,AAA,Alpha,0,0
2022Q3,AAA,Alpha,100,
2022Q4,aaa,Alpha,200,170
2022Q1,BBB,Beta,10000,8499
2022Q1,BBB,Beta,10000,9201
2022Q1,DDD,Delta,50,25
,AAA,Alpha,10,5
"""

D = Decimal
EXPECTED_MART = sorted([
    (dt.date(2023, 1, 1), "AAA", D("120.00"), False, None, "Green", 200, 170, D("85.00"), False, "Moderate risk", False),
    (dt.date(2022, 12, 1), "CCC", D("80.00"), True, D("30.00"), "Red", None, None, None, None, None, False),
    (dt.date(2022, 7, 1), "AAA", None, False, D("10.00"), "Red", 100, None, None, False, "High risk", True),
    (dt.date(2022, 4, 1), "AAA", D("3.12"), True, D("0.00"), "Red", 200, 170, D("85.00"), False, "Moderate risk", False),
    (dt.date(2022, 2, 1), "AAA", D("85.00"), True, D("25.00"), "Amber", 100, 92, D("92.00"), False, "High risk", True),
    (dt.date(2022, 2, 1), "AAA", D("85.00"), True, D("25.00"), "Amber", 100, 92, D("92.00"), False, "High risk", True),
    (dt.date(2022, 1, 1), "AAA", D("95.00"), False, D("20.00"), "Green", 100, 92, D("92.00"), False, "High risk", True),
    (dt.date(2022, 1, 1), "BBB", D("94.99"), True, D("18.00"), "Amber", 10000, 8499, D("84.99"), False, "Low risk", True),
    (dt.date(2022, 1, 1), "BBB", D("94.99"), True, D("18.00"), "Amber", 10000, 9201, D("92.01"), True, "High risk", True),
], key=repr)

SELECTED = ["reporting_month", "trust_code", "compliance_rate_pct", "below_95_target", "admission_rate_pct",
            "performance_band", "beds_available", "beds_occupied", "occupancy_rate_pct", "high_occupancy",
            "occupancy_risk_band", "beds_data_available"]


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("edge")
    for name, text in (("monthly.csv", MONTHLY), ("quarterly.csv", QUARTERLY)):
        (base / name).write_text(text)
    activity = csv_scan(spark, str(base / "monthly.csv"), na_values=None)
    capacity = csv_scan(spark, str(base / "quarterly.csv"), na_values=None)
    clean_root, table_root = str(base / "clean"), str(base / "tables")
    loaded = H.refresh(spark, activity, capacity, clean_root, table_root).collect()
    mart = H.build_mart(spark, table_root)
    stg_ae, stg_beds = H.publish_staging(spark)
    return {"activity": activity, "capacity": capacity, "loaded": loaded, "mart": mart,
            "stg_ae": stg_ae, "stg_beds": stg_beds, "clean_root": clean_root}


def test_row_funnel(edge):
    counts = {r.table_name: (r.rows_loaded, r.rows_stored) for r in edge["loaded"]}
    assert counts == {"raw.ae_attendances": (8, 8), "raw.bed_occupancy": (6, 6)}


def test_mart_rows(edge):
    got = sorted((tuple(r) for r in edge["mart"].select(*SELECTED).collect()), key=repr)
    assert got == EXPECTED_MART


def test_report_order(edge):
    rows = M.report_order(edge["mart"]).select("reporting_month", "trust_name").collect()
    months = [r.reporting_month for r in rows]
    assert months == sorted(months, reverse=True)


def test_null_profile_and_leftover_duplicates(spark, edge):
    ae = read_current(spark, os.path.join(edge["clean_root"], "ae_attendances"))
    beds = read_current(spark, os.path.join(edge["clean_root"], "bed_occupancy"))
    prof = {(m, c): v for _, m, c, v in H.cleaning_profile("ae_attendances", edge["activity"], ae)}
    for col in ("seen_within_4hrs", "emergency_admissions", "compliance_rate_pct", "admission_rate_pct"):
        assert prof[("nulls", col)] == 1
    assert prof[("leftover_duplicates", None)] == 1
    assert prof[("rows_in", None)] == 14 and prof[("rows_out", None)] == 8
    bprof = {(m, c): v for _, m, c, v in H.cleaning_profile("bed_occupancy", edge["capacity"], beds)}
    assert bprof[("nulls", "beds_occupied")] == 1 and bprof[("nulls", "occupancy_rate_pct")] == 1
    assert bprof[("leftover_duplicates", None)] == 0


def test_cards(edge):
    card = M.cards(edge["mart"]).first()
    assert card.avg_compliance == pytest.approx(82.2625)
    assert (card.below_target_count, card.high_occupancy_count, card.total_attendances) == (6, 1, 23332)
    assert card.avg_occupancy == pytest.approx(89.0)


def test_mom_change_across_a_missing_month(edge):
    overall = M.mom_change(edge["mart"]).first()
    assert overall.pct_change == pytest.approx(50.0)
    alpha = M.mom_change(M.slice_rows(edge["mart"], {"trust_name": ["Alpha"]})).first()
    assert alpha.pct_change is None


def test_quality_suite_flags_exactly_four_checks(edge):
    results = H.quality_suite(edge["stg_ae"], edge["stg_beds"], edge["mart"], dt.date(2027, 1, 9)).collect()
    assert len(results) == 21
    failing = {r.check_name: r.failures for r in results if not r.passed}
    assert failing == {"S:not_null:compliance_rate_pct": 1, "C:not_null:occupancy_rate_pct": 1,
                       "M:not_null:compliance_rate_pct": 1, "M:range:compliance_rate_pct": 1}


def test_blank_count_measures(spark, edge):
    none_high = M.cards(edge["mart"].where("trust_code = 'CCC'")).first()
    assert none_high.high_occupancy_count is None


def test_every_kind_of_check_can_fail(spark):
    from kpiforge.operators.quality import Check, run_checks

    # Made-up rows: two unknown bands (one repeated), a NULL band, a repeated id.
    df = spark.createDataFrame(
        [(1, "Green", 50.0, dt.date(2024, 1, 1)), (1, "Purple", 101.0, dt.date(2030, 1, 1)),
         (2, "Purple", -1.0, dt.date(2024, 1, 1)), (3, "Blue", None, None), (None, None, 10.0, dt.date(2024, 1, 1))],
        "id int, band string, rate double, month date")
    suite = [Check("T", "unique", "id"), Check("T", "not_null", "id"),
             Check("T", "accepted", "band", ("Green", "Amber", "Red")),
             Check("T", "range", "rate", low=0, high=100), Check("T", "future", "month")]
    got = {r.check_name: (r.failures, r.passed) for r in run_checks({"T": df}, suite, dt.date(2027, 1, 9)).collect()}
    assert got == {"T:unique:id": (1, False), "T:not_null:id": (1, False), "T:accepted:band": (2, False),
                   "T:range:rate": (2, False), "T:future:month": (1, False)}
