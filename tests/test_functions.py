"""Column expressions on small rows built here, including odd ones."""

import datetime as dt

import pytest

from kpiforge.functions import (
    band_status,
    clip_lower,
    coerce_numeric,
    flag_above,
    flag_below,
    normalize_text,
    null_if_missing,
    parse_month,
    parse_quarter,
    pct_change,
    performance_band,
    rate_pct,
    risk_band,
    utc_date,
)
from kpiforge.operators.cleaning import normalize_header


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("num,den,expected", [
    (1, 32, 3.12),       # a plain round(2) gives 3.13
    (23, 4000, 0.57),    # bround(2) gives 0.58
    (23, 160, 14.37),    # scaling by 10000 at once gives 14.38
    (120, 100, 120.0),   # not capped at 100
    (0, 5, 0.0),
])
def test_rate_pct_rounds_like_a_scaled_double(spark, num, den, expected):
    got = spark.createDataFrame([(float(num), float(den))], "n double, d double").select(
        rate_pct("n", "d").alias("r")).first()["r"]
    assert got == expected


def test_rate_pct_null_and_zero_denominator(spark):
    rows = spark.createDataFrame([(None, 5.0), (5.0, 0.0), (5.0, None)], "n double, d double").select(
        rate_pct("n", "d").alias("r")).collect()
    assert [r["r"] for r in rows] == [None, None, None]


@pytest.mark.parametrize("text,expected", [
    ("123", 123.0), ("-5", -5.0), ("+7", 7.0), ("3577.0", 3577.0), ("12.", 12.0),
    ("1,204", None), ("12k", None), ("oops", None), ("*", None), ("-", None), ("NaN", None),
    ("inf", None), ("0x1p3", None), ("12d", None), (" 12", None), (None, None),
])
def test_coerce_numeric(spark, text, expected):
    assert one(spark, coerce_numeric("v"), text) == expected


def test_clip_lower_keeps_null(spark):
    rows = spark.createDataFrame([(-3.0,), (None,), (4.0,)], "v double").select(clip_lower("v").alias("r")).collect()
    assert [r["r"] for r in rows] == [0.0, None, 4.0]


@pytest.mark.parametrize("label,expected", [
    ("2022-03", dt.date(2022, 3, 1)), ("2022-3", dt.date(2022, 3, 1)), ("2022-03-01", dt.date(2022, 3, 1)),
    ("2022-03-15", dt.date(2022, 3, 1)), (" 2021-12 ", dt.date(2021, 12, 1)), ("\t2021-12 ", dt.date(2021, 12, 1)),
    ("2120-05", dt.date(2120, 5, 1)), ("202203", None), ("2022-13", None), ("Jan 2022", None), ("2022Q1", None),
    (None, None),
])
def test_parse_month(spark, label, expected):
    assert one(spark, parse_month("v"), label) == expected


@pytest.mark.parametrize("label,expected", [
    ("2023Q2", dt.date(2023, 4, 1)), ("2023q2", dt.date(2023, 4, 1)), ("2023-Q2", dt.date(2023, 4, 1)),
    ("2023Q4", dt.date(2023, 10, 1)), ("2022Q5", None), ("2023 Q2", None), ("Q2 2023", None), (None, None),
])
def test_parse_quarter(spark, label, expected):
    assert one(spark, parse_quarter("v"), label) == expected


@pytest.mark.parametrize("text,upper,expected", [
    ("  t0001a\t", True, "T0001A"), (" T00000  ", True, "T00000"), ("\x1cName\x1f", False, "Name"),
    ("   ", True, ""), ("St Mary's  Trust ", False, "St Mary's  Trust"), ("​X", False, "​X"),
])
def test_normalize_text_strips_python_whitespace(spark, text, upper, expected):
    assert one(spark, normalize_text("v", upper=upper), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("NA", None), ("N/A", None), ("", None), ("#N/A N/A", None), ("-1.#QNAN", None), ("na", "na"),
    (" NA", " NA"), ("0", "0"), (None, None),
])
def test_missing_tokens_are_exact(spark, text, expected):
    assert one(spark, null_if_missing("v"), text) == expected


def test_bands_and_flags_at_boundaries(spark):
    df = spark.createDataFrame([(95.0,), (94.99,), (85.0,), (84.99,), (92.0,), (92.01,), (None,)], "v double")
    rows = df.select(
        performance_band("v").alias("pb"), risk_band("v").alias("rb"), flag_below("v", 95).alias("below"),
        flag_above("v", 92).alias("high"), band_status(risk_band("v")).alias("st")).collect()
    assert [r["pb"] for r in rows] == ["Green", "Amber", "Amber", "Red", "Amber", "Amber", "Red"]
    assert [r["rb"] for r in rows] == ["High risk", "High risk", "Moderate risk", "Low risk", "High risk",
                                       "High risk", "High risk"]
    assert [r["below"] for r in rows] == [False, True, True, True, True, True, False]
    assert [r["high"] for r in rows] == [True, True, False, False, False, True, False]
    assert rows[4]["st"] == "Red"


def test_pct_change_base_zero_or_null(spark):
    df = spark.createDataFrame([(120.0, 80.0), (1.0, 0.0), (1.0, None)], "c double, p double")
    assert [r["r"] for r in df.select(pct_change("c", "p").alias("r")).collect()] == [50.0, None, None]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2024, 3, 1, 2, 0, tzinfo=dt.timezone.utc)
        got = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date("t").alias("d")).first()["d"]
        assert got == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("raw,expected", [
    (" Period ", "period"), ("Trust  Name", "trust_name"), ("A&E Type", "ae_type"),
    ("Seen Within 4hrs", "seen_within_4hrs"),
])
def test_normalize_header(raw, expected):
    assert normalize_header(raw) == expected


def test_expressions_stay_in_codegen(spark):
    df = spark.createDataFrame([("2022-03", "12")], "p string, n string")
    plan = df.select(parse_month("p"), coerce_numeric("n"), normalize_text("p", True))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
