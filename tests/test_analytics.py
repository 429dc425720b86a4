"""Queries without a reference SQL, checked against brute-force versions,
their stated laws, or held-out accuracy."""

import bisect
import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kpiforge.operators.sampling import stratified_sample
from kpiforge.plans import pipeline as P
from kpiforge.plans import reports as R


@pytest.fixture(scope="module")
def staged(spark, sf001):
    stg_ae, stg_beds = P.staging(spark, sf001)
    return stg_ae.collect(), stg_beds.collect()


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    rows = [("a", 1, None)] * 25_000 + [("a", None, 1), ("a", 2, 2), ("b", 1, None), ("b", 1, None), (None, 3, 3)]
    table = spark.createDataFrame(rows, "band string, x int, y int")
    assert Counter(map(tuple, stratified_sample(table, "band", 30_000, 7).collect())) == Counter(rows)
    few = Counter(map(tuple, stratified_sample(table, "band", 20, 7).collect()))
    assert Counter(band for band, *_ in few.elements()) == {"a": 20, "b": 2, None: 1}
    assert few[("a", 1, None)] >= 18


def lower_median(xs):
    xs = sorted(xs)
    return xs[(len(xs) - 1) // 2]


def test_forecast_beats_naive_on_held_out_months(spark, sf001):
    cutoff = dt.date(2026, 7, 1)
    tm = R.trust_months(P.staging(spark, sf001)[0])
    history = tm.where(F.col("reporting_month") < F.lit(cutoff))
    actual = {(r.trust_code, r.reporting_month): r.total_attendances
              for r in tm.where(F.col("reporting_month").between(cutoff, dt.date(2026, 9, 1))).collect()}
    from kpiforge.operators.forecast import seasonal_forecast
    fc = seasonal_forecast(history, "trust_code", "reporting_month", "total_attendances", 3).collect()
    last = {(r.trust_code): r.total_attendances for r in history.where(F.col("reporting_month") == F.lit(dt.date(2026, 6, 1))).collect()}
    err_model = err_naive = 0.0
    n = 0
    for r in fc:
        key = (r.trust_code, r.forecast_month)
        if key in actual and r.trust_code in last and actual[key]:
            err_model += abs(r.forecast - actual[key]) / actual[key]
            err_naive += abs(last[r.trust_code] - actual[key]) / actual[key]
            n += 1
    assert n > 20
    assert err_model / n < err_naive / n
