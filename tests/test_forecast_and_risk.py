"""Forecasts, ranks and effects against hand-written or brute-force results. All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kpiforge.operators.contributions import rate_change_effects
from kpiforge.operators.forecast import forecast_errors, seasonal_forecast
from kpiforge.operators.ranking import exact_tiles


def day(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def series(spark, values):
    """{entity: {month number: value}} as a table."""
    return spark.createDataFrame([(e, day(i), float(v)) for e, own in values.items() for i, v in own.items()], "e string, m date, v double")


SEASON = [1.3, 1.2, 1.1, 1.0, 0.9, 0.8, 0.7, 0.8, 0.9, 1.0, 1.1, 1.2]


def test_forecasts_start_at_the_newest_month_and_skip_the_silent(spark):
    months = range(60)
    values = {
        "steady": {i: 100 * SEASON[i % 12] for i in months},
        "gaps": {i: 10 * SEASON[i % 12] for i in months if i % 5 or i < 40},
        "late": {i: 50 * SEASON[i % 12] for i in months if i < 58},     # its last two returns are missing
        "closed": {i: 70 * SEASON[i % 12] for i in months if i < 50},
    }
    rows = seasonal_forecast(series(spark, values), "e", "m", "v").collect()
    assert {r.e for r in rows} == {"steady", "gaps", "late"}
    assert {(r.base_month, r.forecast_month, r.horizon) for r in rows} == {(day(59), day(59 + h), h) for h in (1, 2, 3)}
    for r in rows:
        truth = {"steady": 100, "gaps": 10, "late": 50}[r.e] * SEASON[r.forecast_month.month - 1]
        assert r.forecast == pytest.approx(truth, rel=0.08)
    assert {r.e: r.history_months for r in rows} == {"steady": 12, "gaps": 10, "late": 10}


def test_a_forecast_knows_nothing_of_later_months(spark):
    rng = random.Random(1)
    values = {f"e{k}": {i: rng.uniform(50, 150) for i in range(40)} for k in range(5)}
    at = lambda last: {(r.e, r.horizon): r.forecast for r in seasonal_forecast(series(spark, {e: {i: v for i, v in own.items() if i <= last} for e, own in values.items()}), "e", "m", "v", bases=[day(30)]).collect()}
    assert at(39) == pytest.approx(at(30))


def test_errors_are_those_of_forecasts_made_at_the_time(spark):
    rng = random.Random(2)
    values = {f"e{k}": {i: rng.uniform(90, 110) * (k + 1) * SEASON[i % 12] for i in range(50) if rng.random() < 0.9} for k in range(6)}
    newest = max(max(own) for own in values.values())
    table, expected = series(spark, values), defaultdict(list)
    for h in (1, 2, 3):
        for target in (newest - 1, newest):
            made = {r.e: r.forecast for r in seasonal_forecast(table, "e", "m", "v", h, [day(target - h)]).where(F.col("horizon") == h).collect()}
            for e, own in values.items():
                if {target, target - h, target - 12} <= own.keys():
                    expected[h].append((own[target], abs(made[e] - own[target]), abs(own[target - 12] - own[target])))
    found = {r.horizon: tuple(r)[1:] for r in forecast_errors(table, "e", "m", "v", targets=2).collect()}
    assert found == {h: (len(cases), *(pytest.approx(sum(c) / len(c)) for c in zip(*cases))) for h, cases in expected.items()}
    assert forecast_errors(table.limit(0), "e", "m", "v").count() == 0


@pytest.mark.parametrize("n", [0, 1, 7, 10, 23, 1000])
def test_tiles_are_exact(spark, n):
    rng = random.Random(n)
    rows = [(i, rng.choice([rng.random(), 0.5])) for i in range(n)]
    found = exact_tiles(spark.createDataFrame(rows, "i int, x double").repartition(5), "x", 10).collect()
    members = defaultdict(list)
    for r in found:
        members[r.tile].append(r.x)
    sizes = [n // 10 + (k < n % 10) for k in range(10)]
    assert [len(members[k + 1]) for k in range(10)] == sizes
    assert [x for k in range(10) for x in sorted(members[k + 1])] == sorted(x for _, x in rows)


def test_effects_add_up_to_the_change(spark):
    rows = [("a", 0, 90, 100), ("b", 0, 30, 50), ("gone", 0, 10, 10), ("a", 12, 80, 100), ("b", 12, 45, 50), ("new", 12, 5, 50), ("a", 13, 1, 2)]
    parts = spark.createDataFrame([(m, day(i), float(v), float(w)) for m, i, v, w in rows], "trust string, m date, v double, w double")
    found = {r.trust: r for r in rate_change_effects(parts, "trust", "m", "v", "w").collect()}
    assert set(found) == {"a", "b", "gone", "new"} and {r.m for r in found.values()} == {day(12)}
    before, now = 130 / 160 * 100, 130 / 200 * 100
    assert sum(r.performance_effect + r.mix_effect for r in found.values()) == pytest.approx(now - before)
    assert found["a"].performance_effect == pytest.approx(-10 * (100 / 200 + 100 / 160) / 2)
    assert found["new"].mix_effect == pytest.approx(50 / 200 * (10 - (before + now) / 2))
    assert (found["new"].performance_effect, found["gone"].performance_effect) == (0, 0)
