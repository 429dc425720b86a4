"""Seasonal forecasts of a monthly series per entity.

A forecast made at the end of a *base* month knows that month and all before
it. It has two parts:

- ``seasonal_index``: how a calendar month compares with the year that ends with
  it, over all entities that have been reporting for a year, as a mean over the
  years. Few years pull it towards 1.
- ``level``: the entity's values in the twelve months up to the base, with
  their season taken out. Missing months don't lower it.

The forecast is the level times the target month's index. Seasons are computed
per month of the calendar, a table that doesn't grow with the entities; levels
are one aggregate per entity and base.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.periods import month_index

YEAR = 12


def seasonal_indexes(series: DataFrame, entity: str, month: str, value: str, bases: Sequence[dt.date]) -> DataFrame:
    """(base_month, seasons): for each base month a map from calendar month to its index, known by then."""
    by_month = Window.partitionBy(entity).orderBy(month_index(month))
    # Each entity is compared with itself, so it doesn't matter who reports in a month.
    usual = F.avg(value).over(by_month.rangeBetween(1 - YEAR, 0))
    a_year_ago = F.min(month_index(month)).over(Window.partitionBy(entity)) <= month_index(month) - (YEAR - 1)
    compared = series.withColumn("_usual", usual).withColumn("_known", a_year_ago).where("_known")
    ratio = compared.groupBy(month).agg((F.sum(value) / F.sum("_usual")).alias("_ratio")).where("_ratio is not null")
    known = ratio.withColumn("base_month", F.explode(F.array(*map(F.lit, bases)))).where(F.col(month) <= F.col("base_month"))
    index = (F.sum("_ratio") + 1) / (F.count("_ratio") + 1)
    indexes = known.groupBy("base_month", F.month(month).alias("_of")).agg(index.alias("_index"))
    return indexes.groupBy("base_month").agg(F.map_from_entries(F.collect_list(F.struct("_of", "_index"))).alias("seasons"))


def seasonal_forecast(series: DataFrame, entity: str, month: str, value: str, horizon: int = 3,
                      bases: Sequence[dt.date] | None = None, silent_months: int = 6) -> DataFrame:
    """(entity, base_month, forecast_month, horizon, forecast, level,
    seasonal_index, history_months) for 1 to ``horizon`` months after each base.

    ``bases`` defaults to the newest month of the whole series. An entity without
    a value in the ``silent_months`` months up to a base has stopped reporting
    and gets no forecast there. ``history_months`` counts its values in the
    twelve months behind the level.
    """
    known = series.select(entity, month, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & F.col(month).isNotNull())
    if bases is None:
        newest = known.agg(F.max(month)).first()[0]
        bases = [newest] if newest else [dt.date(1970, 1, 1)]
    seasons = F.broadcast(seasonal_indexes(known, entity, month, "_v", bases))  # one row per base
    age = month_index(F.col("base_month")) - month_index(F.col(month))
    season = lambda of: F.coalesce(F.element_at("seasons", F.month(of)), F.lit(1.0))
    recent = known.withColumn("base_month", F.explode(F.array(*map(F.lit, bases)))).where(age.between(0, YEAR - 1)).join(seasons, "base_month")
    levels = recent.groupBy(entity, "base_month").agg(
        (F.sum("_v") / F.sum(season(F.col(month)))).alias("level"), F.count(F.lit(1)).alias("history_months"), F.min(age).alias("_silent"))
    ahead = (levels.where(F.col("_silent") < silent_months).join(seasons, "base_month")
             .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("forecast_month", F.add_months("base_month", F.col("horizon"))))
    index = season(F.col("forecast_month"))
    return ahead.select(entity, "base_month", "forecast_month", "horizon", (F.col("level") * index).alias("forecast"),
                        "level", index.alias("seasonal_index"), "history_months")


def forecast_errors(series: DataFrame, entity: str, month: str, value: str, horizon: int = 3, targets: int = YEAR) -> DataFrame:
    """How far forecasts were off in the last ``targets`` months, against repeating last year's value:
    (horizon, cases, mean_value, forecast_error, naive_error), both errors being mean absolute differences.

    A case is an entity's value that also has one ``horizon`` months and one
    twelve months earlier. Every forecast is made anew from what was known then.
    """
    actual = series.select(entity, month, F.col(value).cast("double").alias("_v")).where("_v is not null")
    newest = actual.agg(F.max(month)).first()[0]
    if newest is None:
        newest = dt.date(1970, 1, 1)
    place = newest.year * YEAR + newest.month - 1
    day = lambda index: dt.date(index // YEAR, index % YEAR + 1, 1)
    bases = [day(place - back) for back in range(1, targets + horizon)]
    made = seasonal_forecast(series, entity, month, value, horizon, bases)
    by_month = Window.partitionBy(entity).orderBy(month_index(month))
    earlier = lambda months: F.first("_v").over(by_month.rangeBetween(-months, -months))
    cases = actual.select(entity, F.col(month).alias("forecast_month"), "_v", earlier(YEAR).alias("_naive"),
                          *[earlier(h).alias(f"_before_{h}") for h in range(1, horizon + 1)])
    cases = cases.where((F.col("forecast_month") > F.lit(day(place - targets))) & F.col("_naive").isNotNull())
    joined = cases.join(made, [entity, "forecast_month"])
    has_base = F.element_at(F.array(*[F.col(f"_before_{h}") for h in range(1, horizon + 1)]), F.col("horizon")).isNotNull()
    return joined.where(has_base).groupBy("horizon").agg(
        F.count(F.lit(1)).alias("cases"), F.avg("_v").alias("mean_value"),
        F.avg(F.abs(F.col("forecast") - F.col("_v"))).alias("forecast_error"),
        F.avg(F.abs(F.col("_naive") - F.col("_v"))).alias("naive_error"))
