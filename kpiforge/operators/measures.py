"""Dashboard measures and report tables over a KPI mart.

A measure is an aggregate evaluated under the current selection (``where``)
and grouping (``by``). Means are means of row percentages, not ratios of
sums; the "count" measures count rows and are NULL (blank) when no row
qualifies. All run as one hash aggregate with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.bands import band_status, risk_band
from kpiforge.functions.numbers import mean_exact, pct_change


def report_keys(month: str = "reporting_month", name: str = "trust_name") -> list[Column]:
    """The sort keys of reports."""
    return [F.desc_nulls_last(month), F.asc_nulls_last(name)]


def slice_rows(df: DataFrame, selections: dict[str, Sequence] | None = None) -> DataFrame:
    """Keep rows whose columns take one of the selected values; an empty or
    missing selection for a column means all values."""
    for col, values in (selections or {}).items():
        if values:
            df = df.where(F.col(col).isin(*values))
    return df


def _blank_if_zero(c: Column) -> Column:
    return F.nullif(c, F.lit(0)).cast("bigint")


def avg_compliance(col: str = "compliance_rate_pct") -> Column:
    """Mean compliance of the rows (not a ratio of sums), as a double."""
    return mean_exact(col).alias("avg_compliance")


def below_target_count(col: str = "below_95_target") -> Column:
    """Rows below the 95% target; NULL (blank) when there are none."""
    return _blank_if_zero(F.count_if(F.col(col))).alias("below_target_count")


def avg_occupancy(col: str = "occupancy_rate_pct") -> Column:
    """Mean occupancy of the rows; a snapshot counts once per row using it."""
    return mean_exact(col).alias("avg_occupancy")


def high_occupancy_count(col: str = "high_occupancy") -> Column:
    """Rows with high occupancy; NULL (blank) when there are none."""
    return _blank_if_zero(F.count_if(F.col(col))).alias("high_occupancy_count")


def total_attendances(col: str = "total_attendances") -> Column:
    """Sum of attendances in the selection."""
    return F.sum(col).cast("bigint").alias("total_attendances")


def cards(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The headline cards, overall or per group."""
    measures = [avg_compliance(), below_target_count(), avg_occupancy(), high_occupancy_count(), total_attendances()]
    return mart.groupBy(*by).agg(*measures)


def mom_change(mart: DataFrame, by: Sequence[str] = (), month: str = "reporting_month",
               value: str = "compliance_rate_pct") -> DataFrame:
    """Percent change of the mean ``value`` between each group's latest month
    and the calendar month before it (not the previous month present). A
    blank current mean counts as 0; a blank or zero base gives NULL.

    Aggregates to (group, month) first — a small table — so the latest-month
    lookup and the previous-month join never touch the row-level data again.
    """
    by = list(by)
    monthly = mart.groupBy(*by, month).agg(mean_exact(value).alias("_avg"))
    latest = monthly.groupBy(*by).agg(F.max(month).alias("current_month"))
    cur = latest.withColumn("previous_month", F.add_months("current_month", -1))
    m_cur = monthly.select(*by, F.col(month).alias("current_month"), F.col("_avg").alias("current_avg"))
    m_prev = monthly.select(*by, F.col(month).alias("previous_month"), F.col("_avg").alias("previous_avg"))
    out = (
        cur.join(m_cur, [*by, "current_month"], "left")
        .join(m_prev, [*by, "previous_month"], "left")
        .withColumn("pct_change", pct_change(F.coalesce("current_avg", F.lit(0.0)), F.col("previous_avg")))
    )
    return out.select(*by, "current_month", "previous_month", "current_avg", "previous_avg", "pct_change")


def mom_change_by_month(mart: DataFrame, month: str = "reporting_month", value: str = "compliance_rate_pct") -> DataFrame:
    """The change that :func:`mom_change` gives for every month that can be
    selected, not only the latest. Selecting a month doesn't hide the one
    before it. Both means come from one small table of a row per month."""
    monthly = mart.where(F.col(month).isNotNull()).groupBy(month).agg(mean_exact(value).alias("current_avg"))
    before = monthly.select(F.col(month).alias("previous_month"), F.col("current_avg").alias("previous_avg"))
    out = monthly.withColumn("previous_month", F.add_months(month, -1)).join(before, "previous_month", "left")
    change = pct_change(F.coalesce("current_avg", F.lit(0.0)), F.col("previous_avg"))
    return out.select(month, "previous_month", "current_avg", "previous_avg", change.alias("pct_change"))


def compliance_trend(mart: DataFrame, agg: str = "avg") -> DataFrame:
    """Compliance per month and trust name (the line chart)."""
    value = mean_exact("compliance_rate_pct") if agg == "avg" else F.sum("compliance_rate_pct").cast("double")
    return mart.groupBy("reporting_month", "trust_name").agg(
        value.alias("avg_compliance"), F.count(F.lit(1)).alias("rows"))


def occupancy_by_trust(mart: DataFrame, agg: str = "avg") -> DataFrame:
    """Occupancy per trust name with the risk band of that figure and its colour."""
    value = mean_exact("occupancy_rate_pct") if agg == "avg" else F.sum("occupancy_rate_pct").cast("double")
    out = mart.groupBy("trust_name").agg(value.alias("avg_occupancy"))
    band = risk_band(F.col("avg_occupancy"))
    return out.select("trust_name", "avg_occupancy", band.alias("risk_band"), band_status(band).alias("status"))


def report_order(mart: DataFrame) -> DataFrame:
    """Newest month first, then name ascending with NULL names last."""
    return mart.orderBy(*report_keys())


def trust_drilldown(mart: DataFrame, trusts: Sequence[str] = (), key: str = "trust_code") -> DataFrame:
    """Every mart column for the chosen trusts (all when none), in report order."""
    return report_order(slice_rows(mart, {key: list(trusts)}))


def compliance_vs_occupancy(mart: DataFrame, by: str = "trust_name", agg: str = "avg") -> DataFrame:
    """One point per group: compliance, occupancy and attendances."""
    if agg == "avg":
        comp, occ = mean_exact("compliance_rate_pct"), mean_exact("occupancy_rate_pct")
    else:
        comp, occ = F.sum("compliance_rate_pct").cast("double"), F.sum("occupancy_rate_pct").cast("double")
    return mart.groupBy(by).agg(comp.alias("avg_compliance"), occ.alias("avg_occupancy"),
                                F.sum("total_attendances").cast("bigint").alias("total_attendances"))
