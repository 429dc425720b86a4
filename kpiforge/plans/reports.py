"""Report jobs over the KPI mart and the staging views.

Each job takes ``(spark, feeds_dir)`` — a folder holding the landed tables —
and returns a DataFrame. Jobs read the stored mart and staging views that
:mod:`kpiforge.plans.pipeline` keeps current, so a report costs one scan of
a stored table plus its own aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import mean_exact, month_index, pct_change, performance_band, safe_ratio_pct
from kpiforge.operators import measures as M
from kpiforge.operators import timeseries as T
from kpiforge.plans import hospital as H
from kpiforge.plans import pipeline as P
from kpiforge.sources.files import csv_export, csv_feed
from kpiforge.sources.tables import keyed_layout
from kpiforge.session import dataset_workspace, materialize
from kpiforge.sources.versions import replace_rows

DEFAULT_TODAY = dt.date(2027, 1, 9)
DRILLDOWN_TRUSTS = ("T00000",)


def _mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return P.ensure_mart(spark, feeds_dir)


def _stage(spark: SparkSession, feeds_dir: str) -> tuple[DataFrame, DataFrame]:
    return P.staging(spark, feeds_dir)


def _cleaned_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    P.ensure_loaded(spark, feeds_dir)
    return P.cleaned_feed(spark, feeds_dir, H.ACTIVITY_FEED)


def trust_months(stg_ae: DataFrame) -> DataFrame:
    """(trust_code, reporting_month, mean_rate, rate_sum, rate_n, total_attendances, rows)."""
    return T.entity_months(stg_ae, "trust_code", "reporting_month", "compliance_rate_pct", "total_attendances")


# --- the pipeline itself -------------------------------------------------------

def clean_activity_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean the landed monthly feed into its Parquet dataset and read it back."""
    raw = H.landed(spark, feeds_dir, H.ACTIVITY_SOURCE)
    return H.run_clean_activity(spark, raw, f"{P.clean_root(spark, feeds_dir)}/{H.ACTIVITY_FEED}")


def clean_activity_files(spark: SparkSession, path: str, dest: str) -> DataFrame:
    """Clean the monthly feed from the CSV files under ``path``, whatever their
    column order and header spelling, into the dataset ``dest``."""
    feed = materialize(csv_feed(spark, path, H.ACTIVITY_COLUMNS), spark, "csv-feed")
    return H.run_clean_activity(spark, feed, dest)


def clean_capacity_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean the landed quarterly feed into its Parquet dataset and read it back."""
    raw = H.landed(spark, feeds_dir, H.CAPACITY_SOURCE)
    return H.run_clean_capacity(spark, raw, f"{P.clean_root(spark, feeds_dir)}/{H.CAPACITY_FEED}")


def load_activity_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean, validate and fully replace ``raw.ae_attendances``; the stored rows."""
    cleaned = clean_activity_feed(spark, feeds_dir)
    H.load_activity(cleaned, P.table_root(spark))
    P.record_load(spark, feeds_dir)
    return spark.table(H.AE_TABLE.name)


def load_capacity_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean, validate and fully replace ``raw.bed_occupancy``; the stored rows."""
    cleaned = clean_capacity_feed(spark, feeds_dir)
    H.load_capacity(cleaned, P.table_root(spark))
    P.record_load(spark, feeds_dir)
    return spark.table(H.BED_TABLE.name)


def refresh_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whole ingest: (table_name, rows_loaded, rows_stored)."""
    return P.refresh_feeds(spark, feeds_dir)


def stage_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The monthly staging view (keys renamed, rows with attendances, performance band) over freshly loaded tables."""
    return _stage(spark, feeds_dir)[0]


def stage_capacity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The quarterly staging view (rows with beds, occupancy risk band) over freshly loaded tables."""
    return _stage(spark, feeds_dir)[1]


def kpi_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Refresh both feeds, rebuild the stored mart and read it in report order."""
    P.refresh_feeds(spark, feeds_dir)
    return M.report_order(P.ensure_mart(spark, feeds_dir, rebuild=True))


def publish_models(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the staging views and the mart in the catalog: (model, kind, rows)."""
    return P.publish_models(spark, feeds_dir)


def release_checked_mart(spark: SparkSession, feeds_dir: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Release the mart's sound rows to the dashboard's table; rows that fail a check are stored apart, with the reasons."""
    held = f"{dataset_workspace(spark, feeds_dir)}/held_mart_rows"
    return H.release_checked(spark, _mart(spark, feeds_dir), P.table_root(spark), held, today)


def mart_change_feed(spark: SparkSession, feeds_dir: str, older: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc),
                     newer: dt.datetime = dt.datetime(2027, 1, 9, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Mart rows to delete and to insert, with their number, to bring a copy from one refresh to the next.

    Each refresh knows the files that had landed before it. Both marts are stored as versions of one dataset."""
    files = H.landed(spark, feeds_dir, H.MANIFEST_SOURCE)
    marts = []
    for sign, until in ((-1, older), (1, newer)):
        known = files.where(F.col("landed_at") < F.lit(until)).select("submission_id")
        ae, beds = (H.landed(spark, feeds_dir, source).join(known, "submission_id", "left_semi") for source in (H.ACTIVITY_SOURCE, H.CAPACITY_SOURCE))
        mart = H.kpi_mart(*H.staged_from_cleaned(H.clean_activity(ae), H.clean_capacity(beds)))
        stored = replace_rows(mart, f"{dataset_workspace(spark, feeds_dir)}/mart_refreshes")
        marts.append(stored.select(*H.MART_COLUMNS, F.lit(sign).alias("_n")))
    # Hardly any row repeats within one mart, so rows are only counted after the shuffle.
    difference = marts[0].unionByName(marts[1]).repartition(*H.MART_COLUMNS).groupBy(*H.MART_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return difference.select(F.when(F.col("_n") < 0, "delete").otherwise("insert").alias("change"), F.abs("_n").alias("copies"), *H.MART_COLUMNS)


def run_quality_suite(spark: SparkSession, feeds_dir: str, today: dt.date | None = None) -> DataFrame:
    """The 21 data checks over the staging views and the mart: failures and pass/fail per check."""
    mart = _mart(spark, feeds_dir)
    stg_ae, stg_beds = _stage(spark, feeds_dir)
    return H.quality_suite(stg_ae, stg_beds, mart, today)


def feed_quality_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows in and out, leftover duplicates and NULL counts of both cleaning runs."""
    rows = []
    for feed, source, run in ((H.ACTIVITY_FEED, H.ACTIVITY_SOURCE, H.run_clean_activity),
                              (H.CAPACITY_FEED, H.CAPACITY_SOURCE, H.run_clean_capacity)):
        raw = H.landed(spark, feeds_dir, source)
        cleaned = run(spark, raw, f"{P.clean_root(spark, feeds_dir)}/{feed}", profile=False)
        rows += H.cleaning_profile(feed, raw, cleaned)
    return spark.createDataFrame(rows, "feed string, metric string, column_name string, value bigint")


def load_constraint_violations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows that would make either load fail, per table and constraint."""
    return H.load_violations(H.landed(spark, feeds_dir, H.ACTIVITY_SOURCE), H.landed(spark, feeds_dir, H.CAPACITY_SOURCE))


def keyed_feed_layout(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The typed monthly table stored clustered by trust and ordered by month."""
    P.ensure_loaded(spark, feeds_dir)
    return keyed_layout(spark.table(H.AE_TABLE.name), "raw.ae_attendances_by_trust", P.table_root(spark),
                        key="trust_code", date="period_date")


def export_mart_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the mart as CSV with one header line, in report order; returns the rows written."""
    mart = _mart(spark, feeds_dir)
    csv_export(mart, f"{dataset_workspace(spark, feeds_dir)}/export/kpi_mart_csv", M.report_keys())
    return M.report_order(mart)


# --- dashboard -------------------------------------------------------------------

def dashboard_cards(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The headline cards over the whole mart."""
    return M.cards(_mart(spark, feeds_dir))


def monthly_cards(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The headline cards per reporting month."""
    return M.cards(_mart(spark, feeds_dir), by=["reporting_month"])


def mom_compliance_change(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Percent change in mean compliance from the calendar month before the latest month."""
    return M.mom_change(_mart(spark, feeds_dir))


def mom_change_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Month-over-month change in mean compliance for every month a user can select."""
    return M.mom_change_by_month(_mart(spark, feeds_dir))


def compliance_control_chart(spark: SparkSession, feeds_dir: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Each trust's monthly compliance with control limits, exceptional months and lasting shifts."""
    months = trust_months(_stage(spark, feeds_dir)[0]).where(F.col("mean_rate").isNotNull() & (F.col("reporting_month") <= F.lit(today)))
    points = months.select("trust_code", "reporting_month", F.col("mean_rate").alias("compliance"))
    return T.control_chart(points, "trust_code", "reporting_month", "compliance")


def mom_change_by_trust(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The month-over-month compliance change evaluated within each trust."""
    return M.mom_change(_mart(spark, feeds_dir), by=["trust_code"])


def compliance_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean compliance and row count per month and trust name (the line chart)."""
    return M.compliance_trend(_mart(spark, feeds_dir))


def occupancy_by_trust(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean occupancy per trust name with its risk band and traffic-light colour (the bar chart)."""
    return M.occupancy_by_trust(_mart(spark, feeds_dir))


def trust_drilldown(spark: SparkSession, feeds_dir: str, trusts=DRILLDOWN_TRUSTS) -> DataFrame:
    """Every mart column for the chosen trust codes (all when none), in report order."""
    return M.trust_drilldown(_mart(spark, feeds_dir), list(trusts))


def compliance_vs_occupancy(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One point per trust name: mean compliance, mean occupancy and total attendances (the scatter plot)."""
    return M.compliance_vs_occupancy(_mart(spark, feeds_dir))


# --- mart diagnostics ------------------------------------------------------------

def latest_snapshot_per_trust(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The newest bed snapshot of each trust (the mart's fallback)."""
    return H.latest_snapshots(_stage(spark, feeds_dir)[1])


def snapshot_match_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per month, mart rows with an exact snapshot, a fallback snapshot or none."""
    mart = _mart(spark, feeds_dir)
    return mart.groupBy("reporting_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("beds_data_available").alias("exact"),
        F.count_if(~F.col("beds_data_available") & F.col("beds_available").isNotNull()).alias("fallback"),
        F.count_if(F.col("beds_available").isNull()).alias("no_snapshot"),
    )


def mart_grain_duplicates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trust-months with more than one mart row, and how many of those rows matched their own quarter."""
    mart = _mart(spark, feeds_dir).dropna(subset=["trust_code", "reporting_month"])
    return (
        mart.groupBy("trust_code", "reporting_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("beds_data_available").alias("snapshots"))
        .where("rows > 1")
    )


_ROW_COLUMNS = ["reporting_month", "trust_code", "trust_name", "site_code", "ae_type",
                "total_attendances", "seen_within_4hrs", "compliance_rate_pct"]


def compliance_out_of_range_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mart rows with compliance outside 0 to 100 (behind the range check)."""
    mart = _mart(spark, feeds_dir)
    return mart.where(~F.col("compliance_rate_pct").between(0, 100)).select(*_ROW_COLUMNS)


def future_month_rows(spark: SparkSession, feeds_dir: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Mart rows dated after ``today`` (behind the no-future-dates check)."""
    mart = _mart(spark, feeds_dir)
    return mart.where(F.col("reporting_month") > F.lit(today)).select(*_ROW_COLUMNS)


def monthly_band_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mart rows per month and performance band, with each band's share of the month."""
    mart = _mart(spark, feeds_dir)
    counts = mart.groupBy("reporting_month", "performance_band").agg(F.count(F.lit(1)).alias("rows"))
    # The month total is a window over the (month, band) counts: one scan of the mart.
    total = F.sum("rows").over(Window.partitionBy("reporting_month"))
    return counts.select("reporting_month", "performance_band", "rows",
                         (F.col("rows").cast("double") / total).alias("share"))


def quarterly_risk_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bed snapshots per quarter and risk band, and how many are at high occupancy."""
    stg_beds = _stage(spark, feeds_dir)[1]
    return stg_beds.groupBy("quarter_date", "occupancy_risk_band").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("high_occupancy").alias("high_occupancy_rows"))


# --- trust-month analytics -------------------------------------------------------

def trust_scorecard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One line per trust: months reported, mean compliance, months below 95%, attendances and its latest month."""
    stg_ae = _stage(spark, feeds_dir)[0]
    tm = trust_months(stg_ae)
    per_trust = tm.groupBy("trust_code").agg(
        F.count(F.lit(1)).alias("months"),
        (F.sum("rate_sum").cast("double") / F.sum("rate_n")).alias("avg_compliance"),
        F.count_if(F.col("mean_rate") < H.COMPLIANCE_TARGET).alias("months_below_95"),
        F.sum("total_attendances").cast("bigint").alias("attendances"),
        F.max_by(F.struct("reporting_month", "mean_rate"), "reporting_month").alias("_latest"),
    )
    return per_trust.select(
        "trust_code", "months", "avg_compliance", "months_below_95", "attendances",
        F.col("_latest.reporting_month").alias("latest_month"),
        F.col("_latest.mean_rate").alias("latest_compliance"),
    )


def rolling_12m_compliance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean compliance per trust over the 12 calendar months ending with each reported month."""
    tm = trust_months(_stage(spark, feeds_dir)[0])
    return T.rolling_mean(tm, "trust_code", "reporting_month", 12).select(
        "trust_code", "reporting_month", "rolling_avg", "months_in_window")


def year_over_year_attendances(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Attendances per trust-month against the same month a year earlier."""
    tm = trust_months(_stage(spark, feeds_dir)[0])
    out = T.prior_period(tm, "trust_code", "reporting_month", "total_attendances", 12, "prior_year_attendances")
    return out.select(
        "trust_code", "reporting_month", F.col("total_attendances").alias("attendances"),
        "prior_year_attendances",
        pct_change(F.col("total_attendances").cast("double"), F.col("prior_year_attendances").cast("double"))
        .alias("pct_change"),
    )


def seasonal_attendance_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typical trust-month attendances and compliance per calendar month."""
    tm = trust_months(_stage(spark, feeds_dir)[0])
    return tm.groupBy(F.month("reporting_month").cast("int").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("trust_months"),
        mean_exact("total_attendances").alias("avg_attendances"),
        F.avg("mean_rate").alias("avg_compliance"),
    )


def consecutive_breach_runs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each unbroken run of calendar months in which a trust's mean compliance stayed below 95%."""
    tm = trust_months(_stage(spark, feeds_dir)[0]).withColumn(
        "_breach", F.coalesce(F.col("mean_rate") < H.COMPLIANCE_TARGET, F.lit(False)))
    return T.consecutive_runs(tm, "trust_code", "reporting_month", "_breach")


def top_trusts_by_attendances(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest trusts of each month by attendances."""
    tm = trust_months(_stage(spark, feeds_dir)[0])
    ranked = T.top_k(tm, "reporting_month", [F.desc_nulls_last("total_attendances"), F.asc("trust_code")], k)
    return ranked.select("reporting_month", "rank", "trust_code", F.col("total_attendances").alias("attendances"))


def worst_compliance_trusts(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` trusts with the lowest mean compliance in each month."""
    tm = trust_months(_stage(spark, feeds_dir)[0]).where(F.col("mean_rate").isNotNull())
    ranked = T.top_k(tm, "reporting_month", [F.asc("mean_rate"), F.asc("trust_code")], k)
    return ranked.select("reporting_month", "rank", "trust_code", F.col("mean_rate").alias("mean_compliance"))


def compliance_band_transitions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How often trusts move between performance bands from one calendar month to the next."""
    tm = trust_months(_stage(spark, feeds_dir)[0]).withColumn(
        "band", performance_band("mean_rate", *H.PERFORMANCE_CUTS))
    moved = T.next_period(tm, "trust_code", "reporting_month", "band", "to_band").where(F.col("to_band").isNotNull())
    return moved.groupBy(F.col("band").alias("from_band"), "to_band").agg(F.count(F.lit(1)).alias("transitions"))


def _pooled(num: str, den: str):
    """Sums of ``num`` and ``den`` over rows where both are non-NULL."""
    both = F.col(num).isNotNull() & F.col(den).isNotNull()
    return F.sum(F.when(both, F.col(num))), F.sum(F.when(both, F.col(den)))


def quarterly_activity_vs_beds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Quarterly activity and pooled compliance per trust beside that quarter's mean bed occupancy."""
    stg_ae, stg_beds = _stage(spark, feeds_dir)
    seen_b, att_b = _pooled("seen_within_4hrs", "total_attendances")
    activity = stg_ae.groupBy("trust_code", F.trunc("reporting_month", "quarter").alias("quarter_date")).agg(
        F.sum("total_attendances").cast("bigint").alias("attendances"),
        F.sum("seen_within_4hrs").cast("bigint").alias("seen"),
        safe_ratio_pct(seen_b, att_b).alias("compliance_pct"),
    )
    beds = stg_beds.groupBy("trust_code", "quarter_date").agg(mean_exact("occupancy_rate_pct").alias("avg_occupancy"))
    return activity.join(beds, ["trust_code", "quarter_date"], "left")


def attendance_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """National attendances and four-hour counts per month with quarter, year and grand totals."""
    stg_ae = _stage(spark, feeds_dir)[0]
    keyed = stg_ae.select(F.year("reporting_month").alias("year"), F.quarter("reporting_month").alias("quarter"),
                          F.col("reporting_month").alias("month"), "total_attendances", "seen_within_4hrs")
    rolled = keyed.rollup("year", "quarter", "month").agg(
        F.grouping_id().alias("_g"),
        F.sum("total_attendances").cast("bigint").alias("attendances"),
        F.sum("seen_within_4hrs").cast("bigint").alias("seen"),
    )
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("all"))
    return rolled.select(level.alias("level"), F.col("year").cast("int"), F.col("quarter").cast("int"),
                         "month", "attendances", "seen")


def occupancy_compliance_correlation(spark: SparkSession, feeds_dir: str, min_pairs: int = 3) -> DataFrame:
    """Per quarter, the Pearson correlation between trusts' mean compliance and mean occupancy (NULL with fewer than ``min_pairs`` trusts or no variance)."""
    stg_ae, stg_beds = _stage(spark, feeds_dir)
    x = stg_ae.groupBy("trust_code", F.trunc("reporting_month", "quarter").alias("quarter_date")).agg(
        mean_exact("compliance_rate_pct").alias("x"))
    y = stg_beds.groupBy("trust_code", "quarter_date").agg(mean_exact("occupancy_rate_pct").alias("y"))
    pairs = x.join(y, ["trust_code", "quarter_date"]).dropna(subset=["x", "y"])
    stats = pairs.groupBy("quarter_date").agg(
        F.count(F.lit(1)).alias("trusts"), F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    ok = (F.col("trusts") >= min_pairs) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("quarter_date", "trusts", F.when(ok, F.col("_r")).alias("correlation"))


def type_mix_by_trust(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each trust's attendances split by department type, with each type's share."""
    stg_ae = _stage(spark, feeds_dir)[0]
    by_type = stg_ae.groupBy("trust_code", "ae_type").agg(F.sum("total_attendances").cast("bigint").alias("attendances"))
    total = F.sum("attendances").over(Window.partitionBy("trust_code"))
    return by_type.select(
        "trust_code", "ae_type", "attendances",
        F.when(total != 0, F.col("attendances").cast("double") / total.cast("double")).alias("share"))


def occupancy_trend_by_quarter(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """National occupancy per quarter: mean of trust rates and the pooled ratio of beds."""
    stg_beds = _stage(spark, feeds_dir)[1]
    occ, avail = _pooled("beds_occupied", "beds_available")
    return stg_beds.groupBy("quarter_date").agg(
        F.count(F.lit(1)).alias("snapshots"),
        mean_exact("occupancy_rate_pct").alias("avg_occupancy"),
        avail.cast("bigint").alias("beds_available"),
        occ.cast("bigint").alias("beds_occupied"),
        safe_ratio_pct(occ, avail).alias("pooled_occupancy"),
    )


def site_monthly_compliance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Attendances and pooled compliance per trust, site and month for site-level returns."""
    stg_ae = _stage(spark, feeds_dir)[0].where(F.col("site_code").isNotNull())
    seen_b, att_b = _pooled("seen_within_4hrs", "total_attendances")
    return stg_ae.groupBy("trust_code", "site_code", "reporting_month").agg(
        F.sum("total_attendances").cast("bigint").alias("attendances"),
        F.sum("seen_within_4hrs").cast("bigint").alias("seen"),
        safe_ratio_pct(seen_b, att_b).alias("compliance_pct"),
        F.count(F.lit(1)).alias("rows"),
    )


def admission_rate_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Emergency admission rate per month, as the mean of row rates and pooled."""
    stg_ae = _stage(spark, feeds_dir)[0]
    adm, att = _pooled("emergency_admissions", "total_attendances")
    return stg_ae.groupBy("reporting_month").agg(
        mean_exact("admission_rate_pct").alias("avg_admission_rate"),
        adm.cast("bigint").alias("admissions"),
        att.cast("bigint").alias("attendances"),
        safe_ratio_pct(adm, att).alias("pooled_rate"),
    )


# --- history of the cleaned feed ------------------------------------------------

def _cleaned_until(spark: SparkSession, feeds_dir: str, today: dt.date) -> DataFrame:
    return _cleaned_activity(spark, feeds_dir).where(F.col("period_date") <= F.lit(today))


def missing_returns(spark: SparkSession, feeds_dir: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Months without any return between a trust's first and last reported month."""
    present = _cleaned_until(spark, feeds_dir, today).select("trust_code", F.col("period_date").alias("month"))
    return T.calendar_gaps(present, "trust_code", "month")


def reporting_completeness(spark: SparkSession, feeds_dir: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Per month, trusts expected (within their reporting span) against trusts reporting."""
    present = _cleaned_until(spark, feeds_dir, today).select("trust_code", F.col("period_date").alias("month"))
    return T.expected_vs_reporting(present, "trust_code", "month")


def trust_name_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each name a trust code was reported under, with its first and last month and row count."""
    cleaned = _cleaned_activity(spark, feeds_dir).where(F.col("trust_name").isNotNull())
    names = cleaned.groupBy("trust_code", "trust_name").agg(
        F.min("period_date").alias("first_month"), F.max("period_date").alias("last_month"),
        F.count(F.lit(1)).alias("rows"))
    return names.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("trust_code")))


def fallback_staleness(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per reporting month, the mart rows that fell back to the trust's newest
    snapshot and how old that snapshot is: months from the snapshot's quarter
    start to the reporting month (negative when the snapshot is from a later
    quarter). Shows where bed figures in the mart lean on stale or future
    snapshots."""
    mart = _mart(spark, feeds_dir).where(~F.col("beds_data_available") & F.col("beds_available").isNotNull())
    newest = H.latest_snapshots(_stage(spark, feeds_dir)[1]).select("trust_code", "quarter_date")
    age = month_index(F.col("reporting_month")) - month_index(F.col("quarter_date"))
    return mart.join(newest, "trust_code").withColumn("_age", age).groupBy("reporting_month").agg(
        F.count(F.lit(1)).alias("fallback_rows"),
        F.min("_age").cast("int").alias("min_months"),
        F.max("_age").cast("int").alias("max_months"),
        F.avg("_age").alias("avg_months"),
        F.count_if(F.col("_age") < 0).alias("later_snapshots"),
    )
