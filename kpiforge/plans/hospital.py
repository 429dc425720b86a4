"""The hospital KPI preset: A&E (emergency department) activity per month and
bed occupancy per quarter, per trust (hospital organisation).

It wires the generic operators into the jobs a reporting team runs:

1. ``clean_activity`` / ``clean_capacity``: landed feed -> cleaned dataset.
2. ``load_activity`` / ``load_capacity``: cleaned dataset -> typed tables
   ``raw.ae_attendances`` and ``raw.bed_occupancy``, validated first.
3. ``stage_activity`` / ``stage_capacity``: staging views with bands.
4. ``kpi_mart``: each month beside its quarter's bed snapshot, or the
   trust's newest snapshot when that quarter is missing.
5. ``quality_suite``: the 21 data checks over staging and mart.

Thresholds, column lists and table definitions live here; the operators
they use know nothing about hospitals.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import (
    clip_lower,
    coerce_numeric,
    flag_above,
    flag_below,
    normalize_text,
    null_if_missing,
    parse_month,
    parse_quarter,
    rate_pct,
)
from kpiforge.operators.cleaning import (
    assert_labels_parse,
    drop_duplicates,
    drop_missing_keys,
    keep_positive,
    normalize_headers,
    require_columns,
)
from kpiforge.operators.quality import Check, failed_checks, run_checks
from kpiforge.operators.snapshots import latest_per_key, resolve_period_snapshots
from kpiforge.session import materialize
from kpiforge.sources.tables import (
    ColumnSpec,
    TableSpec,
    catalog_view,
    conform_schema,
    constraint_checks,
    create_tables,
    full_refresh_load,
    materialize_table,
    materialize_view,
    prepare_load,
    store_load,
    use_version,
    verify_load,
)
from kpiforge.sources.versions import replace_rows

log = logging.getLogger(__name__)

# --- thresholds -----------------------------------------------------------
COMPLIANCE_TARGET = 95.0  # four-hour standard: below this a month is a breach
HIGH_OCCUPANCY = 92.0  # occupancy above this raises infection risk
PERFORMANCE_CUTS = (95.0, 85.0)  # Green from 95, Amber from 85, else Red
RISK_CUTS = (85.0, 92.0)  # Low risk below 85, Moderate below 92, else High
PERFORMANCE_BANDS = ("Green", "Amber", "Red")
RISK_BANDS = ("Low risk", "Moderate risk", "High risk")

# --- feeds ----------------------------------------------------------------
ACTIVITY_FEED = "ae_attendances"
CAPACITY_FEED = "bed_occupancy"
ACTIVITY_SOURCE = "ae_returns"
CAPACITY_SOURCE = "bed_returns"
MANIFEST_SOURCE = "feed_files"
# Returns by site, a monthly feed of its own.
SITE_FEED = "site_attendances"
SITE_SOURCE = "site_returns"
SITE_MANIFEST_SOURCE = "site_files"

ACTIVITY_COLUMNS = ("period", "trust_code", "trust_name", "site_code", "ae_type",
                    "total_attendances", "seen_within_4hrs", "emergency_admissions")
ACTIVITY_COUNTS = ("total_attendances", "seen_within_4hrs", "emergency_admissions")
CAPACITY_COLUMNS = ("quarter", "trust_code", "trust_name", "beds_available", "beds_occupied")
CAPACITY_COUNTS = ("beds_available", "beds_occupied")

ACTIVITY_CLEAN = ("period", "trust_code", "trust_name", "site_code", "ae_type",
                  "total_attendances", "seen_within_4hrs", "emergency_admissions",
                  "period_date", "compliance_rate_pct", "below_95_target", "admission_rate_pct")
CAPACITY_CLEAN = ("quarter", "trust_code", "trust_name", "beds_available", "beds_occupied",
                  "quarter_date", "occupancy_rate_pct", "high_occupancy")

BED_COLUMNS = ("beds_available", "beds_occupied", "occupancy_rate_pct", "high_occupancy", "occupancy_risk_band")
MART_COLUMNS = ("reporting_month", "trust_code", "trust_name", "site_code", "ae_type",
                "total_attendances", "seen_within_4hrs", "emergency_admissions",
                "compliance_rate_pct", "below_95_target", "admission_rate_pct", "performance_band",
                *BED_COLUMNS, "beds_data_available")

# --- tables ---------------------------------------------------------------
AE_TABLE = TableSpec(
    "raw.ae_attendances",
    (
        ColumnSpec("id", "BIGINT", True, kind="key"),
        ColumnSpec("period", "VARCHAR(10)", True, 10, comment="Month label as landed"),
        ColumnSpec("period_date", "DATE", True, comment="First day of the month"),
        ColumnSpec("trust_code", "VARCHAR(10)", True, 10),
        ColumnSpec("trust_name", "VARCHAR(250)", False, 250),
        ColumnSpec("site_code", "VARCHAR(10)", False, 10),
        ColumnSpec("ae_type", "VARCHAR(50)", False, 50),
        ColumnSpec("total_attendances", "INT", kind="count"),
        ColumnSpec("seen_within_4hrs", "INT", kind="count"),
        ColumnSpec("emergency_admissions", "INT", kind="count"),
        ColumnSpec("compliance_rate_pct", "DECIMAL(6,2)", kind="rate"),
        ColumnSpec("below_95_target", "BOOLEAN"),
        ColumnSpec("admission_rate_pct", "DECIMAL(6,2)", kind="rate"),
        ColumnSpec("loaded_at", "TIMESTAMP"),
    ),
    comment="Cleaned monthly A&E activity, one row per cleaned return line",
)

BED_TABLE = TableSpec(
    "raw.bed_occupancy",
    (
        ColumnSpec("id", "BIGINT", True, kind="key"),
        ColumnSpec("quarter", "VARCHAR(10)", True, 10, comment="Quarter label as landed"),
        ColumnSpec("quarter_date", "DATE", True, comment="First day of the quarter"),
        ColumnSpec("trust_code", "VARCHAR(10)", True, 10),
        ColumnSpec("trust_name", "VARCHAR(250)", False, 250),
        ColumnSpec("beds_available", "INT", kind="count"),
        ColumnSpec("beds_occupied", "INT", kind="count"),
        ColumnSpec("occupancy_rate_pct", "DECIMAL(6,2)", kind="rate"),
        ColumnSpec("high_occupancy", "BOOLEAN"),
        ColumnSpec("loaded_at", "TIMESTAMP"),
    ),
    comment="Cleaned quarterly bed availability and occupancy",
)

STAGE_ACTIVITY_VIEW = "stg_ae_attendances"
STAGE_CAPACITY_VIEW = "stg_bed_occupancy"
MART_TABLE = "marts.kpi_mart"
RELEASE_TABLE = "marts.released_kpi_mart"
STAGING_NAMESPACE = "staging"

# The staging views' queries over their typed tables.
STAGE_ACTIVITY_SQL = f"""
SELECT id AS ae_id, period_date AS reporting_month, trust_code, trust_name, site_code, ae_type,
       total_attendances, seen_within_4hrs, emergency_admissions,
       compliance_rate_pct, below_95_target, admission_rate_pct,
       CASE WHEN compliance_rate_pct >= {PERFORMANCE_CUTS[0]} THEN 'Green'
            WHEN compliance_rate_pct >= {PERFORMANCE_CUTS[1]} THEN 'Amber'
            ELSE 'Red' END AS performance_band,
       loaded_at
FROM {{table}} WHERE total_attendances > 0"""
STAGE_CAPACITY_SQL = f"""
SELECT quarter_date, trust_code, trust_name, beds_available, beds_occupied, occupancy_rate_pct, high_occupancy,
       CASE WHEN occupancy_rate_pct < {RISK_CUTS[0]} THEN 'Low risk'
            WHEN occupancy_rate_pct < {RISK_CUTS[1]} THEN 'Moderate risk'
            ELSE 'High risk' END AS occupancy_risk_band,
       loaded_at
FROM {{table}} WHERE beds_available > 0"""


# --- reading landed feeds ---------------------------------------------------

def landed(spark: SparkSession, feeds_dir: str, source: str) -> DataFrame:
    """A landed table (``ae_returns``, ``bed_returns`` or ``feed_files``)."""
    return spark.read.parquet(f"{feeds_dir.rstrip('/')}/{source}.parquet")


def with_missing_as_null(df: DataFrame, cols) -> DataFrame:
    """Step (1): missing-value tokens in ``cols`` become NULL; other columns pass."""
    cols = set(cols)
    return df.select(*[null_if_missing(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def activity_rules(df: DataFrame) -> DataFrame:
    """Row rules of the monthly feed after missing tokens are NULL: parse the
    month, coerce and clip counts, derive rates and the 95% flag, trim names
    and codes. Filters nothing; extra columns pass through at the end."""
    extra = [c for c in df.columns if c not in ACTIVITY_COLUMNS]
    # Three projections: each derived value is computed once and referred to
    # by name, rather than repeated inside larger expressions.
    coerced = df.select(
        "period",
        normalize_text("trust_code", upper=True).alias("trust_code"),
        normalize_text("trust_name").alias("trust_name"),
        "site_code",
        "ae_type",
        *[coerce_numeric(c).alias(c) for c in ACTIVITY_COUNTS],
        parse_month("period").alias("period_date"),
        *extra,
    )
    clipped = coerced.select(*[clip_lower(c).alias(c) if c in ACTIVITY_COUNTS else F.col(c) for c in coerced.columns])
    rated = clipped.withColumn("compliance_rate_pct", rate_pct("seen_within_4hrs", "total_attendances"))
    return rated.select(
        *ACTIVITY_COLUMNS, "period_date", "compliance_rate_pct",
        flag_below("compliance_rate_pct", COMPLIANCE_TARGET).alias("below_95_target"),
        rate_pct("emergency_admissions", "total_attendances").alias("admission_rate_pct"),
        *extra,
    )


def capacity_rules(df: DataFrame) -> DataFrame:
    """Row rules of the quarterly feed after missing tokens are NULL."""
    extra = [c for c in df.columns if c not in CAPACITY_COLUMNS]
    coerced = df.select(
        "quarter",
        normalize_text("trust_code", upper=True).alias("trust_code"),
        normalize_text("trust_name").alias("trust_name"),
        *[coerce_numeric(c).alias(c) for c in CAPACITY_COUNTS],
        parse_quarter("quarter").alias("quarter_date"),
        *extra,
    )
    clipped = coerced.select(*[clip_lower(c).alias(c) if c in CAPACITY_COUNTS else F.col(c) for c in coerced.columns])
    rated = clipped.withColumn("occupancy_rate_pct", rate_pct("beds_occupied", "beds_available"))
    return rated.select(
        *CAPACITY_COLUMNS, "quarter_date", "occupancy_rate_pct",
        flag_above("occupancy_rate_pct", HIGH_OCCUPANCY).alias("high_occupancy"),
        *extra,
    )


# Feed columns a landed file may leave out (older files have no site column).
OPTIONAL_COLUMNS = ("site_code",)


def _feed(raw: DataFrame, columns) -> DataFrame:
    feed = normalize_headers(raw)
    for c in columns:
        if c in OPTIONAL_COLUMNS and c not in feed.columns:
            feed = feed.withColumn(c, F.lit(None).cast("string"))
    require_columns(feed, list(columns))
    return with_missing_as_null(feed.select(*columns), columns)


# --- cleaning ----------------------------------------------------------------

def clean_activity(raw: DataFrame) -> DataFrame:
    """Cleaned monthly rows (lazy): drop whole-row repeats, drop rows without
    a period or trust code, apply the row rules, keep rows with attendances.
    Repeats are judged on the raw text, before trimming."""
    feed = drop_duplicates(_feed(raw, ACTIVITY_COLUMNS))
    feed = drop_missing_keys(feed, ["period", "trust_code"])
    return keep_positive(activity_rules(feed), "total_attendances").select(*ACTIVITY_CLEAN)


def clean_capacity(raw: DataFrame) -> DataFrame:
    """Cleaned quarterly rows (lazy); see :func:`clean_activity`."""
    feed = drop_duplicates(_feed(raw, CAPACITY_COLUMNS))
    feed = drop_missing_keys(feed, ["quarter", "trust_code"])
    return keep_positive(capacity_rules(feed), "beds_available").select(*CAPACITY_CLEAN)


def check_activity_labels(raw: DataFrame) -> None:
    """Fail when a row that reaches parsing has an unreadable month label."""
    keyed = drop_missing_keys(_feed(raw, ("period", "trust_code")), ["period", "trust_code"])
    assert_labels_parse(keyed, "period", parse_month("period"), "period")


def check_capacity_labels(raw: DataFrame) -> None:
    """Fail when a row that reaches parsing has an unreadable quarter label."""
    keyed = drop_missing_keys(_feed(raw, ("quarter", "trust_code")), ["quarter", "trust_code"])
    assert_labels_parse(keyed, "quarter", parse_quarter("quarter"), "quarter")


def cleaning_profile(feed: str, raw: DataFrame, cleaned: DataFrame) -> list[tuple]:
    """(feed, metric, column_name, value) rows: rows in and out, leftover
    duplicates and NULL counts per cleaned column that has any. Equal rows are
    found by two hashes of the row, so nothing else is shuffled."""
    rows_in = raw.count()
    empty = [F.col(c).isNull() for c in cleaned.columns]
    stats = cleaned.agg(F.count(F.lit(1)).alias("rows_out"), *[F.count_if(e).alias(f"n{i}") for i, e in enumerate(empty)]).first()
    # xxhash64 skips NULLs, so where they stand is hashed too.
    hashes = cleaned.select(F.xxhash64(*cleaned.columns, *empty).alias("_h1"), F.xxhash64(F.lit(1), *cleaned.columns, *empty).alias("_h2"))
    dupes = stats["rows_out"] - drop_duplicates(hashes).count()
    rows = [(feed, "rows_in", None, rows_in), (feed, "rows_out", None, stats["rows_out"]),
            (feed, "leftover_duplicates", None, dupes)]
    for i, c in enumerate(cleaned.columns):
        if stats[f"n{i}"]:
            rows.append((feed, "nulls", c, int(stats[f"n{i}"])))
    return rows


def _log_profile(rows: list[tuple]) -> None:
    for feed, metric, column, value in rows:
        if metric == "nulls":
            log.warning("%s: %d NULL(s) in %s after cleaning", feed, value, column)
        elif metric == "leftover_duplicates" and value:
            log.warning("%s: %d duplicate row(s) remaining", feed, value)
    counts = {m: v for _, m, _, v in rows if m in ("rows_in", "rows_out")}
    if counts:
        log.info("%s cleaned: %s -> %s rows", rows[0][0], counts.get("rows_in"), counts.get("rows_out"))


def run_clean_activity(spark: SparkSession, raw: DataFrame, dest: str, profile: bool = True) -> DataFrame:
    """Clean the monthly feed into the dataset ``dest``, replacing its rows,
    and return it read back. Fails before writing on an unreadable month."""
    check_activity_labels(raw)
    # Rows leave the de-duplicating shuffle in arrival order; sorting each
    # partition (no shuffle) makes the files, and so the load's positional
    # ids, identical on every run over the same input.
    out = replace_rows(clean_activity(raw).sortWithinPartitions(*ACTIVITY_CLEAN), dest)
    if profile:
        _log_profile(cleaning_profile(ACTIVITY_FEED, raw, out))
    return out


def run_clean_capacity(spark: SparkSession, raw: DataFrame, dest: str, profile: bool = True) -> DataFrame:
    """Clean the quarterly feed into ``dest``; see :func:`run_clean_activity`."""
    check_capacity_labels(raw)
    out = replace_rows(clean_capacity(raw).sortWithinPartitions(*CAPACITY_CLEAN), dest)
    if profile:
        _log_profile(cleaning_profile(CAPACITY_FEED, raw, out))
    return out


# --- loading -------------------------------------------------------------------

def load_activity(cleaned: DataFrame, root: str, loaded_at: dt.datetime | None = None) -> int:
    """Full refresh of ``raw.ae_attendances``; returns the loaded row count."""
    return full_refresh_load(cleaned, AE_TABLE, root, loaded_at)


def load_capacity(cleaned: DataFrame, root: str, loaded_at: dt.datetime | None = None) -> int:
    """Full refresh of ``raw.bed_occupancy``; returns the loaded row count."""
    return full_refresh_load(cleaned, BED_TABLE, root, loaded_at)


def _refused_lines(raw: DataFrame, columns, rules, activity: str, output, table: TableSpec) -> DataFrame:
    """Per constraint of ``table``, the cleaned rows of a landed feed that break it.

    Equal lines break the same constraints, so repeats are only looked for
    among the few lines that break one."""
    feed = drop_missing_keys(_feed(raw, columns), [columns[0], "trust_code"])
    rows = keep_positive(rules(feed.withColumn("_line", F.struct(*columns))), activity)
    checks = constraint_checks(table, list(output))
    broken = F.array_compact(F.array(*[F.when(check, name) for name, check in checks.items()]))
    lines = rows.select("_line", F.explode_outer(broken).alias("constraint_name")).where("constraint_name IS NOT NULL")
    counts = lines.distinct().groupBy("constraint_name").agg(F.count(F.lit(1)).alias("violations"))
    return counts.select(F.lit(table.name).alias("table_name"), "constraint_name", "violations")


def load_violations(activity_raw: DataFrame, capacity_raw: DataFrame) -> DataFrame:
    """Per table and constraint, cleaned rows of the landed feeds that would make a load fail."""
    ae = _refused_lines(activity_raw, ACTIVITY_COLUMNS, activity_rules, "total_attendances", ACTIVITY_CLEAN, AE_TABLE)
    beds = _refused_lines(capacity_raw, CAPACITY_COLUMNS, capacity_rules, "beds_available", CAPACITY_CLEAN, BED_TABLE)
    return ae.unionByName(beds)


# --- staging and mart ------------------------------------------------------------

def stage_activity(table: DataFrame) -> DataFrame:
    """Monthly staging: keep rows with attendances, rename keys, add the band."""
    return table.sparkSession.sql(STAGE_ACTIVITY_SQL, table=table)


def stage_capacity(table: DataFrame) -> DataFrame:
    """Quarterly staging: keep rows with beds, add the occupancy risk band."""
    return table.sparkSession.sql(STAGE_CAPACITY_SQL, table=table)


def staged_from_cleaned(cleaned_ae: DataFrame, cleaned_beds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed and staged rows straight from cleaned ones, without a load: ids are 0, load times NULL."""
    typed = [conform_schema(rows.withColumns({"id": F.lit(0).cast("bigint"), "loaded_at": F.lit(None).cast("timestamp")}), table)
             for rows, table in ((cleaned_ae, AE_TABLE), (cleaned_beds, BED_TABLE))]
    return stage_activity(typed[0]), stage_capacity(typed[1])


def publish_staging(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Publish both staging views over the stored tables and return them."""
    stg_ae = materialize_view(stage_activity(spark.table(AE_TABLE.name)), STAGE_ACTIVITY_VIEW)
    stg_beds = materialize_view(stage_capacity(spark.table(BED_TABLE.name)), STAGE_CAPACITY_VIEW)
    return stg_ae, stg_beds


def latest_snapshots(stg_beds: DataFrame) -> DataFrame:
    """Newest bed snapshot per trust (ties: more beds available, then more
    occupied); no date filter applies before choosing."""
    cols = ["quarter_date", *BED_COLUMNS]
    return latest_per_key(stg_beds.select("trust_code", *cols), ["trust_code"],
                          ["quarter_date", "beds_available", "beds_occupied"], cols)


def kpi_mart(stg_ae: DataFrame, stg_beds: DataFrame) -> DataFrame:
    """Monthly KPIs per trust beside the bed snapshot of the month's quarter —
    one row per snapshot when there are several — or the trust's newest
    snapshot when that quarter has none (``beds_data_available`` false)."""
    facts = stg_ae.select(*MART_COLUMNS[:12])
    snaps = stg_beds.select("trust_code", "quarter_date", *BED_COLUMNS)
    joined = resolve_period_snapshots(
        facts, snaps, key="trust_code", fact_date="reporting_month", snap_date="quarter_date",
        snap_cols=list(BED_COLUMNS), order=["beds_available", "beds_occupied"], grain="quarter",
    )
    return joined.select(*MART_COLUMNS)


def build_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored mart from the staging views; returns the stored table."""
    stg_ae, stg_beds = publish_staging(spark)
    return materialize_table(kpi_mart(stg_ae, stg_beds), MART_TABLE, root)


def publish_models(spark: SparkSession, root: str) -> DataFrame:
    """Build both staging views and the mart as catalog objects that other
    sessions read by name: (model, kind, rows). If the mart can't be built,
    its earlier rows stay."""
    views = {f"{STAGING_NAMESPACE}.{STAGE_ACTIVITY_VIEW}": (STAGE_ACTIVITY_SQL, AE_TABLE),
             f"{STAGING_NAMESPACE}.{STAGE_CAPACITY_VIEW}": (STAGE_CAPACITY_SQL, BED_TABLE)}
    for name, (query, table) in views.items():
        catalog_view(spark, name, query.format(table=table.name))
    materialize_table(kpi_mart(*[spark.table(name) for name in views]), MART_TABLE, root)
    rows = [(name, "view", spark.table(name).count()) for name in views]
    rows.append((MART_TABLE, "table", spark.table(MART_TABLE).count()))
    return spark.createDataFrame(rows, "model string, kind string, rows bigint")


# --- checks ---------------------------------------------------------------------

QUALITY_SUITE: tuple[Check, ...] = (
    Check("S", "unique", "ae_id"),
    Check("S", "not_null", "ae_id"),
    Check("S", "not_null", "reporting_month"),
    Check("S", "not_null", "trust_code"),
    Check("S", "not_null", "total_attendances"),
    Check("S", "not_null", "compliance_rate_pct"),
    Check("S", "not_null", "performance_band"),
    Check("S", "accepted", "performance_band", PERFORMANCE_BANDS),
    Check("C", "not_null", "trust_code"),
    Check("C", "not_null", "quarter_date"),
    Check("C", "not_null", "occupancy_rate_pct"),
    Check("C", "not_null", "occupancy_risk_band"),
    Check("C", "accepted", "occupancy_risk_band", RISK_BANDS),
    Check("M", "not_null", "reporting_month"),
    Check("M", "not_null", "trust_code"),
    Check("M", "not_null", "total_attendances"),
    Check("M", "not_null", "compliance_rate_pct"),
    Check("M", "accepted", "performance_band", PERFORMANCE_BANDS),
    Check("M", "accepted", "occupancy_risk_band", RISK_BANDS),
    Check("M", "range", "compliance_rate_pct", low=0, high=100),
    Check("M", "future", "reporting_month"),
)


def quality_suite(stg_ae: DataFrame, stg_beds: DataFrame, mart: DataFrame,
                  today: dt.date | None = None) -> DataFrame:
    """The 21 checks: (check_name, failures, passed)."""
    return run_checks({"S": stg_ae, "C": stg_beds, "M": mart}, list(QUALITY_SUITE), today)


def release_checked(spark: SparkSession, mart: DataFrame, root: str, held: str, today: dt.date | None = None) -> DataFrame:
    """Replace the released mart by the rows of ``mart`` that pass every check,
    and the dataset ``held`` by the others, each with the checks it fails.

    The release is replaced last, so it stays as it was if anything fails."""
    suite = [check for check in QUALITY_SUITE if check.model == "M"]
    checked = materialize(mart.withColumn("failed_checks", failed_checks(suite, today)), spark, "checked-mart")
    replace_rows(checked.where(F.size("failed_checks") > 0), held)
    return materialize_table(checked.where(F.size("failed_checks") == 0).drop("failed_checks"), RELEASE_TABLE, root)


# --- whole refresh --------------------------------------------------------------

def refresh(spark: SparkSession, activity_raw: DataFrame, capacity_raw: DataFrame,
            clean_root: str, table_root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Clean both feeds, replace both cleaned datasets, validate both loads,
    load both tables and verify stored counts. Any failure raises. Both loads
    are validated, stored and counted before either table changes, so after a
    failure both still hold their earlier rows. Returns (table_name,
    rows_loaded, rows_stored)."""
    create_tables(spark, [AE_TABLE, BED_TABLE], table_root, namespaces=(STAGING_NAMESPACE, "marts"))
    ae_clean = run_clean_activity(spark, activity_raw, f"{clean_root}/{ACTIVITY_FEED}")
    bed_clean = run_clean_capacity(spark, capacity_raw, f"{clean_root}/{CAPACITY_FEED}")
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
    prepared = [prepare_load(ae_clean, AE_TABLE), prepare_load(bed_clean, BED_TABLE)]
    problems = {f"{p.spec.name} {k}": v for p in prepared for k, v in p.violations.items()}
    if problems:
        raise RuntimeError(f"refresh refused before loading: {problems}")
    versions = {p.spec.name: store_load(p, table_root, stamp) for p in prepared}
    for name, version in versions.items():
        use_version(spark, name, version)
    loaded = {p.spec.name: p.rows for p in prepared}
    result = verify_load(spark, loaded)
    log.info("refresh loaded %d rows in total", sum(loaded.values()))
    return result
