"""Reference SQL (DuckDB dialect) for the hospital jobs and reports.

Each constant states, in plain SQL over the landed tables (``ae_returns``,
``bed_returns``, ``feed_files``, ``site_returns``, ``site_files`` registered as views), what one job returns.
The tests run the Spark job and the SQL over the same small inputs and
compare the results as multisets. The SQL is a specification, not an
execution path: nothing in the library runs it.

Shared building blocks are common table expressions; ``with_ctes`` joins the
ones a query needs.
"""

from __future__ import annotations

from kpiforge.functions.text import MISSING_TOKENS, WHITESPACE_CLASS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = WHITESPACE_CLASS


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(c: str) -> str:
    v = f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.][0-9]*)?') THEN CAST({c} AS DOUBLE) END"
    return f"CASE WHEN ({v}) < 0 THEN 0.0 ELSE ({v}) END"


def _rate(n: str, d: str) -> str:
    return f"round_even({n} / {d} * 100 * 100, 0) / 100"


def _month(c: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}(-[0-9]{{1,2}})?') "
            f"THEN TRY(make_date(CAST(split_part({s}, '-', 1) AS INTEGER), CAST(split_part({s}, '-', 2) AS INTEGER), 1)) END")


def _quarter(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-?[Qq][1-4]') "
            f"THEN make_date(CAST(left({c}, 4) AS INTEGER), CAST(right({c}, 1) AS INTEGER) * 3 - 2, 1) END")


AE_COLS = "period, trust_code, trust_name, site_code, ae_type, total_attendances, seen_within_4hrs, emergency_admissions"
BED_COLS = "quarter, trust_code, trust_name, beds_available, beds_occupied"

CTES: dict[str, str] = {}

CTES["ae_tok"] = f"""ae_tok AS (
  SELECT {', '.join(_tok(c) for c in AE_COLS.split(', '))}, submission_id, line_no
  FROM ae_returns)"""

CTES["bed_tok"] = f"""bed_tok AS (
  SELECT {', '.join(_tok(c) for c in BED_COLS.split(', '))}, submission_id, line_no
  FROM bed_returns)"""

# Row rules without filters: every landed row with its derived values.
CTES["ae_rules"] = f"""ae_rules AS (
  SELECT period, upper({_strip('trust_code')}) AS trust_code, {_strip('trust_name')} AS trust_name,
         site_code, ae_type,
         {_num('total_attendances')} AS total_attendances,
         {_num('seen_within_4hrs')} AS seen_within_4hrs,
         {_num('emergency_admissions')} AS emergency_admissions,
         {_month('period')} AS period_date,
         trust_code AS raw_trust_code, submission_id, line_no
  FROM ae_tok)"""

CTES["bed_rules"] = f"""bed_rules AS (
  SELECT quarter, upper({_strip('trust_code')}) AS trust_code, {_strip('trust_name')} AS trust_name,
         {_num('beds_available')} AS beds_available, {_num('beds_occupied')} AS beds_occupied,
         {_quarter('quarter')} AS quarter_date,
         trust_code AS raw_trust_code, submission_id, line_no
  FROM bed_tok)"""

CTES["ae_clean"] = f"""ae_clean AS (
  SELECT period, trust_code, trust_name, site_code, ae_type,
         total_attendances, seen_within_4hrs, emergency_admissions, period_date,
         {_rate('seen_within_4hrs', 'total_attendances')} AS compliance_rate_pct,
         coalesce({_rate('seen_within_4hrs', 'total_attendances')} < 95, false) AS below_95_target,
         {_rate('emergency_admissions', 'total_attendances')} AS admission_rate_pct
  FROM (
    SELECT period, upper({_strip('trust_code')}) AS trust_code, {_strip('trust_name')} AS trust_name,
           site_code, ae_type,
           {_num('total_attendances')} AS total_attendances,
           {_num('seen_within_4hrs')} AS seen_within_4hrs,
           {_num('emergency_admissions')} AS emergency_admissions,
           {_month('period')} AS period_date
    FROM (SELECT DISTINCT {AE_COLS} FROM ae_tok) d
    WHERE period IS NOT NULL AND trust_code IS NOT NULL) r
  WHERE total_attendances > 0)"""

CTES["bed_clean"] = f"""bed_clean AS (
  SELECT quarter, trust_code, trust_name, beds_available, beds_occupied, quarter_date,
         {_rate('beds_occupied', 'beds_available')} AS occupancy_rate_pct,
         coalesce({_rate('beds_occupied', 'beds_available')} > 92, false) AS high_occupancy
  FROM (
    SELECT quarter, upper({_strip('trust_code')}) AS trust_code, {_strip('trust_name')} AS trust_name,
           {_num('beds_available')} AS beds_available, {_num('beds_occupied')} AS beds_occupied,
           {_quarter('quarter')} AS quarter_date
    FROM (SELECT DISTINCT {BED_COLS} FROM bed_tok) d
    WHERE quarter IS NOT NULL AND trust_code IS NOT NULL) r
  WHERE beds_available > 0)"""

CTES["stg_ae"] = """stg_ae AS (
  SELECT period_date AS reporting_month, trust_code, trust_name, site_code, ae_type,
         CAST(round(total_attendances) AS INTEGER) AS total_attendances,
         CAST(round(seen_within_4hrs) AS INTEGER) AS seen_within_4hrs,
         CAST(round(emergency_admissions) AS INTEGER) AS emergency_admissions,
         CAST(compliance_rate_pct AS DECIMAL(6,2)) AS compliance_rate_pct, below_95_target,
         CAST(admission_rate_pct AS DECIMAL(6,2)) AS admission_rate_pct,
         CASE WHEN compliance_rate_pct >= 95 THEN 'Green' WHEN compliance_rate_pct >= 85 THEN 'Amber'
              ELSE 'Red' END AS performance_band
  FROM ae_clean WHERE round(total_attendances) > 0)"""

CTES["stg_beds"] = """stg_beds AS (
  SELECT quarter_date, trust_code, trust_name,
         CAST(round(beds_available) AS INTEGER) AS beds_available,
         CAST(round(beds_occupied) AS INTEGER) AS beds_occupied,
         CAST(occupancy_rate_pct AS DECIMAL(6,2)) AS occupancy_rate_pct, high_occupancy,
         CASE WHEN occupancy_rate_pct < 85 THEN 'Low risk' WHEN occupancy_rate_pct < 92 THEN 'Moderate risk'
              ELSE 'High risk' END AS occupancy_risk_band
  FROM bed_clean WHERE round(beds_available) > 0)"""

CTES["latest_beds"] = """latest_beds AS (
  SELECT trust_code, quarter_date, beds_available, beds_occupied, occupancy_rate_pct, high_occupancy,
         occupancy_risk_band
  FROM (SELECT *, row_number() OVER (PARTITION BY trust_code ORDER BY quarter_date DESC,
          beds_available DESC NULLS LAST, beds_occupied DESC NULLS LAST) AS rn FROM stg_beds) t
  WHERE rn = 1)"""

CTES["mart"] = """mart AS (
  SELECT a.reporting_month, a.trust_code, a.trust_name, a.site_code, a.ae_type,
         a.total_attendances, a.seen_within_4hrs, a.emergency_admissions,
         a.compliance_rate_pct, a.below_95_target, a.admission_rate_pct, a.performance_band,
         CASE WHEN e.trust_code IS NOT NULL THEN e.beds_available ELSE l.beds_available END AS beds_available,
         CASE WHEN e.trust_code IS NOT NULL THEN e.beds_occupied ELSE l.beds_occupied END AS beds_occupied,
         CASE WHEN e.trust_code IS NOT NULL THEN e.occupancy_rate_pct ELSE l.occupancy_rate_pct END AS occupancy_rate_pct,
         CASE WHEN e.trust_code IS NOT NULL THEN e.high_occupancy ELSE l.high_occupancy END AS high_occupancy,
         CASE WHEN e.trust_code IS NOT NULL THEN e.occupancy_risk_band ELSE l.occupancy_risk_band END AS occupancy_risk_band,
         e.trust_code IS NOT NULL AS beds_data_available
  FROM stg_ae a
  LEFT JOIN stg_beds e ON a.trust_code = e.trust_code
       AND CAST(date_trunc('quarter', a.reporting_month) AS DATE) = e.quarter_date
  LEFT JOIN latest_beds l ON a.trust_code = l.trust_code AND e.trust_code IS NULL)"""

# A trust-month of the staging view: mean compliance and summed attendances.
CTES["trust_month"] = """trust_month AS (
  SELECT trust_code, reporting_month,
         CAST(sum(compliance_rate_pct) AS DOUBLE) / count(compliance_rate_pct) AS mean_compliance,
         CAST(sum(total_attendances) AS BIGINT) AS attendances
  FROM stg_ae GROUP BY trust_code, reporting_month)"""

_DEPS = {
    "ae_rules": ["ae_tok"], "bed_rules": ["bed_tok"],
    "ae_clean": ["ae_tok"], "bed_clean": ["bed_tok"],
    "stg_ae": ["ae_clean"], "stg_beds": ["bed_clean"],
    "latest_beds": ["stg_beds"], "mart": ["stg_ae", "stg_beds", "latest_beds"],
    "trust_month": ["stg_ae"],
}


def with_ctes(needed: list[str], body: str) -> str:
    """``WITH <needed CTEs and their dependencies> <body>``."""
    order: list[str] = []

    def visit(name: str) -> None:
        for dep in _DEPS.get(name, []):
            visit(dep)
        if name not in order:
            order.append(name)

    for n in needed:
        visit(n)
    return "WITH " + ",\n".join(CTES[n] for n in order) + "\n" + body


_MART_SELECT = "SELECT * FROM mart"
_AVG = "CAST(sum({c}) AS DOUBLE) / count({c})"

CLEAN_ACTIVITY_FEED_SQL = with_ctes(["ae_clean"], "SELECT * FROM ae_clean")
CLEAN_CAPACITY_FEED_SQL = with_ctes(["bed_clean"], "SELECT * FROM bed_clean")
STAGE_CAPACITY_SQL = with_ctes(["stg_beds"], "SELECT * FROM stg_beds")
KPI_MART_SQL = with_ctes(["mart"], _MART_SELECT)
LATEST_SNAPSHOT_PER_TRUST_SQL = with_ctes(["latest_beds"], "SELECT * FROM latest_beds")

_CARDS = (f"{_AVG.format(c='compliance_rate_pct')} AS avg_compliance, "
          "CAST(nullif(count_if(below_95_target), 0) AS BIGINT) AS below_target_count, "
          f"{_AVG.format(c='occupancy_rate_pct')} AS avg_occupancy, "
          "CAST(nullif(count_if(high_occupancy), 0) AS BIGINT) AS high_occupancy_count, "
          "CAST(sum(total_attendances) AS BIGINT) AS total_attendances")

DASHBOARD_CARDS_SQL = with_ctes(["mart"], f"SELECT {_CARDS} FROM mart")
MONTHLY_CARDS_SQL = with_ctes(["mart"], f"SELECT reporting_month, {_CARDS} FROM mart GROUP BY reporting_month")


def _mom(by: list[str]) -> str:
    keys = ", ".join(by)
    sel = (keys + ", ") if by else ""
    grp = f"GROUP BY {keys}" if by else ""
    on = "".join(f" AND m.{k} = c.{k}" for k in by)
    return f"""
, monthly AS (SELECT {sel}reporting_month, {_AVG.format(c='compliance_rate_pct')} AS a FROM mart
              GROUP BY {sel}reporting_month),
cur AS (SELECT {sel}max(reporting_month) AS current_month FROM mart {grp})
SELECT {''.join('c.' + k + ', ' for k in by)}c.current_month,
       CAST(c.current_month - INTERVAL 1 MONTH AS DATE) AS previous_month,
       m1.a AS current_avg, m2.a AS previous_avg,
       CASE WHEN m2.a <> 0 THEN (coalesce(m1.a, 0.0) - m2.a) / m2.a * 100 END AS pct_change
FROM cur c
LEFT JOIN monthly m1 ON m1.reporting_month = c.current_month{on.replace('m.', 'm1.')}
LEFT JOIN monthly m2 ON m2.reporting_month = CAST(c.current_month - INTERVAL 1 MONTH AS DATE){on.replace('m.', 'm2.')}"""


MOM_COMPLIANCE_CHANGE_SQL = with_ctes(["mart"], "").rstrip() + _mom([])
MOM_CHANGE_BY_TRUST_SQL = with_ctes(["mart"], "").rstrip() + _mom(["trust_code"])

COMPLIANCE_TREND_SQL = with_ctes(["mart"], f"""
SELECT reporting_month, trust_name, {_AVG.format(c='compliance_rate_pct')} AS avg_compliance,
       count(*) AS rows
FROM mart GROUP BY reporting_month, trust_name""")

OCCUPANCY_BY_TRUST_SQL = with_ctes(["mart"], f"""
SELECT trust_name, avg_occupancy,
       CASE WHEN avg_occupancy < 85 THEN 'Low risk' WHEN avg_occupancy < 92 THEN 'Moderate risk' ELSE 'High risk' END AS risk_band,
       CASE WHEN avg_occupancy < 85 THEN 'Green' WHEN avg_occupancy < 92 THEN 'Amber' ELSE 'Red' END AS status
FROM (SELECT trust_name, {_AVG.format(c='occupancy_rate_pct')} AS avg_occupancy FROM mart GROUP BY trust_name) t""")

TRUST_DRILLDOWN_SQL = with_ctes(["mart"], "SELECT * FROM mart WHERE trust_code IN ('T00000')")

COMPLIANCE_VS_OCCUPANCY_SQL = with_ctes(["mart"], f"""
SELECT trust_name, {_AVG.format(c='compliance_rate_pct')} AS avg_compliance,
       {_AVG.format(c='occupancy_rate_pct')} AS avg_occupancy,
       CAST(sum(total_attendances) AS BIGINT) AS total_attendances
FROM mart GROUP BY trust_name""")

SNAPSHOT_MATCH_SUMMARY_SQL = with_ctes(["mart"], """
SELECT reporting_month, count(*) AS rows,
       count_if(beds_data_available) AS exact,
       count_if(NOT beds_data_available AND beds_available IS NOT NULL) AS fallback,
       count_if(beds_available IS NULL) AS no_snapshot
FROM mart GROUP BY reporting_month""")

MART_GRAIN_DUPLICATES_SQL = with_ctes(["mart"], """
SELECT trust_code, reporting_month, count(*) AS rows, count_if(beds_data_available) AS snapshots
FROM mart WHERE trust_code IS NOT NULL AND reporting_month IS NOT NULL
GROUP BY trust_code, reporting_month HAVING count(*) > 1""")

_ROW_COLS = ("reporting_month, trust_code, trust_name, site_code, ae_type, total_attendances, "
             "seen_within_4hrs, compliance_rate_pct")

COMPLIANCE_OUT_OF_RANGE_ROWS_SQL = with_ctes(["mart"], f"""
SELECT {_ROW_COLS} FROM mart WHERE compliance_rate_pct < 0 OR compliance_rate_pct > 100""")

FUTURE_MONTH_ROWS_SQL = with_ctes(["mart"], f"""
SELECT {_ROW_COLS} FROM mart WHERE reporting_month > DATE '2027-01-09'""")

MONTHLY_BAND_DISTRIBUTION_SQL = with_ctes(["mart"], """
SELECT reporting_month, performance_band, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY reporting_month) AS share
FROM mart GROUP BY reporting_month, performance_band""")

QUARTERLY_RISK_DISTRIBUTION_SQL = with_ctes(["stg_beds"], """
SELECT quarter_date, occupancy_risk_band, count(*) AS rows, count_if(high_occupancy) AS high_occupancy_rows
FROM stg_beds GROUP BY quarter_date, occupancy_risk_band""")

OCCUPANCY_TREND_BY_QUARTER_SQL = with_ctes(["stg_beds"], f"""
SELECT quarter_date, count(*) AS snapshots, {_AVG.format(c='occupancy_rate_pct')} AS avg_occupancy,
       CAST(sum(beds_available) FILTER (WHERE beds_occupied IS NOT NULL) AS BIGINT) AS beds_available,
       CAST(sum(beds_occupied) FILTER (WHERE beds_available IS NOT NULL) AS BIGINT) AS beds_occupied,
       CASE WHEN sum(beds_available) FILTER (WHERE beds_occupied IS NOT NULL) <> 0 THEN
         CAST(sum(beds_occupied) FILTER (WHERE beds_available IS NOT NULL) AS DOUBLE)
         / CAST(sum(beds_available) FILTER (WHERE beds_occupied IS NOT NULL) AS DOUBLE) * 100 END AS pooled_occupancy
FROM stg_beds GROUP BY quarter_date""")

ADMISSION_RATE_BY_MONTH_SQL = with_ctes(["stg_ae"], f"""
SELECT reporting_month, {_AVG.format(c='admission_rate_pct')} AS avg_admission_rate,
       CAST(sum(emergency_admissions) FILTER (WHERE total_attendances IS NOT NULL) AS BIGINT) AS admissions,
       CAST(sum(total_attendances) FILTER (WHERE emergency_admissions IS NOT NULL) AS BIGINT) AS attendances,
       CASE WHEN sum(total_attendances) FILTER (WHERE emergency_admissions IS NOT NULL) <> 0 THEN
         CAST(sum(emergency_admissions) FILTER (WHERE total_attendances IS NOT NULL) AS DOUBLE)
         / CAST(sum(total_attendances) FILTER (WHERE emergency_admissions IS NOT NULL) AS DOUBLE) * 100 END AS pooled_rate
FROM stg_ae GROUP BY reporting_month""")

SITE_MONTHLY_COMPLIANCE_SQL = with_ctes(["stg_ae"], """
SELECT trust_code, site_code, reporting_month,
       CAST(sum(total_attendances) AS BIGINT) AS attendances,
       CAST(sum(seen_within_4hrs) AS BIGINT) AS seen,
       CASE WHEN sum(total_attendances) FILTER (WHERE seen_within_4hrs IS NOT NULL) <> 0 THEN
         CAST(sum(seen_within_4hrs) FILTER (WHERE total_attendances IS NOT NULL) AS DOUBLE)
         / CAST(sum(total_attendances) FILTER (WHERE seen_within_4hrs IS NOT NULL) AS DOUBLE) * 100 END AS compliance_pct,
       count(*) AS rows
FROM stg_ae WHERE site_code IS NOT NULL GROUP BY trust_code, site_code, reporting_month""")

TYPE_MIX_BY_TRUST_SQL = with_ctes(["stg_ae"], """
SELECT trust_code, ae_type, attendances,
       CASE WHEN sum(attendances) OVER (PARTITION BY trust_code) <> 0 THEN
         CAST(attendances AS DOUBLE) / CAST(sum(attendances) OVER (PARTITION BY trust_code) AS DOUBLE) END AS share
FROM (SELECT trust_code, ae_type, CAST(sum(total_attendances) AS BIGINT) AS attendances
      FROM stg_ae GROUP BY trust_code, ae_type) t""")

QUARTERLY_ACTIVITY_VS_BEDS_SQL = with_ctes(["stg_ae", "stg_beds"], f"""
SELECT a.trust_code, a.quarter_date, a.attendances, a.seen, a.compliance_pct, b.avg_occupancy
FROM (SELECT trust_code, CAST(date_trunc('quarter', reporting_month) AS DATE) AS quarter_date,
             CAST(sum(total_attendances) AS BIGINT) AS attendances,
             CAST(sum(seen_within_4hrs) AS BIGINT) AS seen,
             CASE WHEN sum(total_attendances) FILTER (WHERE seen_within_4hrs IS NOT NULL) <> 0 THEN
               CAST(sum(seen_within_4hrs) FILTER (WHERE total_attendances IS NOT NULL) AS DOUBLE)
               / CAST(sum(total_attendances) FILTER (WHERE seen_within_4hrs IS NOT NULL) AS DOUBLE) * 100 END AS compliance_pct
      FROM stg_ae GROUP BY 1, 2) a
LEFT JOIN (SELECT trust_code, quarter_date, {_AVG.format(c='occupancy_rate_pct')} AS avg_occupancy
           FROM stg_beds GROUP BY 1, 2) b
  ON a.trust_code = b.trust_code AND a.quarter_date = b.quarter_date""")

ATTENDANCE_ROLLUP_SQL = with_ctes(["stg_ae"], """
SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       y AS year, q AS quarter, m AS month,
       CAST(sum(total_attendances) AS BIGINT) AS attendances, CAST(sum(seen_within_4hrs) AS BIGINT) AS seen
FROM (SELECT CAST(year(reporting_month) AS INTEGER) AS y, CAST(quarter(reporting_month) AS INTEGER) AS q,
             reporting_month AS m, total_attendances, seen_within_4hrs FROM stg_ae) t
GROUP BY ROLLUP (y, q, m)""")

TRUST_SCORECARD_SQL = with_ctes(["trust_month", "stg_ae"], f"""
SELECT t.trust_code, t.months, r.avg_compliance, t.months_below_95, r.attendances, t.latest_month,
       l.mean_compliance AS latest_compliance
FROM (SELECT trust_code, count(*) AS months, count_if(mean_compliance < 95) AS months_below_95,
             max(reporting_month) AS latest_month FROM trust_month GROUP BY trust_code) t
JOIN (SELECT trust_code, {_AVG.format(c='compliance_rate_pct')} AS avg_compliance,
             CAST(sum(total_attendances) AS BIGINT) AS attendances FROM stg_ae GROUP BY trust_code) r
  ON t.trust_code = r.trust_code
JOIN trust_month l ON l.trust_code = t.trust_code AND l.reporting_month = t.latest_month""")

ROLLING_12M_COMPLIANCE_SQL = with_ctes(["stg_ae"], """
SELECT trust_code, reporting_month,
       CAST(sum(s) OVER w AS DOUBLE) / sum(n) OVER w AS rolling_avg,
       CAST(count(*) OVER w AS INTEGER) AS months_in_window
FROM (SELECT trust_code, reporting_month, sum(compliance_rate_pct) AS s, count(compliance_rate_pct) AS n,
             year(reporting_month) * 12 + month(reporting_month) - 1 AS mi
      FROM stg_ae GROUP BY trust_code, reporting_month) t
WINDOW w AS (PARTITION BY trust_code ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)""")

YEAR_OVER_YEAR_ATTENDANCES_SQL = with_ctes(["trust_month"], """
SELECT c.trust_code, c.reporting_month, c.attendances, p.attendances AS prior_year_attendances,
       CASE WHEN p.attendances <> 0 THEN CAST(c.attendances - p.attendances AS DOUBLE) / p.attendances * 100 END AS pct_change
FROM trust_month c LEFT JOIN trust_month p
  ON p.trust_code = c.trust_code AND p.reporting_month = CAST(c.reporting_month - INTERVAL 12 MONTH AS DATE)""")

SEASONAL_ATTENDANCE_PROFILE_SQL = with_ctes(["trust_month"], """
SELECT CAST(month(reporting_month) AS INTEGER) AS month_of_year, count(*) AS trust_months,
       CAST(sum(attendances) AS DOUBLE) / count(attendances) AS avg_attendances,
       avg(mean_compliance) AS avg_compliance
FROM trust_month GROUP BY 1""")

CONSECUTIVE_BREACH_RUNS_SQL = with_ctes(["trust_month"], """
SELECT trust_code, min(reporting_month) AS run_start, max(reporting_month) AS run_end, CAST(count(*) AS INTEGER) AS months
FROM (SELECT trust_code, reporting_month,
             year(reporting_month) * 12 + month(reporting_month)
             - row_number() OVER (PARTITION BY trust_code ORDER BY reporting_month) AS island
      FROM trust_month WHERE mean_compliance < 95) t
GROUP BY trust_code, island""")

TOP_TRUSTS_BY_ATTENDANCES_SQL = with_ctes(["trust_month"], """
SELECT reporting_month, CAST(rk AS INTEGER) AS rank, trust_code, attendances FROM (
  SELECT *, row_number() OVER (PARTITION BY reporting_month ORDER BY attendances DESC NULLS LAST, trust_code ASC) AS rk
  FROM trust_month) t WHERE rk <= 10""")

WORST_COMPLIANCE_TRUSTS_SQL = with_ctes(["trust_month"], """
SELECT reporting_month, CAST(rk AS INTEGER) AS rank, trust_code, mean_compliance FROM (
  SELECT *, row_number() OVER (PARTITION BY reporting_month ORDER BY mean_compliance ASC, trust_code ASC) AS rk
  FROM trust_month WHERE mean_compliance IS NOT NULL) t WHERE rk <= 10""")

COMPLIANCE_BAND_TRANSITIONS_SQL = with_ctes(["trust_month"], """
SELECT a.band AS from_band, b.band AS to_band, count(*) AS transitions
FROM (SELECT *, CASE WHEN mean_compliance >= 95 THEN 'Green' WHEN mean_compliance >= 85 THEN 'Amber' ELSE 'Red' END AS band
      FROM trust_month) a
JOIN (SELECT *, CASE WHEN mean_compliance >= 95 THEN 'Green' WHEN mean_compliance >= 85 THEN 'Amber' ELSE 'Red' END AS band
      FROM trust_month) b
  ON a.trust_code = b.trust_code AND b.reporting_month = CAST(a.reporting_month + INTERVAL 1 MONTH AS DATE)
GROUP BY 1, 2""")

MISSING_RETURNS_SQL = with_ctes(["ae_clean"], """
SELECT s.trust_code, CAST(s.month AS DATE) AS month
FROM (SELECT trust_code, unnest(generate_series(min(period_date), max(period_date), INTERVAL 1 MONTH)) AS month
      FROM ae_clean WHERE period_date <= DATE '2027-01-09' GROUP BY trust_code) s
LEFT JOIN (SELECT DISTINCT trust_code, period_date FROM ae_clean) c
  ON c.trust_code = s.trust_code AND c.period_date = CAST(s.month AS DATE)
WHERE c.trust_code IS NULL""")

REPORTING_COMPLETENESS_SQL = with_ctes(["ae_clean"], """
SELECT CAST(s.month AS DATE) AS month, count(*) AS expected, count(c.trust_code) AS reporting,
       CAST(count(c.trust_code) AS DOUBLE) / count(*) AS share
FROM (SELECT trust_code, unnest(generate_series(min(period_date), max(period_date), INTERVAL 1 MONTH)) AS month
      FROM ae_clean WHERE period_date <= DATE '2027-01-09' GROUP BY trust_code) s
LEFT JOIN (SELECT DISTINCT trust_code, period_date FROM ae_clean) c
  ON c.trust_code = s.trust_code AND c.period_date = CAST(s.month AS DATE)
GROUP BY 1""")

TRUST_NAME_HISTORY_SQL = with_ctes(["ae_clean"], """
SELECT trust_code, trust_name, min(period_date) AS first_month, max(period_date) AS last_month,
       count(*) AS rows, count(*) OVER (PARTITION BY trust_code) AS names
FROM ae_clean WHERE trust_name IS NOT NULL GROUP BY trust_code, trust_name""")

LATE_RETURNS_SQL = with_ctes(["ae_rules", "bed_rules"], """
SELECT feed, period_start, count(*) AS rows_total,
       count_if(epoch_us(landed_at) > epoch_us(CAST(period_end + INTERVAL 60 DAY AS TIMESTAMP))) AS rows_late,
       count_if(epoch_us(landed_at) > epoch_us(CAST(period_end + INTERVAL 60 DAY AS TIMESTAMP))) / count(*) AS late_share
FROM (SELECT 'ae_attendances' AS feed, r.period_date AS period_start,
             CAST(r.period_date + INTERVAL 1 MONTH AS DATE) AS period_end, f.landed_at
      FROM ae_rules r JOIN feed_files f USING (submission_id) WHERE r.period_date IS NOT NULL
      UNION ALL
      SELECT 'bed_occupancy', r.quarter_date, CAST(r.quarter_date + INTERVAL 3 MONTH AS DATE), f.landed_at
      FROM bed_rules r JOIN feed_files f USING (submission_id) WHERE r.quarter_date IS NOT NULL) t
GROUP BY feed, period_start""")

FEED_FILE_SUMMARY_SQL = with_ctes(["ae_rules", "bed_rules"], """
, lines AS (
  SELECT submission_id, trust_code, period_date AS period_start FROM ae_rules
  UNION ALL SELECT submission_id, trust_code, quarter_date FROM bed_rules)
SELECT f.submission_id, f.feed, f.file_name, f.landed_at,
       count(l.submission_id) AS rows, count(DISTINCT l.trust_code) AS trusts,
       min(l.period_start) AS first_period, max(l.period_start) AS last_period,
       (SELECT min(g.submission_id) FROM feed_files g WHERE g.feed = f.feed AND g.file_name = f.file_name
          AND g.submission_id <> f.submission_id
          AND (g.landed_at < f.landed_at OR (g.landed_at = f.landed_at AND g.submission_id < f.submission_id))) AS twin_of
FROM feed_files f LEFT JOIN lines l ON l.submission_id = f.submission_id
GROUP BY f.submission_id, f.feed, f.file_name, f.landed_at""")

_QUARANTINE = """
, ae_q AS (
  SELECT 'ae_attendances' AS feed, submission_id, line_no,
         CASE WHEN row_number() OVER (PARTITION BY period, raw_trust_code, trust_name_raw, site_code, ae_type,
                                        t_raw, s_raw, e_raw ORDER BY submission_id, line_no) > 1 THEN 'duplicate'
              WHEN period IS NULL OR raw_trust_code IS NULL THEN 'missing_key'
              WHEN period_date IS NULL THEN 'bad_period'
              WHEN total_attendances IS NULL OR total_attendances <= 0 THEN 'no_activity' END AS reason
  FROM (SELECT r.*, t.trust_name AS trust_name_raw, t.total_attendances AS t_raw,
               t.seen_within_4hrs AS s_raw, t.emergency_admissions AS e_raw
        FROM ae_rules r JOIN ae_tok t USING (submission_id, line_no)) x),
bed_q AS (
  SELECT 'bed_occupancy' AS feed, submission_id, line_no,
         CASE WHEN row_number() OVER (PARTITION BY quarter, raw_trust_code, trust_name_raw, a_raw, o_raw
                                      ORDER BY submission_id, line_no) > 1 THEN 'duplicate'
              WHEN quarter IS NULL OR raw_trust_code IS NULL THEN 'missing_key'
              WHEN quarter_date IS NULL THEN 'bad_period'
              WHEN beds_available IS NULL OR beds_available <= 0 THEN 'no_activity' END AS reason
  FROM (SELECT r.*, t.trust_name AS trust_name_raw, t.beds_available AS a_raw, t.beds_occupied AS o_raw
        FROM bed_rules r JOIN bed_tok t USING (submission_id, line_no)) x),
quarantine AS (SELECT * FROM ae_q WHERE reason IS NOT NULL UNION ALL SELECT * FROM bed_q WHERE reason IS NOT NULL)"""

QUARANTINE_REJECTED_ROWS_SQL = with_ctes(["ae_rules", "bed_rules"], "").rstrip() + _QUARANTINE + "\nSELECT * FROM quarantine"

FEED_HEALTH_BY_MONTH_SQL = with_ctes(["ae_rules", "bed_rules"], "").rstrip() + _QUARANTINE + """
, per_file AS (
  SELECT f.submission_id, f.feed, f.file_name, f.landed_at,
         CAST(date_trunc('month', f.landed_at AT TIME ZONE 'UTC') AS DATE) AS landing_month
  FROM feed_files f),
lines AS (SELECT submission_id, count(*) AS n FROM (SELECT submission_id FROM ae_returns UNION ALL
          SELECT submission_id FROM bed_returns) GROUP BY 1),
rej AS (SELECT submission_id, count(*) AS n FROM quarantine GROUP BY 1)
SELECT p.feed, p.landing_month, count(*) AS files, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS rejected,
       count_if(p.file_name LIKE '%\\_rev.csv' ESCAPE '\\') AS revisions,
       count_if(EXISTS (SELECT 1 FROM feed_files g WHERE g.feed = p.feed AND g.file_name = p.file_name
                        AND (g.landed_at < p.landed_at OR (g.landed_at = p.landed_at AND g.submission_id < p.submission_id)))) AS repeats
FROM per_file p LEFT JOIN lines l USING (submission_id) LEFT JOIN rej r USING (submission_id)
GROUP BY p.feed, p.landing_month"""

_CURRENT_AE = """
, keyed AS (
  SELECT r.trust_code, r.site_code, upper(""" + _strip("r.ae_type") + """) AS ae_type, r.period_date, r.trust_name,
         r.total_attendances, r.seen_within_4hrs, r.emergency_admissions,
         """ + _rate("r.seen_within_4hrs", "r.total_attendances") + """ AS compliance_rate_pct,
         coalesce(""" + _rate("r.seen_within_4hrs", "r.total_attendances") + """ < 95, false) AS below_95_target,
         """ + _rate("r.emergency_admissions", "r.total_attendances") + """ AS admission_rate_pct,
         r.submission_id, f.landed_at, r.line_no
  FROM ae_rules r JOIN feed_files f USING (submission_id)
  WHERE r.period IS NOT NULL AND r.raw_trust_code IS NOT NULL AND r.period_date IS NOT NULL
    AND r.total_attendances > 0)"""

CURRENT_ACTIVITY_UPSERT_SQL = with_ctes(["ae_rules"], "").rstrip() + _CURRENT_AE + """
SELECT trust_code, site_code, ae_type, period_date, trust_name, total_attendances, seen_within_4hrs,
       emergency_admissions, compliance_rate_pct, below_95_target, admission_rate_pct, submission_id, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY trust_code, site_code, ae_type, period_date
                                   ORDER BY landed_at DESC, submission_id DESC, line_no DESC) AS rn FROM keyed) t
WHERE rn = 1"""

REVISION_CHANGES_SQL = with_ctes(["ae_rules"], "").rstrip() + _CURRENT_AE + """
SELECT trust_code, site_code, ae_type, period_date, count(DISTINCT submission_id) AS files,
       arg_min(total_attendances, (epoch_us(landed_at), submission_id, line_no)) AS first_total,
       arg_max(total_attendances, (epoch_us(landed_at), submission_id, line_no)) AS latest_total,
       arg_max(total_attendances, (epoch_us(landed_at), submission_id, line_no))
         - arg_min(total_attendances, (epoch_us(landed_at), submission_id, line_no)) AS change
FROM keyed GROUP BY trust_code, site_code, ae_type, period_date HAVING count(DISTINCT submission_id) >= 2"""

CURRENT_CAPACITY_UPSERT_SQL = with_ctes(["bed_rules"], """
, keyed AS (
  SELECT r.trust_code, r.quarter_date, r.trust_name, r.beds_available, r.beds_occupied,
         """ + _rate("r.beds_occupied", "r.beds_available") + """ AS occupancy_rate_pct,
         coalesce(""" + _rate("r.beds_occupied", "r.beds_available") + """ > 92, false) AS high_occupancy,
         r.submission_id, f.landed_at, r.line_no
  FROM bed_rules r JOIN feed_files f USING (submission_id)
  WHERE r.quarter IS NOT NULL AND r.raw_trust_code IS NOT NULL AND r.quarter_date IS NOT NULL
    AND r.beds_available > 0)
SELECT trust_code, quarter_date, trust_name, beds_available, beds_occupied, occupancy_rate_pct, high_occupancy,
       submission_id, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY trust_code, quarter_date
                                   ORDER BY landed_at DESC, submission_id DESC, line_no DESC) AS rn FROM keyed) t
WHERE rn = 1""")

STREAMING_MONTHLY_TOTALS_SQL = with_ctes(["ae_rules"], """
SELECT period_date AS month,
       sum(total_attendances) FILTER (WHERE NOT late) AS attendances,
       count_if(NOT late) AS returns, count_if(late) AS late_rows
FROM (SELECT r.period_date, r.total_attendances,
             epoch_us(f.landed_at) > epoch_us(CAST(r.period_date + INTERVAL 1 MONTH + INTERVAL 90 DAY AS TIMESTAMP)) AS late
      FROM ae_rules r JOIN feed_files f USING (submission_id)
      WHERE r.period IS NOT NULL AND r.raw_trust_code IS NOT NULL AND r.period_date IS NOT NULL
        AND r.total_attendances > 0) t
GROUP BY period_date""")

TRUST_DIMENSION_SQL = with_ctes(["ae_rules", "bed_rules"], """
, rows AS (
  SELECT r.trust_code, r.trust_name, f.landed_at, r.submission_id, r.line_no, 'ae' AS src
  FROM ae_rules r JOIN feed_files f USING (submission_id) WHERE r.raw_trust_code IS NOT NULL
  UNION ALL
  SELECT r.trust_code, r.trust_name, f.landed_at, r.submission_id, r.line_no, 'bed'
  FROM bed_rules r JOIN feed_files f USING (submission_id) WHERE r.raw_trust_code IS NOT NULL)
SELECT trust_code,
       arg_max(trust_name, (epoch_us(landed_at), submission_id, line_no)) FILTER (WHERE trust_name IS NOT NULL) AS trust_name,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       bool_or(src = 'ae') AS in_activity, bool_or(src = 'bed') AS in_beds
FROM rows GROUP BY trust_code""")

LOAD_CONSTRAINT_VIOLATIONS_SQL = with_ctes(["ae_clean", "bed_clean"], """
, v AS (
  SELECT 'raw.ae_attendances' AS table_name, unnest([
    {'c': 'not_null:period', 'n': count_if(period IS NULL)},
    {'c': 'length:period', 'n': count_if(length(period) > 10)},
    {'c': 'not_null:period_date', 'n': count_if(period_date IS NULL)},
    {'c': 'not_null:trust_code', 'n': count_if(trust_code IS NULL)},
    {'c': 'length:trust_code', 'n': count_if(length(trust_code) > 10)},
    {'c': 'length:trust_name', 'n': count_if(length(trust_name) > 250)},
    {'c': 'length:site_code', 'n': count_if(length(site_code) > 10)},
    {'c': 'length:ae_type', 'n': count_if(length(ae_type) > 50)},
    {'c': 'precision:compliance_rate_pct', 'n': count_if(abs(compliance_rate_pct) >= 9999.995)},
    {'c': 'precision:admission_rate_pct', 'n': count_if(abs(admission_rate_pct) >= 9999.995)}]) AS x
  FROM ae_clean
  UNION ALL
  SELECT 'raw.bed_occupancy', unnest([
    {'c': 'not_null:quarter', 'n': count_if(quarter IS NULL)},
    {'c': 'length:quarter', 'n': count_if(length(quarter) > 10)},
    {'c': 'not_null:quarter_date', 'n': count_if(quarter_date IS NULL)},
    {'c': 'not_null:trust_code', 'n': count_if(trust_code IS NULL)},
    {'c': 'length:trust_code', 'n': count_if(length(trust_code) > 10)},
    {'c': 'length:trust_name', 'n': count_if(length(trust_name) > 250)},
    {'c': 'precision:occupancy_rate_pct', 'n': count_if(abs(occupancy_rate_pct) >= 9999.995)}])
  FROM bed_clean)
SELECT table_name, x.c AS constraint_name, CAST(x.n AS BIGINT) AS violations FROM v WHERE x.n > 0""")


def _profile(feed: str, source: str, clean: str, cols: list[str]) -> str:
    nulls = " UNION ALL ".join(
        f"SELECT '{feed}', 'nulls', '{c}', count_if({c} IS NULL) FROM {clean}" for c in cols)
    return f"""SELECT '{feed}' AS feed, 'rows_in' AS metric, CAST(NULL AS VARCHAR) AS column_name, count(*) AS value FROM {source}
UNION ALL SELECT '{feed}', 'rows_out', NULL, count(*) FROM {clean}
UNION ALL SELECT '{feed}', 'leftover_duplicates', NULL, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {clean})) FROM {clean}
UNION ALL {nulls}"""


FEED_QUALITY_REPORT_SQL = with_ctes(["ae_clean", "bed_clean"], f"""
SELECT feed, metric, column_name, CAST(value AS BIGINT) AS value FROM (
{_profile('ae_attendances', 'ae_returns', 'ae_clean', ['period', 'trust_code', 'trust_name', 'site_code', 'ae_type', 'total_attendances', 'seen_within_4hrs', 'emergency_admissions', 'period_date', 'compliance_rate_pct', 'below_95_target', 'admission_rate_pct'])}
UNION ALL
{_profile('bed_occupancy', 'bed_returns', 'bed_clean', ['quarter', 'trust_code', 'trust_name', 'beds_available', 'beds_occupied', 'quarter_date', 'occupancy_rate_pct', 'high_occupancy'])}
) t WHERE metric <> 'nulls' OR value > 0""")

_GROUPS = """
, names AS (SELECT DISTINCT trust_code, trust_name FROM ae_clean WHERE trust_name IS NOT NULL),
edges AS (SELECT DISTINCT a.trust_code AS src, b.trust_code AS dst FROM names a JOIN names b USING (trust_name)),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
codes AS (SELECT DISTINCT trust_code FROM ae_clean),
labelled AS (SELECT c.trust_code, coalesce(min(r.dst), c.trust_code) AS group_code
             FROM codes c LEFT JOIN reach r ON r.src = c.trust_code GROUP BY c.trust_code),
groups AS (SELECT trust_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size FROM labelled)"""

TRUST_IDENTITY_GROUPS_SQL = (with_ctes(["ae_clean"], "").rstrip().replace("WITH ", "WITH RECURSIVE ", 1)
                             + _GROUPS + "\nSELECT trust_code, group_code, group_size FROM groups")

RESTATED_GROUP_ATTENDANCES_SQL = (with_ctes(["ae_clean", "stg_ae"], "").rstrip().replace("WITH ", "WITH RECURSIVE ", 1)
                                  + _GROUPS + """
SELECT g.group_code, a.reporting_month,
       CAST(sum(a.total_attendances) AS BIGINT) AS attendances,
       CAST(sum(a.seen_within_4hrs) AS BIGINT) AS seen,
       CASE WHEN sum(a.total_attendances) FILTER (WHERE a.seen_within_4hrs IS NOT NULL) <> 0 THEN
         CAST(sum(a.seen_within_4hrs) FILTER (WHERE a.total_attendances IS NOT NULL) AS DOUBLE)
         / CAST(sum(a.total_attendances) FILTER (WHERE a.seen_within_4hrs IS NOT NULL) AS DOUBLE) * 100 END AS compliance_pct,
       count(DISTINCT a.trust_code) AS codes
FROM stg_ae a JOIN groups g USING (trust_code)
GROUP BY g.group_code, a.reporting_month""")

# Below the sketch's exact-count threshold the estimate equals the exact count.
APPROX_DISTINCT_TRUSTS_SQL = with_ctes(["stg_ae"], """
SELECT reporting_month, count(DISTINCT trust_code) AS approx_trusts FROM stg_ae GROUP BY reporting_month""")

RUN_QUALITY_SUITE_SQL = with_ctes(["mart"], """
, r AS (
  SELECT 1 AS pos, 'S:unique:ae_id' AS check_name, 0 AS failures
  UNION ALL SELECT 2, 'S:not_null:ae_id', 0
  UNION ALL SELECT 3, 'S:not_null:reporting_month', (SELECT count_if(reporting_month IS NULL) FROM stg_ae)
  UNION ALL SELECT 4, 'S:not_null:trust_code', (SELECT count_if(trust_code IS NULL) FROM stg_ae)
  UNION ALL SELECT 5, 'S:not_null:total_attendances', (SELECT count_if(total_attendances IS NULL) FROM stg_ae)
  UNION ALL SELECT 6, 'S:not_null:compliance_rate_pct', (SELECT count_if(compliance_rate_pct IS NULL) FROM stg_ae)
  UNION ALL SELECT 7, 'S:not_null:performance_band', (SELECT count_if(performance_band IS NULL) FROM stg_ae)
  UNION ALL SELECT 8, 'S:accepted:performance_band', (SELECT count(DISTINCT performance_band) FROM stg_ae
                                                      WHERE performance_band NOT IN ('Green', 'Amber', 'Red'))
  UNION ALL SELECT 9, 'C:not_null:trust_code', (SELECT count_if(trust_code IS NULL) FROM stg_beds)
  UNION ALL SELECT 10, 'C:not_null:quarter_date', (SELECT count_if(quarter_date IS NULL) FROM stg_beds)
  UNION ALL SELECT 11, 'C:not_null:occupancy_rate_pct', (SELECT count_if(occupancy_rate_pct IS NULL) FROM stg_beds)
  UNION ALL SELECT 12, 'C:not_null:occupancy_risk_band', (SELECT count_if(occupancy_risk_band IS NULL) FROM stg_beds)
  UNION ALL SELECT 13, 'C:accepted:occupancy_risk_band', (SELECT count(DISTINCT occupancy_risk_band) FROM stg_beds
                       WHERE occupancy_risk_band NOT IN ('Low risk', 'Moderate risk', 'High risk'))
  UNION ALL SELECT 14, 'M:not_null:reporting_month', (SELECT count_if(reporting_month IS NULL) FROM mart)
  UNION ALL SELECT 15, 'M:not_null:trust_code', (SELECT count_if(trust_code IS NULL) FROM mart)
  UNION ALL SELECT 16, 'M:not_null:total_attendances', (SELECT count_if(total_attendances IS NULL) FROM mart)
  UNION ALL SELECT 17, 'M:not_null:compliance_rate_pct', (SELECT count_if(compliance_rate_pct IS NULL) FROM mart)
  UNION ALL SELECT 18, 'M:accepted:performance_band', (SELECT count(DISTINCT performance_band) FROM mart
                       WHERE performance_band NOT IN ('Green', 'Amber', 'Red'))
  UNION ALL SELECT 19, 'M:accepted:occupancy_risk_band', (SELECT count(DISTINCT occupancy_risk_band) FROM mart
                       WHERE occupancy_risk_band NOT IN ('Low risk', 'Moderate risk', 'High risk'))
  UNION ALL SELECT 20, 'M:range:compliance_rate_pct', (SELECT count_if(compliance_rate_pct < 0 OR compliance_rate_pct > 100) FROM mart)
  UNION ALL SELECT 21, 'M:future:reporting_month', (SELECT count_if(reporting_month > current_date) FROM mart))
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r""")

REFRESH_FEEDS_SQL = with_ctes(["ae_clean", "bed_clean"], """
SELECT 'raw.ae_attendances' AS table_name, count(*) AS rows_loaded, count(*) AS rows_stored FROM ae_clean
UNION ALL
SELECT 'raw.bed_occupancy', count(*), count(*) FROM bed_clean""")

FALLBACK_STALENESS_SQL = with_ctes(["mart"], """
SELECT m.reporting_month, count(*) AS fallback_rows,
       CAST(min(a) AS INTEGER) AS min_months, CAST(max(a) AS INTEGER) AS max_months, avg(a) AS avg_months,
       count_if(a < 0) AS later_snapshots
FROM (SELECT m.reporting_month,
             (year(m.reporting_month) * 12 + month(m.reporting_month))
             - (year(l.quarter_date) * 12 + month(l.quarter_date)) AS a
      FROM mart m JOIN latest_beds l USING (trust_code)
      WHERE NOT m.beds_data_available AND m.beds_available IS NOT NULL) m
GROUP BY m.reporting_month""")

MOM_CHANGE_BY_MONTH_SQL = with_ctes(["mart"], f"""
, monthly AS (SELECT reporting_month AS m, {_AVG.format(c='compliance_rate_pct')} AS a FROM mart GROUP BY reporting_month)
SELECT c.m AS reporting_month, CAST(c.m - INTERVAL 1 MONTH AS DATE) AS previous_month, c.a AS current_avg,
       p.a AS previous_avg, CASE WHEN p.a <> 0 THEN (coalesce(c.a, 0.0) - p.a) / p.a * 100 END AS pct_change
FROM monthly c LEFT JOIN monthly p ON p.m = c.m - INTERVAL 1 MONTH""").replace("\n\n,", "\n,")

COMPLIANCE_CONTROL_CHART_SQL = with_ctes(["trust_month"], """
, points AS (
  SELECT trust_code, reporting_month, mean_compliance AS x, avg(mean_compliance) OVER (PARTITION BY trust_code) AS centre,
         abs(mean_compliance - lag(mean_compliance) OVER (PARTITION BY trust_code ORDER BY reporting_month)) AS moved
  FROM trust_month WHERE mean_compliance IS NOT NULL AND reporting_month <= DATE '2027-01-09'),
sided AS (
  SELECT *, 2.66 * avg(moved) OVER (PARTITION BY trust_code) AS reach,
         CASE WHEN x > centre + 1e-6 THEN 1 WHEN x < centre - 1e-6 THEN -1 ELSE 0 END AS side FROM points),
turns AS (
  SELECT *, side <> coalesce(lag(side) OVER (PARTITION BY trust_code ORDER BY reporting_month), 9) AS turned FROM sided),
runs AS (
  SELECT *, count_if(turned) OVER (PARTITION BY trust_code ORDER BY reporting_month) AS run FROM turns)
SELECT trust_code, reporting_month, x AS compliance, centre, centre - reach AS lower, centre + reach AS upper,
       coalesce(x < centre - reach - 1e-6 OR x > centre + reach + 1e-6, false) AS outside,
       side <> 0 AND count(*) OVER (PARTITION BY trust_code, run) >= 7 AS shift
FROM runs""").replace("\n\n,", "\n,")

_KEYED = with_ctes(["ae_rules"], "").rstrip() + _CURRENT_AE


def _sites(sql: str) -> str:
    """A query over the monthly feed as one over the feed by site."""
    return sql.replace("ae_returns", "site_returns").replace("feed_files", "site_files")


_LATEST = "row_number() OVER (PARTITION BY {by}trust_code, site_code, ae_type, period_date ORDER BY landed_at DESC, submission_id DESC, line_no DESC{tie}) = 1"

PUBLICATION_HISTORY_SQL = _KEYED + f"""
, dates AS (SELECT CAST(unnest(generate_series(DATE '2019-03-01', DATE '2027-01-01', INTERVAL 1 MONTH)) AS DATE) AS published
            UNION ALL SELECT DATE '2027-01-09'),
known AS (SELECT published, k.* FROM dates JOIN keyed k ON k.landed_at < published
          QUALIFY {_LATEST.format(by='published, ', tie='')}),
totals AS (
  SELECT published, period_date AS reporting_month, count(*) AS returns, CAST(round(sum(total_attendances)) AS BIGINT) AS attendances,
         sum(seen_within_4hrs) / sum(total_attendances) FILTER (seen_within_4hrs IS NOT NULL) * 100 AS compliance_pct
  FROM known GROUP BY published, period_date)
SELECT *, attendances - lag(attendances) OVER (PARTITION BY reporting_month ORDER BY published) AS change FROM totals"""

SITE_ROLLUP_CONSISTENCY_SQL = f"""
WITH both_feeds AS (
  SELECT *, 0 AS by_site FROM ({_KEYED} SELECT * FROM keyed)
  UNION ALL SELECT *, 1 AS by_site FROM ({_sites(_KEYED)} SELECT * FROM keyed)),
newest AS (SELECT * FROM both_feeds QUALIFY {_LATEST.format(by='', tie=', by_site DESC')})
SELECT trust_code, period_date AS reporting_month,
       CAST(round(sum(total_attendances) FILTER (site_code IS NULL)) AS BIGINT) AS trust_total,
       CAST(round(sum(total_attendances) FILTER (site_code IS NOT NULL)) AS BIGINT) AS site_total,
       count(DISTINCT site_code) AS sites, site_total - trust_total AS difference
FROM newest GROUP BY trust_code, period_date
HAVING count(site_code) > 0 AND count(*) > count(site_code)"""

_SITE_FILES = """
, checked AS (
  SELECT f.submission_id, f.file_name, f.landed_at, f.declared_rows, count(r.line_no) AS file_rows,
         count_if(r.period IS NOT NULL AND r.raw_trust_code IS NOT NULL AND r.period_date IS NULL) AS unreadable_rows
  FROM site_files f LEFT JOIN ae_rules r USING (submission_id) GROUP BY ALL)"""

SITE_FEED_INTAKE_SQL = _sites(_KEYED) + _SITE_FILES + f"""
SELECT trust_code, site_code, ae_type, period_date, trust_name, total_attendances, seen_within_4hrs,
       emergency_admissions, compliance_rate_pct, below_95_target, admission_rate_pct, submission_id, landed_at
FROM keyed WHERE submission_id IN (SELECT submission_id FROM checked
                                   WHERE coalesce(declared_rows = file_rows, true) AND unreadable_rows = 0)
QUALIFY {_LATEST.format(by='', tie='')}"""

HELD_SITE_FILES_SQL = _sites(_KEYED) + _SITE_FILES + """
SELECT *, CASE WHEN declared_rows <> file_rows THEN 'row_count' ELSE 'unreadable_period' END AS reason
FROM checked WHERE declared_rows <> file_rows OR unreadable_rows > 0"""


def _refused(feed: str, rules: str, label: str, date: str, files: str) -> str:
    bad = f"{label} IS NOT NULL AND raw_trust_code IS NOT NULL AND {date} IS NULL"
    return f"""
SELECT '{feed}' AS feed, submission_id, file_name, landed_at, count(*) AS rows, count_if({bad}) AS unreadable_rows,
       count(DISTINCT CASE WHEN {bad} THEN {label} END) AS labels,
       arg_min({label}, line_no) FILTER ({bad}) AS example_label
FROM ({with_ctes([rules], f'SELECT * FROM {rules}')}) JOIN {files} USING (submission_id)
GROUP BY submission_id, file_name, landed_at HAVING count_if({bad}) > 0"""


REFUSED_FILES_REPORT_SQL = " UNION ALL ".join([
    _refused("ae_attendances", "ae_rules", "period", "period_date", "feed_files"),
    _refused("bed_occupancy", "bed_rules", "quarter", "quarter_date", "feed_files"),
    _sites(_refused("site_attendances", "ae_rules", "period", "period_date", "feed_files")),
])

RELEASE_CHECKED_MART_SQL = with_ctes(["mart"], """
SELECT * FROM mart
WHERE reporting_month IS NOT NULL AND trust_code IS NOT NULL AND total_attendances IS NOT NULL
  AND compliance_rate_pct IS NOT NULL AND compliance_rate_pct BETWEEN 0 AND 100 AND reporting_month <= DATE '2027-01-09'
  AND coalesce(performance_band IN ('Green', 'Amber', 'Red'), true)
  AND coalesce(occupancy_risk_band IN ('Low risk', 'Moderate risk', 'High risk'), true)""")


def _mart_before(moment: str) -> str:
    """The mart over the files that landed before ``moment``."""
    known = "(SELECT * FROM {t} WHERE submission_id IN (SELECT submission_id FROM feed_files WHERE landed_at < TIMESTAMPTZ '" + moment + "'))"
    sql = with_ctes(["mart"], "SELECT * FROM mart")
    for table in ("ae_returns", "bed_returns"):
        sql = sql.replace(f"FROM {table}", "FROM " + known.format(t=table))
    return sql


MART_CHANGE_FEED_SQL = f"""
WITH older AS ({_mart_before('2026-11-01 00:00:00+00')}), newer AS ({_mart_before('2027-01-09 00:00:00+00')})
SELECT CASE WHEN sum(_n) < 0 THEN 'delete' ELSE 'insert' END AS change, CAST(abs(sum(_n)) AS BIGINT) AS copies, * EXCLUDE (_n)
FROM (SELECT *, -1 AS _n FROM older UNION ALL SELECT *, 1 FROM newer) GROUP BY ALL HAVING sum(_n) <> 0"""
