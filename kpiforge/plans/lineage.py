"""Which landed lines stand behind each row of the KPI mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.cleaning import drop_missing_keys
from kpiforge.operators.snapshots import resolve_period_snapshots
from kpiforge.plans import hospital as H


def _first_lines(landed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per distinct return, as cleaning keeps it, with the first line that holds it."""
    first = F.min(F.struct("submission_id", "line_no")).alias("_first")
    return H.with_missing_as_null(landed, columns).groupBy(*columns).agg(first).select(*columns, "_first.*")


def mart_lineage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per mart row with the file and line of its activity and bed figures.

    ``bed_match`` tells whether the bed snapshot is of the month's own quarter
    (``exact``), the trust's latest (``latest``) or missing (``none``). Of several
    equal lines the first counts; so does it among equal latest snapshots. The
    lines go through the mart's own rules and snapshot join, with their ids in
    place of the figures."""
    ae = _first_lines(H.landed(spark, feeds_dir, H.ACTIVITY_SOURCE), H.ACTIVITY_COLUMNS)
    ae = H.activity_rules(drop_missing_keys(ae, ["period", "trust_code"]))
    # Counts are whole numbers in the typed tables.
    facts = ae.where(F.round("total_attendances") > 0).select(
        F.col("period_date").alias("reporting_month"), "trust_code",
        F.col("submission_id").alias("activity_submission_id"), F.col("line_no").alias("activity_line_no"))
    beds = _first_lines(H.landed(spark, feeds_dir, H.CAPACITY_SOURCE), H.CAPACITY_COLUMNS)
    beds = H.capacity_rules(drop_missing_keys(beds, ["quarter", "trust_code"]))
    size = [F.round(c).alias(c) for c in H.CAPACITY_COUNTS]
    # The greatest row is chosen, so the ids are negated to prefer the first line.
    place = [(-F.col("submission_id")).alias("_submission"), (-F.col("line_no")).alias("_line")]
    snapshots = beds.where(F.round("beds_available") > 0).select("trust_code", "quarter_date", *size, *place)
    order = [*H.CAPACITY_COUNTS, "_submission", "_line"]
    found = resolve_period_snapshots(facts, snapshots, key="trust_code", fact_date="reporting_month", snap_date="quarter_date",
                                     snap_cols=order, order=order, grain="quarter")
    files = H.landed(spark, feeds_dir, H.MANIFEST_SOURCE)
    named = lambda kind: files.select(F.col("submission_id").alias(f"{kind}_submission_id"), F.col("file_name").alias(f"{kind}_file"))
    found = found.withColumns({"bed_submission_id": -F.col("_submission"), "bed_line_no": -F.col("_line")})
    match = F.when(F.col("_line").isNull(), "none").when(F.col("beds_data_available"), "exact").otherwise("latest")
    return found.join(named("activity"), "activity_submission_id", "left").join(named("bed"), "bed_submission_id", "left").select(
        "activity_submission_id", "activity_line_no", "activity_file", "bed_submission_id", "bed_line_no", "bed_file",
        match.alias("bed_match"), "reporting_month", "trust_code")
