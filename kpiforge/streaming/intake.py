"""Site-level returns, taken in file by file behind a gate.

A sender declares how many rows a file holds. A file with another number of
rows, or with an unreadable period label, changes nothing: it is recorded with
the reason, and later files go on. Rows of an incomplete file are kept aside, so
that the file is taken in if the rest of it lands; usually it is sent again as a
new file. Accepted rows are merged into the current table, where the latest
landing wins per trust, site, department type and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import parse_month
from kpiforge.plans import hospital as H
from kpiforge.session import path_exists
from kpiforge.streaming.landings import ROWS_PER_STEP, run_landings
from kpiforge.streaming.upsert import (
    ACTIVITY_CURRENT,
    ACTIVITY_KEY,
    cleaned_activity_lines,
    merge_current,
    read_current,
)

WRONG_ROW_COUNT, UNREADABLE_PERIOD = "row_count", "unreadable_period"
_FILE = ("submission_id", "file_name", "landed_at", "declared_rows")


class GatedIntake:
    """Handles one step of landings: checks each file and merges the sound ones.

    ``root`` holds ``current/`` (the table), ``checked/`` (a row per file and
    step, with the reason if it is held back) and ``waiting/`` (rows of
    incomplete files)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _with_earlier(self, rows: DataFrame, step: int) -> DataFrame:
        """A step's rows together with those kept aside from earlier parts of the same files."""
        spark, path = rows.sparkSession, f"{self.root}/waiting"
        if not path_exists(spark, path):
            return rows
        waiting = spark.read.parquet(path).where(F.col("step") < step).select(*rows.columns)
        return rows.unionByName(waiting.join(rows.select("submission_id").distinct(), "submission_id", "left_semi"))

    def __call__(self, landed: DataFrame, step: int) -> None:
        spark = landed.sparkSession
        rows = self._with_earlier(landed.drop("file_rows"), step)
        tok = H.with_missing_as_null(rows, H.ACTIVITY_COLUMNS)
        unreadable = F.col("period").isNotNull() & F.col("trust_code").isNotNull() & parse_month("period").isNull()
        files = tok.groupBy(*_FILE).agg(F.count(F.lit(1)).alias("file_rows"), F.count_if(unreadable).alias("unreadable_rows"))
        reason = (F.when(F.col("declared_rows") != F.col("file_rows"), WRONG_ROW_COUNT)
                  .when(F.col("unreadable_rows") > 0, UNREADABLE_PERIOD))
        checked = f"{self.root}/checked/step={step}"
        files.withColumn("reason", reason).write.mode("overwrite").parquet(checked)
        verdicts = spark.read.parquet(checked)
        incomplete = verdicts.where(F.col("reason") == WRONG_ROW_COUNT)
        landed.drop("file_rows").join(incomplete, "submission_id", "left_semi") \
            .write.mode("overwrite").parquet(f"{self.root}/waiting/step={step}")
        accepted = rows.join(verdicts.where("reason IS NULL"), "submission_id", "left_semi")
        merge_current(spark, cleaned_activity_lines(accepted), f"{self.root}/current", ACTIVITY_KEY, ACTIVITY_CURRENT,
                      "period_date", step)


def run_site_intake(spark: SparkSession, source_path: str, files: DataFrame, root: str,
                    max_files_per_trigger: int | None = None, rows_per_step: int = ROWS_PER_STEP) -> DataFrame:
    """Take in every file under ``source_path`` that ``root`` has no record of and return the current table."""
    run_landings(spark, source_path, files.select(*_FILE), root, GatedIntake(root), max_files_per_trigger, rows_per_step)
    current = read_current(spark, f"{root}/current", "period_date", ACTIVITY_CURRENT)
    if current is None:
        empty = spark.read.parquet(source_path).join(files, "submission_id").limit(0)
        return cleaned_activity_lines(empty).select(*ACTIVITY_CURRENT)
    return current.select(*ACTIVITY_CURRENT)


def held_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Files that are held back, for asking their senders to send them again:
    (submission_id, file_name, landed_at, declared_rows, file_rows, unreadable_rows, reason).

    A file of which no row landed at all is held back too, unless it declares none."""
    checked = spark.read.parquet(f"{root.rstrip('/')}/checked")
    columns = ["file_rows", "unreadable_rows", "reason"]
    latest = checked.groupBy("submission_id").agg(F.max_by(F.struct(*columns), "step").alias("_last"))
    none = F.when(F.col("declared_rows") > 0, WRONG_ROW_COUNT)
    listed = files.select(*_FILE).join(latest, "submission_id", "left").select(
        *_FILE, F.coalesce("_last.file_rows", F.lit(0)).alias("file_rows"),
        F.coalesce("_last.unreadable_rows", F.lit(0)).alias("unreadable_rows"),
        F.when(F.col("_last").isNull(), none).otherwise(F.col("_last.reason")).alias("reason"))
    return listed.where("reason IS NOT NULL")
