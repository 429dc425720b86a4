"""Running national monthly totals from the streamed monthly feed.

Each landed line is cleaned on its own; a line counts for its month when its
file landed no more than ``allowed_lateness_days`` after the month ended,
otherwise it is dropped as late (and counted as such). The totals are a
streaming aggregation keyed by month: Spark keeps the running sums in its
state store, checkpointed with the stream, so a restart resumes without
counting any file twice. State holds one row per calendar month, so it stays
small however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import days_after
from kpiforge.plans import hospital as H
from kpiforge.streaming.landings import landed_stream

ALLOWED_LATENESS_DAYS = 90


def monthly_totals(lines: DataFrame, allowed_lateness_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """(month, attendances, returns, late_rows) from cleaned lines with
    ``period_date``, ``total_attendances`` and ``landed_at``."""
    month_end = F.add_months("period_date", 1)
    late = days_after("landed_at", month_end) > allowed_lateness_days
    return lines.groupBy(F.col("period_date").alias("month")).agg(
        F.sum(F.when(~late, F.col("total_attendances"))).alias("attendances"),
        F.count_if(~late).alias("returns"),
        F.count_if(late).alias("late_rows"),
    )


def run_monthly_totals(spark: SparkSession, source_path: str, files: DataFrame, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every landed file under ``source_path`` into the running totals
    stored at ``root/totals`` and return them."""
    stream = landed_stream(spark, source_path, max_files_per_trigger)
    tok = H.with_missing_as_null(stream, H.ACTIVITY_COLUMNS).dropna(subset=["period", "trust_code"])
    rows = H.activity_rules(tok).where(F.col("period_date").isNotNull() & (F.col("total_attendances") > 0))
    lines = rows.join(files.select("submission_id", "landed_at"), "submission_id")
    out = f"{root}/totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (monthly_totals(lines).writeStream.outputMode("complete")
             .foreachBatch(publish)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(out)
