"""Landed files as a stream, taken in the order in which they landed.

A stored file can hold the rows of many landings, each with its own
submission id; a manifest says when each one landed. Every micro-batch is cut
into steps of whole landings, oldest first, so a long backlog is worked off in
bounded pieces. A step is recorded with all its landings once it is done. After
a stop, the stream hands out the same micro-batch again, and work goes on at the
first step without a record: no landing is lost or taken twice.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.session import path_exists

ROWS_PER_STEP = 50_000_000
_STEPS_PER_BATCH = 1_000_000


def landing_steps(batch: DataFrame, files: DataFrame, rows_per_step: int = ROWS_PER_STEP) -> DataFrame:
    """One row per landing in ``batch``: its manifest columns, ``file_rows`` and ``step``.

    Landings of one hour share a step; a step begins about every
    ``rows_per_step`` rows. Landings that the manifest lacks count as the oldest.
    """
    sizes = batch.groupBy("submission_id").agg(F.count(F.lit(1)).alias("file_rows"))
    hour = F.coalesce(F.date_trunc("hour", "landed_at"), F.lit("1970-01-01").cast("timestamp"))
    landings = sizes.join(files, "submission_id", "left").withColumn("_hour", hour)
    hours = landings.groupBy("_hour").agg(F.sum("file_rows").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    steps = hours.select("_hour", F.floor(F.coalesce(before, F.lit(0)) / rows_per_step).cast("int").alias("step"))
    return landings.join(steps, "_hour").drop("_hour")


class LandingSteps:
    """``foreachBatch`` handler that calls ``handle(rows, step)`` for one step after another.

    ``rows`` are the step's landed rows with their manifest columns and
    ``file_rows``, the number of rows in their landing. Steps are numbered in
    ascending order over all batches. A step that is stopped is handled again
    under the same number, so ``handle`` must replace what it wrote for it.
    """

    def __init__(self, files: DataFrame, root: str, handle: Callable[[DataFrame, int], None],
                 rows_per_step: int = ROWS_PER_STEP):
        self.files = files
        self.root = root.rstrip("/")
        self.handle = handle
        self.rows_per_step = rows_per_step
        self.lock = threading.Lock()

    def _stored_once(self, df: DataFrame, path: str, *partition_by: str) -> DataFrame:
        """``df`` as first written to ``path``, also when a batch is handed out again."""
        spark = df.sparkSession
        if not path_exists(spark, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return spark.read.parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.lock:
            spark = batch.sparkSession
            plan = self._stored_once(landing_steps(batch, self.files, self.rows_per_step),
                                     f"{self.root}/plans/{batch_id}")
            steps = sorted(r["step"] for r in plan.select("step").distinct().collect())
            rows = batch.join(plan, "submission_id")
            if len(steps) > 1:  # so that each step reads only its own rows
                rows = self._stored_once(rows, f"{self.root}/landed/{batch_id}", "step")
            for step in steps:
                number = batch_id * _STEPS_PER_BATCH + step
                record = f"{self.root}/progress/step={number}"
                if not path_exists(spark, f"{record}/_SUCCESS"):
                    self.handle(rows.where(F.col("step") == step).drop("step"), number)
                    plan.where(F.col("step") == step).drop("step").write.mode("overwrite").parquet(record)


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored files under ``path`` as a stream (schema taken from the files)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_landings(spark: SparkSession, source_path: str, files: DataFrame, root: str,
                 handle: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None,
                 rows_per_step: int = ROWS_PER_STEP) -> None:
    """Handle every landing under ``source_path`` that has no record in ``root`` yet, then stop."""
    query = (landed_stream(spark, source_path, max_files_per_trigger).writeStream
             .foreachBatch(LandingSteps(files, root, handle, rows_per_step))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def handled_landings(spark: SparkSession, root: str) -> DataFrame:
    """The record of progress: one row per landing with its manifest columns, ``file_rows`` and ``step``."""
    return spark.read.parquet(f"{root.rstrip('/')}/progress")
