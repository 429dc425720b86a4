"""A KPI mart kept current as monthly and bed files land.

Both feeds are cleaned incrementally (:mod:`kpiforge.streaming.ingest`).
After each committed batch of either feed, the mart rows of every trust the
batch touched are recomputed from the cleaned data of both feeds: a new bed
snapshot can change a trust's exact match or its newest-snapshot fallback,
and a new month adds rows. The mart is stored in hash buckets of the trust
code, and a restatement rewrites only the buckets of the touched trusts
(dynamic partition overwrite), so no stale row of a restated trust remains
and untouched trusts are not rewritten.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.plans import hospital as H
from kpiforge.session import path_exists
from kpiforge.sources.versions import current_version, read_current, replace_rows
from kpiforge.streaming.ingest import ACTIVITY, CAPACITY, run_incremental

DEFAULT_BUCKETS = 64


def trust_bucket(col: str = "trust_code", buckets: int = DEFAULT_BUCKETS) -> F.Column:
    """Hash bucket of a trust code (the streaming mart's storage partition)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


class MartRestater:
    """Recompute the mart rows of the trusts that new cleaned batches touched.

    Which batches are already reflected in the mart is stored beside it (the
    last restated batch id of each feed), and is advanced only after the
    restated rows are written. A stop at any point is therefore repaired by
    the next :meth:`flush`: batches committed by the streams but not yet
    restated are found from the cleaned data itself.

    With ``each_batch`` the mart is restated after every batch (a stream
    running continuously); otherwise :meth:`flush` is called once when a run
    that processes everything available has finished both feeds.
    """

    def __init__(self, root: str, buckets: int = DEFAULT_BUCKETS, each_batch: bool = True):
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.each_batch = each_batch
        self.lock = threading.Lock()

    @property
    def mart_path(self) -> str:
        return f"{self.root}/mart"

    @property
    def marker_path(self) -> str:
        return f"{self.root}/restated"

    def cleaned(self, spark: SparkSession, feed: str) -> DataFrame | None:
        path = f"{self.root}/{feed}/cleaned"
        return spark.read.parquet(path) if path_exists(spark, path) else None

    def __call__(self, batch_rows: DataFrame, batch_id: int) -> None:
        if self.each_batch:
            self.flush(batch_rows.sparkSession)

    def _restated(self, spark: SparkSession) -> dict[str, int]:
        if current_version(spark, self.marker_path) is None:
            return {}
        return {r.feed: r.batch_id for r in read_current(spark, self.marker_path).collect()}

    def flush(self, spark: SparkSession) -> None:
        """Restate every bucket touched by batches not yet reflected."""
        with self.lock:
            done = self._restated(spark)
            feeds = {f.name: self.cleaned(spark, f.name) for f in (ACTIVITY, CAPACITY)}
            touched: set[int] = set()
            latest: dict[str, int] = {}
            for name, df in feeds.items():
                if df is None:
                    continue
                new = df.where(F.col("batch_id") > done.get(name, -1))
                stats = new.groupBy(trust_bucket(buckets=self.buckets).alias("b")).agg(F.max("batch_id").alias("m"))
                for r in stats.collect():  # at most one row per bucket
                    touched.add(r.b)
                    latest[name] = max(latest.get(name, -1), r.m)
            ae, beds = feeds[ACTIVITY.name], feeds[CAPACITY.name]
            if touched and ae is not None:
                pick = trust_bucket(buckets=self.buckets).isin(sorted(touched))
                ae_rows = ae.where(pick).select(*H.ACTIVITY_CLEAN)
                if beds is not None:
                    bed_rows = beds.where(pick).select(*H.CAPACITY_CLEAN)
                else:
                    bed_rows = _empty(spark, CAPACITY)
                stg_ae, stg_beds = H.staged_from_cleaned(ae_rows, bed_rows)
                mart = H.kpi_mart(stg_ae, stg_beds).withColumn("trust_bucket", trust_bucket(buckets=self.buckets))
                # Cleaned rows are only ever appended, so a restated bucket never
                # becomes empty and the dynamic overwrite replaces every stale row.
                (mart.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("trust_bucket").parquet(self.mart_path))
            elif ae is None:
                return  # no monthly rows yet: nothing to restate, keep the bed batches pending
            marker = {**done, **latest}
            if marker != done:
                rows = spark.createDataFrame(sorted(marker.items()), "feed string, batch_id bigint")
                replace_rows(rows.coalesce(1), self.marker_path)

    def result(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.mart_path):
            stg_ae, stg_beds = H.staged_from_cleaned(_empty(spark, ACTIVITY), _empty(spark, CAPACITY))
            return H.kpi_mart(stg_ae, stg_beds)
        return spark.read.parquet(self.mart_path).select(*H.MART_COLUMNS)


def _empty(spark: SparkSession, spec) -> DataFrame:
    sample = spark.createDataFrame([tuple([None] * len(spec.columns))], ", ".join(f"{c} string" for c in spec.columns))
    return spark.createDataFrame([], spec.clean_rules(sample).select(*spec.output).schema)


def run_streaming_mart(spark: SparkSession, activity_path: str, capacity_path: str, root: str,
                       max_files_per_trigger: int | None = None, files: DataFrame | None = None) -> DataFrame:
    """Process every landed file of both feeds (resuming from checkpoints),
    restate the mart rows of every trust the new files touched, and return
    the stored mart."""
    restater = MartRestater(root, each_batch=False)
    run_incremental(spark, activity_path, ACTIVITY, f"{root}/{ACTIVITY.name}", max_files_per_trigger, restater, files)
    run_incremental(spark, capacity_path, CAPACITY, f"{root}/{CAPACITY.name}", max_files_per_trigger, restater, files)
    restater.flush(spark)
    return restater.result(spark)
