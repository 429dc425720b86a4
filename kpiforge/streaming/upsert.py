"""Current-state tables maintained by merging landed files.

A revised return replaces the earlier one for the same key only when it
landed later (ties: larger submission id, then larger line number). The
merge is ``max by (landed_at, submission_id, line_no)`` per key over the old
table and the new rows — associative, commutative and idempotent — so the
final table does not depend on the order files are merged in, and merging a
file twice changes nothing.

The table is stored partitioned by period, copy on write: each merge writes
only the periods its rows touch into a new version folder, and readers take
every period from its newest committed version. A file of one month costs
one month's rewrite, and readers never see a merge half done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import normalize_text
from kpiforge.session import materialize

ACTIVITY_KEY = ("trust_code", "site_code", "ae_type", "period_date")
CAPACITY_KEY = ("trust_code", "quarter_date")

ACTIVITY_CURRENT = ("trust_code", "site_code", "ae_type", "period_date", "trust_name",
                    "total_attendances", "seen_within_4hrs", "emergency_admissions",
                    "compliance_rate_pct", "below_95_target", "admission_rate_pct",
                    "submission_id", "landed_at")
CAPACITY_CURRENT = ("trust_code", "quarter_date", "trust_name", "beds_available", "beds_occupied",
                    "occupancy_rate_pct", "high_occupancy", "submission_id", "landed_at")

_ORDER = ("landed_at", "submission_id", "line_no")


def activity_keyed(rows: DataFrame) -> DataFrame:
    """Department type compared trimmed and upper-cased."""
    return rows.withColumn("ae_type", normalize_text("ae_type", upper=True))


def latest_by_key(rows: DataFrame, key, columns) -> DataFrame:
    """One row per key: the latest landing (NULL key parts compare equal).
    A hash aggregate of ``max(struct(order, values))``: partial maximums
    before the shuffle, so a hot key costs no more than a cold one."""
    rest = [c for c in columns if c not in key]
    best = F.max(F.struct(*[F.col(c) for c in _ORDER], *[F.col(c).alias(f"_v_{c}") for c in rest if c not in _ORDER]))
    picked = rows.groupBy(*key).agg(best.alias("_b"))
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
        elif c in _ORDER:
            out.append(F.col(f"_b.{c}").alias(c))
        else:
            out.append(F.col(f"_b._v_{c}").alias(c))
    return picked.select(*out, F.col("_b.line_no").alias("line_no"))


def committed_partitions(spark: SparkSession, path: str, partition: str,
                         exclude_version: int | None = None) -> dict[str, tuple[int, str]]:
    """For each partition value, the newest committed version holding it:
    ``{value: (version, partition folder)}``. A version counts once its
    ``_SUCCESS`` marker exists, i.e. once its write job has committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    newest: dict[str, tuple[int, str]] = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/v=*/{partition}=*")) or []:
        folder = status.getPath()
        version = int(folder.getParent().getName().split("=", 1)[1])
        if version == exclude_version or not fs.exists(jvm.org.apache.hadoop.fs.Path(folder.getParent(), "_SUCCESS")):
            continue
        value = folder.getName().split("=", 1)[1]
        if value not in newest or newest[value][0] < version:
            newest[value] = (version, folder.toString())
    return newest


def read_current(spark: SparkSession, path: str, partition: str, columns,
                 only: list[str] | None = None, exclude_version: int | None = None) -> DataFrame | None:
    """The current table: each partition read from its newest committed
    version (optionally only the listed partition values)."""
    newest = committed_partitions(spark, path, partition, exclude_version)
    folders = [f for value, (_, f) in sorted(newest.items()) if only is None or value in only]
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders).select(*columns, "line_no")


def merge_current(spark: SparkSession, batch: DataFrame, path: str, key, columns, partition: str,
                  version: int) -> None:
    """Merge ``batch`` (cleaned rows with landed_at, submission_id, line_no)
    into the current table at ``path`` as version ``version``.

    Copy on write: only the partitions the batch touches are read (from their
    newest committed version) and written, into a new ``v=<version>`` folder.
    Files already published are never changed, so readers see either the
    previous or the new state of a partition, never a half-written one; a
    retried batch rewrites its own version folder only."""
    incoming = materialize(batch.select(*columns, "line_no"), spark, "current-batch")
    touched = [str(r[0]) for r in incoming.select(partition).distinct().collect()]  # bounded by the calendar
    if not touched:
        return
    combined = incoming
    existing = read_current(spark, path, partition, columns, only=touched, exclude_version=version)
    if existing is not None:
        combined = incoming.unionByName(existing)
    merged = latest_by_key(combined, key, columns)
    merged.write.mode("overwrite").partitionBy(partition).parquet(f"{path}/v={version}")


class CurrentTableMerger:
    """``foreachBatch`` handler: clean each landed line on its own, attach
    its file's landing time and merge the batch into the current table."""

    def __init__(self, rows_fn, path: str, key, columns, partition: str):
        self.rows_fn = rows_fn
        self.path = path
        self.key = key
        self.columns = columns
        self.partition = partition

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_current(batch.sparkSession, self.rows_fn(batch), self.path, self.key, self.columns, self.partition,
                      batch_id)


def cleaned_activity_lines(landed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Landed monthly lines cleaned one by one (no removal of repeats), with
    the landing time of ``files``, or their own if they have it already;
    lines without keys, with an unreadable month or without attendances are
    skipped. Department type is trimmed and upper-cased."""
    from kpiforge.plans import hospital as H

    tok = H.with_missing_as_null(landed, H.ACTIVITY_COLUMNS).dropna(subset=["period", "trust_code"])
    rows = H.activity_rules(tok).where(F.col("period_date").isNotNull() & (F.col("total_attendances") > 0))
    if files is not None:
        rows = rows.join(files.select("submission_id", "landed_at"), "submission_id")
    return activity_keyed(rows)


def cleaned_capacity_lines(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Landed quarterly lines cleaned one by one; failing lines are skipped."""
    from kpiforge.plans import hospital as H

    tok = H.with_missing_as_null(landed, H.CAPACITY_COLUMNS).dropna(subset=["quarter", "trust_code"])
    rows = H.capacity_rules(tok).where(F.col("quarter_date").isNotNull() & (F.col("beds_available") > 0))
    return rows.join(files.select("submission_id", "landed_at"), "submission_id")


def run_upsert(spark: SparkSession, source_path: str, files: DataFrame, root: str, feed: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every landed file under ``source_path`` into the current table
    in ``root`` (resuming from its checkpoint) and return the table."""
    from kpiforge.streaming.landings import landed_stream

    if feed == "activity":
        merger = CurrentTableMerger(lambda b: cleaned_activity_lines(b, files), f"{root}/current",
                                    ACTIVITY_KEY, ACTIVITY_CURRENT, "period_date")
        columns, partition = ACTIVITY_CURRENT, "period_date"
    else:
        merger = CurrentTableMerger(lambda b: cleaned_capacity_lines(b, files), f"{root}/current",
                                    CAPACITY_KEY, CAPACITY_CURRENT, "quarter_date")
        columns, partition = CAPACITY_CURRENT, "quarter_date"
    query = (landed_stream(spark, source_path, max_files_per_trigger).writeStream
             .foreachBatch(merger)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    current = read_current(spark, f"{root}/current", partition, columns)
    if current is None:
        return spark.createDataFrame([], merger_schema(spark, feed, files)).select(*columns)
    return current.select(*columns)


def merger_schema(spark: SparkSession, feed: str, files: DataFrame):
    """Schema of the current table when no row has been merged yet."""
    from kpiforge.plans import hospital as H

    cols = H.ACTIVITY_COLUMNS if feed == "activity" else H.CAPACITY_COLUMNS
    sample = spark.createDataFrame([], ", ".join(f"{c} string" for c in cols) + ", submission_id bigint, line_no int")
    lines = cleaned_activity_lines(sample, files) if feed == "activity" else cleaned_capacity_lines(sample, files)
    return lines.select(*(ACTIVITY_CURRENT if feed == "activity" else CAPACITY_CURRENT)).schema
