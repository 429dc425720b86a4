"""Incremental cleaning of landed files with Structured Streaming.

Landings are taken oldest first, in steps of whole ones
(:mod:`kpiforge.streaming.landings`). For each step:

1. missing-value tokens become NULL;
2. files whose rows carry an unreadable period label are refused whole and
   recorded in a ``refused`` dataset; their rows take no further part;
3. rows equal in every feed column to a row already accepted (in this step
   or any earlier one) are dropped. Accepted rows are remembered as SHA-256
   digests of their feed columns, stored by period so a step only reads the
   digests of the periods it reports;
4. the remaining rows go through the cleaning rules and are appended to the
   cleaned dataset.

Every write of step ``b`` replaces the ``batch_id=b`` partition (dynamic
partition overwrite) and the digests of step ``b`` are excluded when step
``b`` checks for repeats. A step retried after a failure therefore rewrites
exactly what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.cleaning import drop_duplicates
from kpiforge.plans import hospital as H
from kpiforge.session import materialize, path_exists
from kpiforge.streaming.landings import ROWS_PER_STEP, run_landings

REFUSED_COLUMNS = ("submission_id", "file_name", "landed_at", "rows", "unreadable_rows", "labels", "example_label")


@dataclass(frozen=True)
class FeedSpec:
    name: str
    columns: tuple[str, ...]
    label: str
    parse: Callable
    clean_rules: Callable[[DataFrame], DataFrame]
    activity: str
    output: tuple[str, ...]


ACTIVITY = FeedSpec(H.ACTIVITY_FEED, H.ACTIVITY_COLUMNS, "period", H.parse_month, H.activity_rules,
                    "total_attendances", H.ACTIVITY_CLEAN)
SITES = replace(ACTIVITY, name=H.SITE_FEED)
CAPACITY = FeedSpec(H.CAPACITY_FEED, H.CAPACITY_COLUMNS, "quarter", H.parse_quarter, H.capacity_rules,
                    "beds_available", H.CAPACITY_CLEAN)


def row_digest(cols) -> F.Column:
    """SHA-256 of the columns' values; NULL and empty text differ."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


class IncrementalCleaner:
    """Cleans landed files step by step.

    ``root`` holds ``cleaned/``, ``seen/`` (digests) and ``refused/``.
    ``on_commit(batch_df_cleaned, batch_id)`` runs after a step's cleaned
    rows are written (the streaming mart restates from there).
    """

    def __init__(self, spec: FeedSpec, root: str, on_commit: Callable | None = None):
        self.spec = spec
        self.root = root.rstrip("/")
        self.on_commit = on_commit

    @property
    def cleaned_path(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def seen_path(self) -> str:
        return f"{self.root}/seen"

    @property
    def refused_path(self) -> str:
        return f"{self.root}/refused"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spec = self.spec
        tok = H.with_missing_as_null(batch, spec.columns)
        parsed = spec.parse(F.col(spec.label))
        unreadable = tok.where(F.col(spec.label).isNotNull() & F.col("trust_code").isNotNull() & parsed.isNull())
        refused = unreadable.groupBy("submission_id", "file_name", "landed_at").agg(
            F.max("file_rows").alias("rows"), F.count(F.lit(1)).alias("unreadable_rows"),
            F.count_distinct(spec.label).alias("labels"), F.min_by(spec.label, "line_no").alias("example_label"))
        _write_batch(refused.withColumn("batch_id", F.lit(batch_id)), self.refused_path)
        accepted = tok.join(refused_files(spark, self.root).where(F.col("batch_id") == batch_id), "submission_id", "left_anti")

        period_key = F.coalesce(F.date_format(parsed, "yyyy-MM"), F.lit("none"))
        # Repeats within the step are found by the columns themselves: that needs no sort,
        # and digests, which hardly compress, are neither shuffled nor stored with the rows.
        digest = row_digest(spec.columns).alias("_digest")
        rows = drop_duplicates(accepted.select(*spec.columns, period_key.alias("_pk")))
        new = materialize(rows, spark, f"{spec.name}-batch-{batch_id}")
        touched = [r[0] for r in new.select("_pk").distinct().collect()]  # bounded by the calendar
        if path_exists(spark, self.seen_path) and touched:
            seen = (spark.read.parquet(self.seen_path)
                    .where(F.col("_pk").isin(touched) & (F.col("batch_id") != batch_id))
                    .select("_pk", "_digest"))
            unseen = new.select("*", digest).join(seen, ["_pk", "_digest"], "left_anti").drop("_digest")
            new = materialize(unseen, spark, f"{spec.name}-batch-{batch_id}-new")

        keyed = new.dropna(subset=[spec.label, "trust_code"])
        cleaned = spec.clean_rules(keyed.drop("_pk"))
        cleaned = cleaned.where(F.col(spec.activity) > 0).select(*spec.output).withColumn("batch_id", F.lit(batch_id))
        _write_batch(cleaned, self.cleaned_path)
        _write_batch(new.select("_pk", digest).withColumn("batch_id", F.lit(batch_id)), self.seen_path,
                     extra_partition="_pk")
        if self.on_commit is not None:
            self.on_commit(spark.read.parquet(self.cleaned_path).where(F.col("batch_id") == batch_id), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """All cleaned rows so far (without the batch column)."""
        if not path_exists(spark, self.cleaned_path):
            return spark.createDataFrame([], _empty_schema(spark, self.spec))
        return spark.read.parquet(self.cleaned_path).select(*self.spec.output)


def _empty_schema(spark: SparkSession, spec: FeedSpec):
    sample = spark.createDataFrame([tuple([None] * len(spec.columns))],
                                   ", ".join(f"{c} string" for c in spec.columns))
    return spec.clean_rules(sample).select(*spec.output).schema


def _write_batch(df: DataFrame, path: str, extra_partition: str | None = None) -> None:
    parts = ["batch_id"] + ([extra_partition] if extra_partition else [])
    # Digests are hexadecimal text, which zstd stores in half its length and the default codec doesn't.
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*parts).parquet(path))


def run_incremental(spark: SparkSession, source_path: str, spec: FeedSpec, root: str,
                    max_files_per_trigger: int | None = None, on_commit: Callable | None = None,
                    files: DataFrame | None = None, rows_per_step: int = ROWS_PER_STEP) -> IncrementalCleaner:
    """Clean every landing under ``source_path`` that ``root`` has no record of, then stop.
    Run it again when more land. ``files`` is their manifest (submission_id,
    file_name, landed_at); without it, all count as landed at once."""
    if files is None:
        files = spark.createDataFrame([], "submission_id bigint, file_name string, landed_at timestamp")
    cleaner = IncrementalCleaner(spec, root, on_commit)
    run_landings(spark, source_path, files.select("submission_id", "file_name", "landed_at"), root, cleaner,
                 max_files_per_trigger, rows_per_step)
    return cleaner


def refused_files(spark: SparkSession, root: str) -> DataFrame:
    """Files refused whole because of an unreadable period label, as recorded when they were taken in."""
    path = f"{root.rstrip('/')}/refused"
    schema = "submission_id bigint, file_name string, landed_at timestamp, rows bigint, unreadable_rows bigint, labels bigint, example_label string, batch_id bigint"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
