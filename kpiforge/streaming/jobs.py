"""Streaming jobs over a folder of landed tables.

Each job streams the landed returns under ``feeds_dir`` (any number of
files; more can land between runs), resumes from its checkpoint in the
dataset's workspace and returns its stored result once every file present
has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.plans import hospital as H
from kpiforge.session import dataset_workspace
from kpiforge.streaming.ingest import (
    ACTIVITY,
    CAPACITY,
    REFUSED_COLUMNS,
    SITES,
    FeedSpec,
    IncrementalCleaner,
    refused_files,
    run_incremental,
)
from kpiforge.streaming.intake import held_files, run_site_intake
from kpiforge.streaming.mart import run_streaming_mart
from kpiforge.streaming.totals import run_monthly_totals
from kpiforge.streaming.upsert import run_upsert


def _source(feeds_dir: str, table: str) -> str:
    """Glob of the table's landed files: ``<table>.parquet`` and any further
    ``<table>*.parquet`` files landing beside it."""
    return f"{feeds_dir.rstrip('/')}/{table}*.parquet"


def _root(spark: SparkSession, feeds_dir: str, name: str) -> str:
    return f"{dataset_workspace(spark, feeds_dir)}/streams/{name}"


# Each feed's landed table, manifest and state folder.
_FEEDS = {
    ACTIVITY: (H.ACTIVITY_SOURCE, H.MANIFEST_SOURCE, "incremental_activity"),
    CAPACITY: (H.CAPACITY_SOURCE, H.MANIFEST_SOURCE, "incremental_capacity"),
    SITES: (H.SITE_SOURCE, H.SITE_MANIFEST_SOURCE, "incremental_sites"),
}


def _ingest(spark: SparkSession, feeds_dir: str, feed: FeedSpec) -> IncrementalCleaner:
    source, files, name = _FEEDS[feed]
    return run_incremental(spark, _source(feeds_dir, source), feed, _root(spark, feeds_dir, name),
                           files=H.landed(spark, feeds_dir, files))


def incremental_activity_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean the landed monthly files incrementally (resuming from the last committed batch) and return all cleaned rows."""
    return _ingest(spark, feeds_dir, ACTIVITY).result(spark)


def incremental_capacity_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean the landed quarterly files incrementally and return all cleaned rows."""
    return _ingest(spark, feeds_dir, CAPACITY).result(spark)


def refused_files_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Files of all three feeds that were refused for unreadable period labels, for asking their senders to correct them.

    New files are taken in first; the report then reads only the ingest's own record of refusals."""
    reports = []
    for feed in _FEEDS:
        refused = refused_files(spark, _ingest(spark, feeds_dir, feed).root)
        reports.append(refused.select(F.lit(feed.name).alias("feed"), *REFUSED_COLUMNS))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def site_feed_intake(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Take in site-level files that are complete and readable, and return the current table of site returns."""
    return run_site_intake(spark, _source(feeds_dir, H.SITE_SOURCE), H.landed(spark, feeds_dir, H.SITE_MANIFEST_SOURCE),
                           _root(spark, feeds_dir, "site_intake"))


def held_site_files(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Site-level files held back by the intake, with the reason, after taking in what is new."""
    site_feed_intake(spark, feeds_dir)
    files = H.landed(spark, feeds_dir, H.SITE_MANIFEST_SOURCE)
    return held_files(spark, files, _root(spark, feeds_dir, "site_intake"))


def current_activity_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Merge landed monthly files into the current table (latest landing wins per trust, site, type and month) and return it."""
    files = H.landed(spark, feeds_dir, H.MANIFEST_SOURCE)
    return run_upsert(spark, _source(feeds_dir, H.ACTIVITY_SOURCE), files,
                      _root(spark, feeds_dir, "current_activity"), "activity")


def current_capacity_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Merge landed bed files into the current table (latest landing wins per trust and quarter) and return it."""
    files = H.landed(spark, feeds_dir, H.MANIFEST_SOURCE)
    return run_upsert(spark, _source(feeds_dir, H.CAPACITY_SOURCE), files,
                      _root(spark, feeds_dir, "current_capacity"), "capacity")


def streaming_kpi_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Keep the KPI mart current from both landed feeds and return the stored mart."""
    return run_streaming_mart(spark, _source(feeds_dir, H.ACTIVITY_SOURCE), _source(feeds_dir, H.CAPACITY_SOURCE),
                              _root(spark, feeds_dir, "kpi_mart"), files=H.landed(spark, feeds_dir, H.MANIFEST_SOURCE))


def streaming_monthly_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running national attendances per month from the streamed monthly feed, with late rows counted apart."""
    files = H.landed(spark, feeds_dir, H.MANIFEST_SOURCE)
    return run_monthly_totals(spark, _source(feeds_dir, H.ACTIVITY_SOURCE), files,
                              _root(spark, feeds_dir, "monthly_totals"))
