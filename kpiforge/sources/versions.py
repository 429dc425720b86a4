"""Stored datasets whose rows are replaced all at once.

A dataset is a folder of versions and a log of which one is current. A new
version is written beside the others and counted; only then does an entry in
the log make it current, in one step. A write that fails or falls short
therefore leaves the earlier rows in place, and frames that read an earlier
version keep working. Nothing is deleted: versions that are no longer read can
be removed by whoever owns the folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOG = "_current"


class CountMismatch(RuntimeError):
    """Raised when storage holds a different number of rows than were to be written."""


def _at(spark: SparkSession, path: str):
    """A path and its file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def write_version(df: DataFrame, folder: str, rows: int | None = None) -> str:
    """Write ``df`` as a version of the dataset ``folder`` and return its path; it isn't current yet.

    With ``rows``, raises :class:`CountMismatch` unless that many are stored.
    """
    path = f"{folder.rstrip('/')}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    df.write.option("compression", "zstd").parquet(path)
    if rows is not None:
        stored = df.sparkSession.read.schema(df.schema).parquet(path).count()
        if stored != rows:
            raise CountMismatch(f"{path} holds {stored} rows instead of {rows}")
    return path


def make_current(spark: SparkSession, path: str) -> None:
    """Make a written version the one that readers of its dataset get from now on."""
    folder, version = path.rsplit("/", 1)
    files, log = _at(spark, f"{folder}/{_LOG}")
    files.mkdirs(log)
    files.create(_at(spark, f"{folder}/{_LOG}/{time.time_ns()}.{version}")[1], False).close()


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The path of the current version, or None if the dataset has none yet."""
    folder = folder.rstrip("/")
    files, log = _at(spark, f"{folder}/{_LOG}")
    if not files.exists(log):
        return None
    entries = [status.getPath().getName() for status in files.listStatus(log)]
    entries = [entry for entry in entries if entry[0].isdigit()]
    return f"{folder}/{max(entries).split('.', 1)[1]}" if entries else None


def replace_rows(df: DataFrame, folder: str, rows: int | None = None) -> DataFrame:
    """Replace all rows of a dataset by ``df`` and return them read back."""
    path = write_version(df, folder, rows)
    make_current(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of a dataset."""
    path = current_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"{folder} has no current version")
    return spark.read.parquet(path)
