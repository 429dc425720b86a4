"""Running the preset over a folder of landed tables.

``ensure_loaded`` and ``ensure_mart`` rebuild the stored tables only when the
landed input changed since they were last built in this application (the
input's file count, size and modification time are compared), the way a
build tool skips up-to-date targets. Report jobs read the stored mart, as a
dashboard would, instead of re-running cleaning and loading each time.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession

from kpiforge.plans import hospital as H
from kpiforge.session import dataset_workspace, workspace
from kpiforge.sources.tables import stored_version
from kpiforge.sources.versions import read_current

_STATE: dict[str, tuple] = {}
_LOCK = threading.RLock()


def table_root(spark: SparkSession) -> str:
    """Folder of the stored catalog tables in the session's workspace."""
    return f"{workspace(spark)}/warehouse"


def clean_root(spark: SparkSession, feeds_dir: str) -> str:
    """Folder of the cleaned datasets of one landed folder."""
    return f"{dataset_workspace(spark, feeds_dir)}/clean"


def cleaned_feed(spark: SparkSession, feeds_dir: str, feed: str) -> DataFrame:
    """The cleaned rows of one feed of a landed folder, as last written."""
    return read_current(spark, f"{clean_root(spark, feeds_dir)}/{feed}")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, files, size, modification time) of each path, as its file system sums them up."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        held = fs.getContentSummary(path)
        entries.append((p, held.getFileCount(), held.getLength(), fs.getFileStatus(path).getModificationTime()))
    return tuple(entries)


def _sources(feeds_dir: str) -> list[str]:
    base = feeds_dir.rstrip("/")
    return [f"{base}/{H.ACTIVITY_SOURCE}.parquet", f"{base}/{H.CAPACITY_SOURCE}.parquet"]


def _key(spark: SparkSession, feeds_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, table_root(spark), input_fingerprint(spark, _sources(feeds_dir)))


def _stored(spark: SparkSession, names: list[str]) -> tuple | None:
    """The versions that stored tables use, or None when one is missing.
    Detects a table replaced by another writer since it was built here."""
    versions = tuple(stored_version(spark, name) for name in names)
    return None if None in versions else versions


def refresh_feeds(spark: SparkSession, feeds_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The whole ingest over a landed folder: clean, write, load, verify."""
    with _LOCK:
        _STATE.pop("loaded", None)
        _STATE.pop("mart", None)
        result = H.refresh(
            spark,
            H.landed(spark, feeds_dir, H.ACTIVITY_SOURCE),
            H.landed(spark, feeds_dir, H.CAPACITY_SOURCE),
            clean_root(spark, feeds_dir), table_root(spark), loaded_at,
        )
        _STATE["loaded"] = (_key(spark, feeds_dir), _stored(spark, _RAW))
        return result


_RAW = [H.AE_TABLE.name, H.BED_TABLE.name]


def ensure_loaded(spark: SparkSession, feeds_dir: str) -> None:
    """Make the typed tables hold this folder's feeds (refresh if not)."""
    with _LOCK:
        current = (_key(spark, feeds_dir), _stored(spark, _RAW))
        if current[1] is None or _STATE.get("loaded") != current:
            refresh_feeds(spark, feeds_dir).collect()


def record_load(spark: SparkSession, feeds_dir: str) -> None:
    """Note that a typed table was reloaded from this folder's feeds, so the
    stored tables still hold this folder's data (same input, same rows)."""
    with _LOCK:
        key = _key(spark, feeds_dir)
        if _STATE.get("loaded") and _STATE["loaded"][0] == key:
            _STATE["loaded"] = (key, _stored(spark, _RAW))


def staging(spark: SparkSession, feeds_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both staging views over freshly loaded tables."""
    ensure_loaded(spark, feeds_dir)
    return H.publish_staging(spark)


def ensure_mart(spark: SparkSession, feeds_dir: str, rebuild: bool = False) -> DataFrame:
    """The stored mart for this folder's feeds, rebuilt when needed."""
    with _LOCK:
        ensure_loaded(spark, feeds_dir)
        built = (_STATE["loaded"][0], _stored(spark, [H.MART_TABLE]))
        if rebuild or built[1] is None or _STATE.get("mart") != built:
            H.build_mart(spark, table_root(spark))
            _STATE["mart"] = (_STATE["loaded"][0], _stored(spark, [H.MART_TABLE]))
        H.publish_staging(spark)
        return spark.table(H.MART_TABLE)


def publish_models(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish staging views and mart over this folder's typed tables, for other sessions too."""
    with _LOCK:
        ensure_loaded(spark, feeds_dir)
        result = H.publish_models(spark, table_root(spark))
        _STATE["mart"] = (_STATE["loaded"][0], _stored(spark, [H.MART_TABLE]))
        return result
