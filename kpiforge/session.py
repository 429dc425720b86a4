"""Session settings and the shared workspace folder.

Jobs that write datasets, tables or progress logs put them under one
workspace folder. It comes from the session, never from a machine-local
default: ``spark.kpiforge.workspace`` if set, else a ``kpiforge`` folder inside
the cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.kpiforge.workspace"

def workspace(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError(
            "No shared folder to write to: set spark.checkpoint.dir (or "
            f"{WORKSPACE_CONF}) to a folder every executor can reach."
        )
    return shared.rstrip("/") + "/kpiforge"


def dataset_workspace(spark: SparkSession, feeds_dir: str) -> str:
    """A workspace subfolder for one landed dataset, so runs over different
    inputs do not overwrite each other's intermediate files."""
    digest = hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace(spark)}/ds_{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported one)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


_MATERIALIZED = [0]


def materialize(df, spark: SparkSession | None = None, name: str = "step"):
    """Write ``df`` once as Parquet under the workspace and return it read
    back: the plan is cut there (later steps read files, not lineage), the
    result is computed once however often it is used, and a lost executor
    costs a re-read rather than a recomputation."""
    spark = spark or df.sparkSession
    _MATERIALIZED[0] += 1
    path = f"{workspace(spark)}/_materialized/{spark.sparkContext.applicationId}/{name}-{_MATERIALIZED[0]}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
