"""Robust statistics: lower median and median absolute deviation outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_median(col: str) -> Column:
    """The lower median (the smaller middle value for an even count).

    ``percentile_disc`` keeps a value -> count map per group and merges
    partial maps across partitions, so memory follows the number of distinct
    values, not rows: a group holding a third of all rows is no harder than
    a small one.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})").cast("double")


def mad_outliers(df: DataFrame, group: list[str], value: str, threshold: float = 5.0) -> DataFrame:
    """Rows whose ``value`` lies more than ``threshold`` MADs from their
    group's lower median. Adds ``median``, ``mad`` and ``score``; groups with
    a MAD of 0 give no rows. NULL values take no part."""
    rows = df.where(F.col(value).isNotNull())
    keys = [f"_g{i}" for i in range(len(group))]

    def keyed(stats: DataFrame) -> DataFrame:
        return stats.select(*[F.col(g).alias(k) for g, k in zip(group, keys)],
                            *[c for c in stats.columns if c not in group])

    def attach(left: DataFrame, stats: DataFrame) -> DataFrame:
        cond = [left[g].eqNullSafe(stats[k]) for g, k in zip(group, keys)]
        return left.join(stats, cond).drop(*keys)

    med = keyed(rows.groupBy(*group).agg(lower_median(value).alias("median")))
    with_med = attach(rows, med)
    dev = F.abs(F.col(value) - F.col("median"))
    mad = keyed(with_med.withColumn("_dev", dev).groupBy(*group).agg(lower_median("_dev").alias("mad")))
    scored = attach(with_med, mad)
    return scored.where(F.col("mad") > 0).withColumn("score", dev / F.col("mad")).where(F.col("score") > threshold)
