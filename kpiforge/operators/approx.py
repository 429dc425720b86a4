"""Approximate aggregates that stay cheap at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, col: str, log_entries: int = 14) -> DataFrame:
    """(group, approx): about how many distinct non-NULL ``col`` values each group has.

    A theta sketch keeps the ``2 ** log_entries`` smallest hashes of a group, so
    counts below that are exact and larger ones have a relative standard error
    of ``2 ** (-log_entries / 2)``. One aggregate over partial sketches of bounded size.
    """
    sketch = F.theta_sketch_agg(col, log_entries)
    return df.groupBy(group).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("approx"))


def approx_quantiles(df: DataFrame, group: str, col: str, probs: list[float], names: list[str],
                     accuracy: int = 10_000) -> DataFrame:
    """(group, rows, <names>...) — per group, values from the data whose rank
    is within ``n / accuracy`` of each target rank (Greenwald-Khanna sketch,
    ``percentile_approx``); ``rows`` is the exact count of non-NULL values.
    Groups with no non-NULL value are left out."""
    q = F.percentile_approx(F.col(col), probs, accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(group).agg(
        F.count(col).alias("rows"), q.alias("_q"))
    return out.select(group, "rows", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
