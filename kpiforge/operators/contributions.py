"""Why an overall rate changed: the members' own rates, or their changed shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rate_change_effects(parts: DataFrame, member: str, month: str, value: str, weight: str, months: int = 12) -> DataFrame:
    """Splits each month's change of ``sum(value) / sum(weight) * 100`` since ``months`` months earlier.

    ``parts`` has one row per member and month. Returns (month, member,
    national_change, performance_effect, mix_effect). The first effect is the
    member's own change of rate at its mean share, the second its change of share
    times how far its mean rate is from the overall one. A member with rows in only one of
    the two months has only the second. All effects of a month add up to its
    change. Months without rows ``months`` earlier are left out.
    """
    overall = parts.groupBy(month).agg((F.sum(value) / F.sum(weight) * 100).alias("_R"), F.sum(weight).alias("_W"))
    rows = parts.join(overall, month).select(month, member, (F.col(value) / F.col(weight) * 100).alias("_r"), (F.col(weight) / F.col("_W")).alias("_w"))
    before = F.add_months(month, months).alias(month)
    years = overall.select(month, F.col("_R").alias("_now")).join(overall.select(before, F.col("_R").alias("_then")), month)
    now = rows.select(month, member, F.col("_r").alias("_r1"), F.col("_w").alias("_w1"))
    then = rows.select(before, member, F.col("_r").alias("_r0"), F.col("_w").alias("_w0"))
    pairs = now.join(then, [month, member], "full").join(years, month)
    r1, r0 = F.coalesce("_r1", "_r0"), F.coalesce("_r0", "_r1")
    w1, w0 = F.coalesce("_w1", F.lit(0.0)), F.coalesce("_w0", F.lit(0.0))
    return pairs.select(
        month, member, (F.col("_now") - F.col("_then")).alias("national_change"),
        ((r1 - r0) * (w1 + w0) / 2).alias("performance_effect"),
        ((w1 - w0) * ((r1 + r0) / 2 - (F.col("_now") + F.col("_then")) / 2)).alias("mix_effect"))
