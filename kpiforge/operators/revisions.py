"""Totals as they were known at earlier points in time.

Rows are revised: a later one replaces an earlier one with the same key. Each
revision counts from the first slot (a publication date, say) at which it was
known until the slot at which its successor was. So a total at any slot is the
running sum of what changed at the slots up to it. The history costs one pass
over the rows, however many slots there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changes_by_slot(rows: DataFrame, key: Sequence[str], order: Sequence[str], slot: str, group: str,
                    measures: dict[str, Column]) -> DataFrame:
    """What each measure's sum gained at each slot: (group, slot, measures).

    ``group`` is part of ``key``, and ``slot`` must not fall along ``order``. Only the newest revision of a key in
    a slot is kept, which Spark combines before the shuffle. NULL counts as 0.
    """
    named = [F.coalesce(m, F.lit(0)).alias(name) for name, m in measures.items()]
    newest = rows.groupBy(*key, slot).agg(F.max(F.struct(*order, F.struct(*named).alias("_sums"))).alias("_newest"))
    before = F.lag("_newest").over(Window.partitionBy(*key).orderBy(slot))
    steps = newest.withColumn("_before", before)
    gains = [F.sum(F.col(f"_newest._sums.{m}") - F.coalesce(F.col(f"_before._sums.{m}"), F.lit(0))).alias(m) for m in measures]
    return steps.groupBy(group, slot).agg(*gains)


def totals_as_known(changes: DataFrame, group: str, slot: str, last_slot: int, measures: Sequence[str]) -> DataFrame:
    """Running totals for every group at every slot from its first to ``last_slot``.

    Slots are whole numbers. The result has a row per group and slot, however
    many rows were behind the changes.
    """
    first = changes.groupBy(group).agg(F.min(slot).alias("_first")).where(F.col("_first") <= last_slot)
    every = first.select(group, F.explode(F.sequence("_first", F.lit(last_slot))).alias(slot))
    so_far = Window.partitionBy(group).orderBy(slot).rowsBetween(Window.unboundedPreceding, 0)
    return every.join(changes, [group, slot], "left").select(group, slot, *[F.sum(m).over(so_far).alias(m) for m in measures])
