"""Snapshot operators: newest row per key, matching facts to the snapshot of
their period with a fallback to the newest one, and an as-of match.

The facts (monthly rows) are the big side; the snapshots and the set of
(key, period) pairs the facts use are small by comparison. Each operator
resolves "which snapshot row(s) belong to which (key, period)" on that small
side first, then joins the facts once on (key, period). The facts therefore
shuffle once, on a key that includes the period, so a key with a large share
of the rows still spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """The newest row per key: greatest ``order[0]``, ties broken by the
    greater ``order[1:]`` (NULL loses), then by the remaining columns so the
    choice is deterministic.

    Runs as a hash aggregate of ``max(struct(...))`` — partial maximums are
    taken before the shuffle, no sort is needed, and a key with many rows
    costs no more than one with few.
    """
    cols = cols or [c for c in df.columns if c not in keys]
    rest = [c for c in cols if c not in order]
    rest += [c for c in df.columns if c not in keys and c not in order and c not in rest]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def resolve_period_snapshots(
    facts: DataFrame,
    snaps: DataFrame,
    key: str,
    fact_date: str,
    snap_date: str,
    snap_cols: list[str],
    order: list[str],
    grain: str = "quarter",
    matched_flag: str = "beds_data_available",
) -> DataFrame:
    """Left-join each fact row to the snapshots of its own period and key —
    one output row per matching snapshot — or, when its period has none, to
    the key's newest snapshot (even one from a later period). Facts of a key
    with no snapshot keep NULL snapshot columns. ``matched_flag`` is true only
    for an exact period match. Snapshot columns come whole from the chosen row
    (a NULL inside an exact match stays NULL).
    """
    period = F.trunc(F.col(fact_date), grain)
    wanted = facts.select(F.col(key), period.alias("_period")).distinct()
    exact = snaps.select(F.col(key), F.col(snap_date).alias("_period"), *[F.col(c) for c in snap_cols])
    exact_keys = exact.select(key, "_period").distinct()
    newest = latest_per_key(snaps.select(key, snap_date, *snap_cols), [key], [snap_date, *order], snap_cols)
    # Exact rows are kept for every (key, period) the snapshots have; the final
    # left join picks the ones the facts use. Fallback rows are made only for
    # the facts' (key, period) pairs that have no exact row.
    matched = exact.withColumn("_exact", F.lit(True))
    fallback = (
        wanted.join(exact_keys, [key, "_period"], "left_anti")
        .join(newest, key)
        .withColumn("_exact", F.lit(False))
    )
    resolved = matched.unionByName(fallback)
    joined = facts.withColumn("_period", period).join(resolved, [key, "_period"], "left")
    return joined.withColumn(matched_flag, F.coalesce(F.col("_exact"), F.lit(False))).drop("_period", "_exact")


def asof_snapshot(
    facts: DataFrame,
    snaps: DataFrame,
    key: str,
    fact_date: str,
    snap_date: str,
    snap_cols: list[str],
    order: list[str],
) -> DataFrame:
    """Attach to each fact row the key's most recent snapshot dated at or
    before the fact's date (ties broken by ``order``, greater first).

    Built without a range join: the snapshot dates and the distinct fact dates
    of each key are merged into one small per-key timeline, a forward fill
    (``last(..., ignorenulls)`` over a running window) carries the latest
    snapshot to each fact date, and the facts join that timeline on
    (key, date). Snapshot columns gain a ``snapshot_`` date column named
    ``snapshot_date``.
    """
    best = latest_per_key(
        snaps.select(key, F.col(snap_date).alias("_sdate"), *[F.col(c) for c in snap_cols]),
        [key, "_sdate"], order, snap_cols,
    ).withColumn("_snap", F.struct(F.col("_sdate").alias("snapshot_date"), *[F.col(c) for c in snap_cols]))
    dates = facts.select(F.col(key), F.col(fact_date).alias("_fdate")).distinct()
    timeline = (
        dates.select(key, F.col("_fdate").alias("_t"), F.lit(1).alias("_is_fact"), F.lit(None).alias("_snap"))
        .unionByName(best.select(key, F.col("_sdate").alias("_t"), F.lit(0).alias("_is_fact"), "_snap"),
                     allowMissingColumns=True)
    )
    running = Window.partitionBy(key).orderBy("_t", "_is_fact").rowsBetween(Window.unboundedPreceding, 0)
    filled = (
        timeline.withColumn("_carry", F.last("_snap", ignorenulls=True).over(running))
        .where("_is_fact = 1")
        .select(F.col(key).alias("_key"), F.col("_t").alias("_fdate"), "_carry")
    )
    cond = (F.col(key) == F.col("_key")) & (F.col(fact_date) == F.col("_fdate"))
    return facts.join(filled, cond, "left").select(
        *facts.columns,
        F.col("_carry.snapshot_date").alias("snapshot_date"),
        *[F.col(f"_carry.{c}").alias(c) for c in snap_cols],
    )
