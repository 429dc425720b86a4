"""Seeded, repeatable stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Copies of one row are numbered in blocks of this many, so no array grows with their number.
_BLOCK = 10_000


def stratified_sample(df: DataFrame, stratum: str, k: int, seed: int) -> DataFrame:
    """A simple random sample without replacement of ``min(k, n)`` rows per
    stratum (n = the stratum's row count).

    Each row gets a pseudo-random key from a hash of the seed, its values and
    its occurrence number among identical rows (so repeated rows are
    distinct candidates); the ``k`` smallest keys per stratum win. The keys
    depend only on the data and the seed, so the same input gives the same
    sample however it is partitioned or recomputed — unlike ``rand(seed)``.

    Only two hashes of each row are shuffled, to count its copies. ``df`` is
    then read again for the rows that were drawn, which every task gets to know.
    """
    cols = df.columns
    # xxhash64 skips NULLs, so where they stand is hashed too.
    hashed = df.withColumns({
        "_key": F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.lit(1)),
        "_row": F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols]),
    })
    counted = hashed.groupBy(stratum, "_key", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_copies"), F.lit(_BLOCK))))
    copies = blocks.withColumn("_occ", F.explode(F.sequence("_from", F.least("_copies", F.col("_from") + _BLOCK - 1))))
    drawn_by = F.when(F.col("_occ") == 1, F.col("_key")).otherwise(F.xxhash64("_key", "_row", "_occ"))
    order = Window.partitionBy(stratum).orderBy("_drawn_by", "_row", "_occ")
    ranked = copies.withColumn("_drawn_by", drawn_by).withColumn("_rank", F.row_number().over(order))
    drawn = ranked.where(F.col("_rank") <= k).groupBy("_key", "_row").agg(F.count(F.lit(1)).alias("_taken"))
    rows = hashed.join(F.broadcast(drawn), ["_key", "_row"]).distinct()
    return rows.withColumn("_occ", F.explode(F.sequence(F.lit(1), F.col("_taken")))).select(*cols)
