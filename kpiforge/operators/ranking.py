"""Exact ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import materialize


def exact_tiles(df: DataFrame, order: str, tiles: int = 10, name: str = "tile") -> DataFrame:
    """Adds ``name``: which of ``tiles`` equal groups a row falls in by ascending ``order``.

    Sizes differ by at most one row, larger groups first; equal values may part.
    Rows are range-partitioned and sorted within their partition; a small table
    of partition sizes tells how many rows stand before each.
    """
    ranges = df.repartitionByRange(order).sortWithinPartitions(order)
    parts = materialize(ranges.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), df.sparkSession, "ranges")
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_at").alias("_first"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("_size").over(Window.partitionBy(F.lit(1)))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), total.alias("_total"))
    ranked = parts.join(offsets, "_part").withColumn("_rank", F.col("_before") + F.col("_at") - F.col("_first"))
    return ranked.withColumn(name, _tile(F.col("_rank"), F.col("_total"), tiles)).select(*df.columns, name)


def _tile(rank: Column, total: Column, tiles: int) -> Column:
    size, larger = F.floor(total / tiles), total % tiles
    in_larger = larger * (size + 1)
    # Without rows for every tile, the smaller ones are empty and never reached.
    rest = larger + F.floor((rank - in_larger) / F.greatest(size, F.lit(1)))
    return (F.when(rank < in_larger, F.floor(rank / (size + 1))).otherwise(rest) + 1).cast("int")
