"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.session import materialize


def _largest_first(links: DataFrame) -> DataFrame:
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (u, v); a component is named by its smallest node, which is left out.

    Alternating star contraction: the large star links a node's greater
    neighbours to the smallest node it sees, the small star its smaller ones,
    until all links lead straight to the smallest node. The number of rounds
    grows with the logarithm of the component size. Minima are combined before
    each shuffle and Spark splits skewed joins, so a hub with very many links
    isn't gathered in one task. Every round is written to the shared workspace,
    which keeps plans short and survives lost executors. ``links`` is read several
    times, so it should be a stored table.
    """
    spark = links.sparkSession
    edges = links.select("u", "v")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        large = _largest_first(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")))
        root = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(root, "u").select(F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("least").alias("v"))
        contracted = materialize(_largest_first(small), spark, "links")
        # Done when every node links only to a root: no node is both a link's child and parent, or has two parents.
        ends = contracted.select(F.col("u").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("children")).union(contracted.select("v", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("parents").alias("parents"), F.max("children").alias("children")).where("parents > 1 or parents = 1 and children = 1").isEmpty():
            break
        edges = contracted
    return contracted.toDF("node", "component")
