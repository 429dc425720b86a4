"""Near-duplicate vectors: sign hashing in several tables, exact cosines, components.

A table's key is the signs of a vector's products with random hyperplanes, so
vectors at a small angle often share a key. Vectors that do are compared
exactly; links are counted where they are found and never written out as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.components import connected_components
from kpiforge.llm.text import read_table
from kpiforge.session import materialize

# Vectors compared with each other at a time; larger buckets are dealt into blocks of about this size.
BLOCK_ROWS = 512


def hash_plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per table and tables, for buckets of a few unrelated vectors at any size.

    A pair at the threshold shares each sign with probability 1 - angle / pi;
    there are as many tables as it takes to meet in one of them with
    probability ``recall``.
    """
    planes = min(62, max(4, math.ceil(math.log2(max(rows, 2))) - 2))
    meet = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _keys(planes: int, tables: int, seed: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch.column(1)
            vectors = [np.asarray(x, np.float64) for x in rows.to_numpy(zero_copy_only=False)]
            sizes = np.array([len(x) for x in vectors])
            found = np.zeros((len(vectors), tables), np.int64)
            for size in np.unique(sizes):
                if size not in drawn:
                    drawn[size] = np.random.default_rng([seed, size]).standard_normal((size, tables * planes))
                own = np.flatnonzero(sizes == size)
                signs = (np.stack([vectors[i] for i in own]) @ drawn[size] > 0).reshape(len(own), tables, planes)
                found[own] = signs @ (1 << np.arange(planes, dtype=np.int64))
            keys = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * tables, pa.array(found.ravel()))
            yield pa.record_batch([*batch.columns, keys], ["id", "vector", "copies", "keys"])

    return hashed


def _compare(a: list, b: list, table: int, threshold: float, same: bool) -> Iterator[tuple[int, int, int]]:
    """(id, links, root) of the linked rows of two blocks; rows are (id, unit vector, copies, keys)."""
    rows = a if same else a + b
    x, y = np.stack([r[1] for r in a]), np.stack([r[1] for r in b])
    hit = x @ y.T >= threshold
    if same:
        np.fill_diagonal(hit, False)
    if table and hit.any():  # a pair counts in the first table where it meets
        ka, kb = np.stack([r[3][:table] for r in a]), np.stack([r[3][:table] for r in b])
        i, j = np.nonzero(hit)
        for part in range(0, len(i), 100_000):
            s = slice(part, part + 100_000)
            hit[i[s], j[s]] = ~(ka[i[s]] == kb[j[s]]).any(1)
    if not hit.any():
        return
    links = hit @ np.array([r[2] for r in b])
    if not same:
        links = np.concatenate([links, np.array([r[2] for r in a]) @ hit])
    ids = np.array([r[0] for r in rows])
    roots = ids.copy()
    mine, other = (roots, roots) if same else (roots[: len(a)], roots[len(a) :])
    while True:  # the smallest id spreads along the links
        before = roots.copy()
        top = np.iinfo(np.int64).max
        np.minimum(mine, np.where(hit, other[None, :], top).min(1), out=mine)
        np.minimum(other, np.where(hit, mine[:, None], top).min(0), out=other)
        if (before == roots).all():
            break
    yield from ((int(ids[k]), int(links[k]), int(roots[k])) for k in np.flatnonzero(links))


def _links(threshold: float):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket and pair of blocks; one such group is held at a time."""
        group, left, right = None, [], []

        def close() -> list[tuple[int, int, int]]:
            same = group is not None and group[2] == group[3]
            a, b = left, left if same else right
            return list(_compare(a, b, group[0], threshold, same)) if a and b and len(a) + len(b) > 1 + same else []

        def out(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
            ids, links, roots = zip(*rows, strict=True) if rows else ((), (), ())
            return pa.record_batch([pa.array(ids, pa.int64()), pa.array(links, pa.int64()), pa.array(roots, pa.int64())], ["id", "links", "root"])

        for batch in batches:
            rows = []
            names = list(zip(*(batch.column(k).to_numpy() for k in range(5)), strict=True))
            blocks, ids, copies = (batch.column(k).to_numpy() for k in (5, 6, 8))
            vectors, keys = (batch.column(k).to_numpy(zero_copy_only=False) for k in (7, 9))
            for i, name in enumerate(names):
                if name != group:
                    rows += close()
                    group, left, right = name, [], []
                vector = np.asarray(vectors[i], np.float64)
                (left if blocks[i] == name[2] else right).append((ids[i], vector / np.linalg.norm(vector), copies[i], keys[i]))
            yield out(rows)
        yield out(close())

    return found


def similar_vectors(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95, recall: float = 0.9999, seed: int = 5) -> DataFrame:
    """(vec_id, n_links, component_id) for every row, by cosine similarity in double precision.

    ``n_links`` counts the other rows at ``threshold`` or more, ``component_id``
    is the smallest id that links lead to. Vectors that are null, empty or all
    zero, or hold a null or non-finite component, link with nothing, and so do
    vectors of different length. Equal vectors are compared as one. A bucket of
    more than ``BLOCK_ROWS`` distinct vectors is dealt into blocks whose pairs
    are compared in tasks of their own.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vector_id).alias("vec_id"), F.col(vector).alias("vector"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = rows.where((size > 0) & (size < float("inf")))
    distinct = materialize(usable.groupBy("vector").agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies")).select("id", "vector", "copies"), spark, "vectors")
    planes, tables = hash_plan(distinct.count(), threshold, recall)
    element = dict(distinct.dtypes)["vector"]
    hashed = materialize(distinct.mapInArrow(_keys(planes, tables, seed), f"id long, vector {element}, copies long, keys array<long>"), spark, "keys")
    placed = hashed.select("*", F.size("vector").alias("length"), F.posexplode("keys").alias("table", "key"))
    crowded = placed.groupBy("table", "key", "length").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")).drop("n")
    dealt = placed.join(crowded, ["table", "key", "length"]).withColumn("block", F.pmod(F.xxhash64("id", "table"), F.col("blocks")).cast("int"))
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("a"), F.greatest(k, "block").alias("b")))
    groups = dealt.withColumn("pair", F.explode(pair)).select("table", "key", "pair.a", "pair.b", "length", "block", "id", "vector", "copies", "keys")
    keys = ["table", "key", "a", "b", "length"]
    found = materialize(groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(threshold), "id long, links long, root long"), spark, "links")
    classes = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "id", "left").join(classes, F.col("id") == F.col("node"), "left").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    linked = usable.join(known, "vector").select("vec_id", "links", "component")
    alone = rows.where(F.coalesce((size > 0) & (size < float("inf")), F.lit(False)) == F.lit(False)).select("vec_id", F.lit(0).cast("long"), F.col("vec_id").cast("long"))
    return linked.union(alone).toDF("vec_id", "n_links", "component_id")


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``.

    Returns (vec_id, n_links, component_id, kept); kept is the row that names its component.
    """
    found = similar_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
