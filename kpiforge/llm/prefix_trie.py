"""A prefix trie of conversations: which of them begin alike, and what sharing their beginnings saves.

A node is a distinct sequence of first turns; its members are the
conversations that begin with it. The trie is built in range shards:

1. Turns become fingerprints, conversations paths of them. Equal paths are
   counted first, so copies never meet in one task.
2. The distinct paths are sorted and cut into ranges. Each range's task encodes
   its fingerprints by a dictionary, inserts the paths into a ternary search
   tree, medians first to keep it balanced, and adds up every node's subtree.
3. Only the nodes on a range's first and last path can reach into other
   ranges. Their parts are summed, less what neighbours both counted.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import materialize

_PATH = "array<struct<a:long,b:long,size:long>>"
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, key binary, parent_key binary"
_NODE_NAMES = [field.split()[0] for field in _NODE.split(", ")]
_NO_ENDS = hashlib.sha256().hexdigest()


class TernaryTree:
    """A trie whose children hang in binary search trees; node 0 is the root, of no turn."""

    def __init__(self) -> None:
        self.turn, self.parent, self.size = [-1], [-1], [0]
        self.low, self.same, self.high = [-1], [-1], [-1]
        self.members, self.first, self.end = [0], [None], [-1]

    def _node(self, turn: int, parent: int, size: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.size, size), (self.members, 0), (self.first, None)):
            column.append(value)
        for column in (self.low, self.same, self.high, self.end):
            column.append(-1)
        return len(self.turn) - 1

    def insert(self, path: list[int], sizes: list[int], members: int, first: int, row: int) -> None:
        """Add ``members`` conversations that consist of ``path``; ``first`` is the smallest, ``row`` marks their end."""
        at = 0
        for turn, size in [(None, 0), *zip(path, sizes, strict=True)]:
            if turn is not None:
                links, origin = self.same, at
                node = links[origin]
                while node >= 0 and self.turn[node] != turn:
                    links, origin = (self.low if turn < self.turn[node] else self.high), node
                    node = links[origin]
                if node < 0:
                    node = links[origin] = self._node(turn, at, size)
                at = node
            self.members[at] += members
            self.first[at] = first if self.first[at] is None else min(first, self.first[at])
        self.end[at] = row

    def find(self, path: list[int]) -> list[int]:
        """The nodes along a path that was inserted, from the root."""
        nodes = [0]
        for turn in path:
            node = self.same[nodes[-1]]
            while self.turn[node] != turn:
                node = self.low[node] if turn < self.turn[node] else self.high[node]
            nodes.append(node)
        return nodes

    def totals(self) -> tuple[list[int], list[int], list[int], list[int]]:
        """Each node's depth, children, leaves below it and savings below it."""
        n = len(self.turn)
        depth, children, leaves, saved = [0] * n, [0] * n, [0] * n, [0] * n
        order, waiting = [], [self.same[0]]
        while waiting:
            node = waiting.pop()
            if node >= 0:
                depth[node] = depth[self.parent[node]] + 1
                order.append(node)
                waiting += (self.low[node], self.high[node], self.same[node])
        for node in [*reversed(order), 0]:
            leaves[node] = leaves[node] or 1
            saved[node] += (self.members[node] - 1) * self.size[node]
            if node:
                up = self.parent[node]
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        return depth, children, leaves, saved


def _prefix_keys(path: list[tuple[int, int]]) -> list[bytes]:
    """A key for each prefix of a path of fingerprints, from the empty one."""
    keys = [b""]
    for a, b in path:
        keys.append(hashlib.blake2b(keys[-1] + struct.pack("<qq", a, b), digest_size=16).digest())
    return keys


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of sorted distinct paths: its nodes, and one row with its first and last path."""
    rows = [batch for batch in batches if len(batch)]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    paths = table["path"].chunk(0)
    turns = paths.flatten()
    a, b, size = (turns.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    order = np.lexsort((b, a))
    new = np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))[: len(order)]
    code = np.empty(len(order), np.int64)
    code[order] = np.cumsum(new) - 1
    ends = np.cumsum(pc.list_value_length(paths).to_numpy())
    members, firsts = table["members"].to_pylist(), table["first"].to_pylist()
    own = lambda row: slice(ends[row - 1] if row else 0, ends[row])
    tree, spans = TernaryTree(), [(0, len(table))]
    while spans:
        low, high = spans.pop()
        if low < high:
            row = (low + high) // 2
            tree.insert(code[own(row)].tolist(), size[own(row)].tolist(), members[row], firsts[row], row)
            spans += ((low, row), (row + 1, high))
    depth, children, leaves, saved = tree.totals()
    keys: list[bytes | None] = [None] * len(depth)
    for row in (0, len(table) - 1):
        for node, key in zip(tree.find(code[own(row)].tolist()), _prefix_keys(list(zip(a[own(row)].tolist(), b[own(row)].tolist(), strict=True))), strict=True):
            keys[node] = key
    digest = table["ends_sha256"].to_pylist()
    above = [None, *(tree.first[p] for p in tree.parent[1:])]
    columns = [tree.first, depth, above, tree.members, children, leaves, saved, [digest[e] if e >= 0 else None for e in tree.end], keys, [None, *(keys[p] for p in tree.parent[1:])]]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()]
    n = len(depth)
    edge = pa.nulls(n, paths.type)
    yield pa.record_batch([*(pa.array(c, t) for c, t in zip(columns, types, strict=True)), edge, edge], [*_NODE_NAMES, "from_path", "to_path"])
    yield pa.record_batch([*(pa.nulls(1, t) for t in types), paths[:1], paths[-1:]], [*_NODE_NAMES, "from_path", "to_path"])


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring ranges both counted, for every node they share.

    The last path of one and the first of the next share their common prefix.
    Each of its nodes was counted as a child twice and lacks its own text once
    too often in the savings. Where the first range's path ends there, it also
    counted a leaf that the next range gives children.
    """
    for batch in batches:
        rows = []
        for before, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            shared = 0
            while shared < min(len(before), len(path)) and (before[shared]["a"], before[shared]["b"]) == (path[shared]["a"], path[shared]["b"]):
                shared += 1
            saved = 0
            for depth, key in reversed(list(enumerate(_prefix_keys([(t["a"], t["b"]) for t in path[:shared]])))):
                saved += path[depth - 1]["size"] if depth else 0
                rows.append((key, -int(depth < shared), -int(shared == len(before)), saved))
        yield pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), [pa.binary(), *[pa.int64()] * 3], strict=True)], ["key", "n_children", "n_leaves", "saved_tokens"])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted rows of one path become one row each, with their ids joined by commas."""
    for batch in batches:
        h1, h2, ids = batch.columns
        a, b = h1.to_numpy(), h2.to_numpy()
        starts = np.flatnonzero(np.append(True, (np.diff(a) != 0) | (np.diff(b) != 0)))[: len(batch)]
        lists = pa.ListArray.from_arrays(np.append(starts, len(batch)).astype(np.int32), ids.cast(pa.string()))
        yield pa.record_batch([h1.take(starts), h2.take(starts), ids.take(starts), pc.binary_join(lists, ",")], ["h1", "h2", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per path over its sorted pieces of ids, which stream through the hash."""
    path = first = digest = None
    for batch in batches:
        done = []
        for h1, h2, begin, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if path == (h1, h2):
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((first, digest.hexdigest()))
            path, first, digest = (h1, h2), begin, hashlib.sha256(ids.encode())
        if done:
            yield pa.record_batch([pa.array(list(c)) for c in zip(*done, strict=True)], ["first", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([first]), pa.array([digest.hexdigest()])], ["first", "ends_sha256"])


def conversation_trie(
    turns: DataFrame,
    members: DataFrame | None = None,
    size: Column | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_shard: int = 200_000,
) -> DataFrame:
    """Every node of the trie of all conversations.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256): ``conv_id`` is the node's smallest member and
    names it together with ``depth``; ``saved_tokens`` is what all nodes of the
    subtree save if each text is kept once instead of once per member, measured
    by ``size`` (by default the characters of the text); ``ends_sha256`` is the
    digest of the ids of members without further turns, ascending and joined by
    commas.

    Conversation ids are integers. ``members`` may name further conversations,
    which have no turns. Turns are ordered by turn (nulls first), then by role
    and a hash of the text. Null roles and texts count as empty, turns without a
    conversation are left out, and an empty table has no nodes. A conversation's
    fingerprints are gathered in one task, as are the ids behind one digest,
    which stream through it; neither needs the texts.
    """
    spark = turns.sparkSession
    said, spoken = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    own = F.struct(F.col(turn).alias("turn"), said.alias("role"), F.xxhash64(said, spoken).alias("a"), F.xxhash64(F.lit(1), said, spoken).alias("b"), (F.length(spoken) if size is None else size).cast("long").alias("size"))
    rows = turns.select(F.col(conversation).cast("long").alias("conv_id"), own.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(conversation).cast("long").alias("conv_id")), allowMissingColumns=True)
    path = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"], t["b"], t["size"]))
    paths = materialize(rows.where("conv_id is not null").groupBy("conv_id").agg(path.cast(_PATH).alias("path")), spark, "paths")

    by_path = paths.select(F.xxhash64("path").alias("h1"), F.xxhash64(F.lit(1), "path").alias("h2"), "conv_id")
    pieces = by_path.repartitionByRange("h1", "h2", "conv_id").sortWithinPartitions("h1", "h2", "conv_id").mapInArrow(_joined_ids, "h1 long, h2 long, first long, ids string")
    ends = pieces.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "first").mapInArrow(_digests, "first long, ends_sha256 string")
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("members"))
    distinct = materialize(distinct.join(ends, "first"), spark, "distinct-paths")

    total = distinct.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // turns_per_shard + 1)
    ranges = distinct.select("path", "members", "first", "ends_sha256").repartitionByRange(shards, "path").sortWithinPartitions("path")
    built = ranges.mapInArrow(_build, f"{_NODE}, from_path {_PATH}, to_path {_PATH}").withColumn("shard", F.spark_partition_id())
    built = materialize(built, spark, "shards")

    # One row per shard.
    edges = built.where("from_path is not null").select(F.lag("to_path").over(Window.orderBy("shard")).alias("before"), "from_path")
    seams = edges.where("before is not null").mapInArrow(_seams, "key binary, n_children long, n_leaves long, saved_tokens long")
    nodes = built.where("from_path is null").select(*_NODE_NAMES)
    shared = nodes.where("key is not null").unionByName(seams, allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = shared.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key"))
    shared = materialize(shared, spark, "shared-nodes")
    whole = nodes.where("key is null").unionByName(shared, allowMissingColumns=True)
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    return whole.join(above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")
    )
