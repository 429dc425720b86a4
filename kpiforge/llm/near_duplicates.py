"""Near-duplicate documents: weighted MinHash by hashed darts, banded joining, exact checks.

A document is a weighted set of word shingles. Every shingle has a fixed,
hashed sequence of darts, each with a rank and a coordinate of the signature;
an element of weight w owns the darts that fall in the first w units of its
region. The dart of lowest rank at each coordinate forms the signature, so two
documents agree at a coordinate with a probability equal to their (weighted)
Jaccard similarity. Only ranks low enough to fill all coordinates are looked
at, which makes the cost of a signature nearly independent of its length times
the text's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.components import connected_components
from kpiforge.llm.text import mix, read_table, slices, word_shingles
from kpiforge.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares a band with probability 1 - (1 - 0.8^6)^25 = 0.9995.
BANDS, ROWS = 25, 6

# Chances that a region of area 1 holds at most 0, 1, 2, ... darts.
_AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 17)]))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CELL_BITS = 18
_SLACK = 1e-6  # for rounding, where sizes are compared with shares of sizes


def _uniform(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def dart_signatures(elements: np.ndarray, counts: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of ``size`` coordinates for consecutive weighted sets.

    ``elements`` holds the sets' 64-bit hashes one set after another, ``counts``
    the number in each. Without ``weights`` every distinct element weighs 1 and
    repeats of it change nothing; with them, an element may stand only once in
    a set. A region [lo, hi) of the weight axis is cut into cells of area 1
    along the rank axis, each with a hashed number of darts. Empty sets get a
    signature of zeros.
    """
    signatures = np.zeros((len(counts), size), np.uint64)
    open_sets = np.flatnonzero(counts)
    ends = np.cumsum(counts)
    if weights is None:
        weights = np.ones(len(elements))
    total = np.add.reduceat(weights, (ends - counts)[open_sets]) if len(open_sets) else np.zeros(0)
    reach = size * (np.log(size) + 2.0) / np.maximum(total, 1e-9)
    while len(open_sets):
        own = np.repeat(np.arange(len(open_sets)), counts[open_sets])
        at = np.repeat((ends - counts)[open_sets] - np.cumsum(counts[open_sets]) + counts[open_sets], counts[open_sets]) + np.arange(len(own))
        best_rank = np.full(len(open_sets) * size, np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        lo, hi = 0.0, 1.0
        while True:
            inside = weights[at] > lo
            if not inside.any():
                break
            element, group, weight = elements[at[inside]], own[inside], weights[at[inside]]
            cells = np.ceil(reach[group] * (hi - lo)).astype(np.int64)
            which = np.repeat(np.arange(len(element)), cells)
            cell = np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
            key = mix(element[which] + _STEP * (cell.astype(np.uint64) * np.uint64(64) + np.uint64(1 + int(np.log2(hi)))))
            darts = np.searchsorted(_AT_MOST, _uniform(key))
            throw = np.repeat(np.arange(len(which)), darts)
            nth = np.arange(len(throw)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix(key[throw] ^ (nth.astype(np.uint64) + np.uint64(1)) * _STEP)
            rank = (cell[throw] + _uniform(dart)) / (hi - lo)
            spot = mix(dart)
            keep = rank <= reach[group[which[throw]]]
            if hi > 1:
                keep &= lo + (hi - lo) * _uniform(mix(spot)) <= weight[which[throw]]
            dart, rank = dart[keep], rank[keep]
            slot = group[which[throw[keep]]] * size + (spot[keep] % np.uint64(size)).astype(np.int64)
            np.minimum.at(best_rank, slot, rank)
            found.append((slot, rank, dart))
            lo, hi = hi, hi * 2
        values = np.zeros(len(best_rank), np.uint64)
        for slot, rank, dart in found:
            first = rank == best_rank[slot]
            values[slot[first]] = dart[first]
        full = np.isfinite(best_rank).reshape(-1, size).all(1)
        signatures[open_sets[full]] = values.reshape(-1, size)[full]
        # A few sets have a coordinate that no dart reached: look at twice the ranks.
        open_sets, reach = open_sets[~full], reach[~full] * 2
    return signatures


def _occurrences(elements: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each set, how many there are, and how often each occurs."""
    own = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((elements, own))
    own, elements = own[order], elements[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (elements[1:] != elements[:-1])
    first = np.flatnonzero(new)
    return elements[first], np.bincount(own[first], minlength=len(counts)), np.diff(first, append=len(own)).astype(float)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _band_keys(weighted: bool, bands: int, rows: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                elements, counts = word_shingles(batch.column(1)[a:b], SHINGLE_WORDS)
                starts = np.cumsum(counts) - counts
                has = np.flatnonzero(counts)
                # Equal shingle sequences have equal sums; position makes the order count.
                place = np.arange(len(elements)) - np.repeat(starts, counts)
                sums = np.zeros((2, len(counts)), np.uint64)
                if len(has):
                    for k in (0, 1):
                        sums[k, has] = np.add.reduceat(mix(elements + _STEP * (place * 2 + k).astype(np.uint64)), starts[has])
                weights = None
                if weighted:
                    elements, counts, weights = _occurrences(elements, counts)
                signature = dart_signatures(elements, counts, bands * rows, weights).reshape(-1, bands, rows)
                folded = np.zeros((len(counts), bands), np.uint64)
                for k in range(rows):
                    folded = mix((folded ^ signature[:, :, k]) + _STEP)
                folded += np.arange(bands, dtype=np.uint64)[None, :]
                # Four bits of each coordinate, 16 in a number, tell most dissimilar texts apart.
                sketch = np.zeros((len(counts), -(-bands * rows // 16) * 16), np.uint64)
                sketch[:, : bands * rows] = signature.reshape(len(counts), -1) & np.uint64(15)
                sketch = (sketch.reshape(len(counts), -1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(2, dtype=np.uint64)
                has = np.flatnonzero(counts)
                sketch_of = pa.ListArray.from_arrays(np.arange(len(has) + 1, dtype=np.int32) * sketch.shape[1], _signed(sketch[has].ravel()))
                bands_of = pa.ListArray.from_arrays(np.arange(len(has) + 1, dtype=np.int32) * bands, _signed(folded[has].ravel()))
                yield pa.record_batch([batch.column(0)[a:b].take(pa.array(has)), _signed(sums[0, has]), _signed(sums[1, has]), bands_of, sketch_of], ["doc_id", "same_a", "same_b", "bands", "sketch"])

    return keys


def _may_be_similar(a: Column, b: Column, similarity: float, size: int) -> Column:
    """Whether sketches ``a`` and ``b`` of ``size`` coordinates agree often enough.

    Texts at ``similarity`` fall short of it by chance about once in a million pairs.
    """
    agree = similarity + (1 - similarity) / 16
    most = size * (1 - agree) + 5 * (size * agree * (1 - agree)) ** 0.5
    differ = F.lit(0)
    for k in range(-(-size // 16)):
        bits = a[k].bitwiseXOR(b[k])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        differ += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return differ <= most


def _similar(threshold: float, weighted: bool):
    def counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        elements, counts = word_shingles(texts, SHINGLE_WORDS)
        elements, counts, times = _occurrences(elements, counts)
        return np.repeat(np.arange(len(counts)), counts), elements, times if weighted else np.ones(len(times))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                for c, d in slices(batch.column(3)[a:b]):
                    pairs = batch.slice(a + c, d - c)
                    own, elements, times = (np.concatenate(both) for both in zip(counted(pairs.column(2)), counted(pairs.column(3)), strict=True))
                    order = np.lexsort((elements, own))
                    own, elements, times = own[order], elements[order], times[order]
                    # An element stands once in each text, so those in both are neighbours here.
                    twice = np.flatnonzero((own[1:] == own[:-1]) & (elements[1:] == elements[:-1]))
                    common = np.bincount(own[twice], np.minimum(times[twice], times[twice + 1]), len(pairs))
                    total = np.bincount(own, times, len(pairs))
                    yield pairs.select([0, 1]).filter(pa.array(common >= threshold * (total - common)))

    return check


def _elements(texts: pa.Array, weighted: bool) -> tuple[np.ndarray, np.ndarray]:
    """Every text's set of shingles, and its size; if ``weighted``, each occurrence is an element of its own."""
    elements, counts, times = _occurrences(*word_shingles(texts, SHINGLE_WORDS))
    if weighted:
        own, times = np.repeat(np.arange(len(counts)), counts), times.astype(np.int64)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        elements = mix(np.repeat(elements, times) + _STEP * nth.astype(np.uint64))
        counts = np.bincount(np.repeat(own, times), minlength=len(counts))
    return elements, counts


def _cell_counts(weighted: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                total += np.bincount((_elements(batch.column(0)[a:b], weighted)[0] >> np.uint64(64 - _CELL_BITS)).astype(np.int64), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    return count


def _rarest(shared, similarity: float, weighted: bool):
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                elements, sizes = _elements(batch.column(2)[a:b], weighted)
                own = np.repeat(np.arange(b - a), sizes)
                common = shared.value[(elements >> np.uint64(64 - _CELL_BITS)).astype(np.int64)]
                order = np.lexsort((elements, common, own))
                left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(own))
                # An element alone in its cell is in no other text.
                kept = (left >= similarity * sizes[own] - _SLACK) & (common[order] > 1)
                row = pa.array(own[kept])
                yield pa.record_batch([_signed(elements[order[kept]]), batch.column(0)[a:b].take(row), batch.column(1)[a:b].take(row), pa.array(sizes[own[kept]]), pa.array(left[kept])], ["element", "doc_id", "class", "size", "left"])

    return rarest


def _pairs_between_classes(texts: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    """Pairs (u, v) of ``texts`` (doc_id, class, text) that hold all similar ones of different classes.

    All sets are sorted alike, rare elements first. The first element that two
    similar sets share then stands near the start of both: what is left of
    either from there on must hold all they have in common. So a passage that
    very many texts share brings only those together that differ in little else.
    Counts of hashed cells give the order; any order finds all pairs, and a
    good one finds few others.
    """
    spark = texts.sparkSession
    id_type = dict(texts.dtypes)["doc_id"]
    cells = texts.select("text").mapInArrow(_cell_counts(weighted), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << _CELL_BITS, np.int64)
    common[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    schema = f"element long, doc_id {id_type}, class {id_type}, size long, left long"
    starts = materialize(texts.select("doc_id", "class", "text").mapInArrow(_rarest(spark.sparkContext.broadcast(common), similarity, weighted), schema), spark, "starts")
    share = similarity / (1 + similarity)
    # Sizes are joined by steps of a tenth, so that texts too long or short for each other don't meet.
    step = lambda size: F.floor(F.log(size) / float(np.log(1.1)))
    shorter = starts.where(F.col("left") >= 2 * share * F.col("size") - _SLACK).withColumn("step", step(F.col("size"))).alias("a")
    most = F.least(F.col("size").cast("double"), F.col("left") / share - F.col("size")) + _SLACK
    steps = F.sequence(step(F.greatest(similarity * F.col("size") - _SLACK, F.lit(1.0))), step(F.greatest(most, similarity * F.col("size"), F.lit(1.0))))
    longer = starts.withColumn("step", F.explode(steps)).alias("b")
    meet = F.expr("a.element = b.element and a.step = b.step and a.class <> b.class and (a.size < b.size or a.size = b.size and a.doc_id < b.doc_id)")
    enough = F.least("a.left", "b.left") >= share * (F.col("a.size") + F.col("b.size")) - _SLACK
    return shorter.join(longer, meet & enough).select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, weighted: bool = False, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, class_id) for every document that has words; class_id is the smallest id of its class.

    Documents are linked when the Jaccard similarity of their shingle sets
    (of shingle occurrences, if ``weighted``) is at least ``similarity``;
    classes are what links connect. Null texts and texts without a letter or
    digit are missing from the result: they are nobody's copy.

    1. Documents with equal words collapse into their first one.
    2. Those left are dealt into buckets by band. Everyone in a bucket is
       compared exactly with its lead, the most central member, which shares
       the most buckets with others. That settles groups of copies of any size
       with one comparison each.
    3. Documents of buckets that still hold several classes are joined by their
       rarest shingles, which finds every similar pair between classes, however
       large the buckets are. No pairs within a class are made.

    A lead's text is compared only with those whose sketches, four bits of each
    coordinate of the signature, leave it open whether they are similar.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    signed = materialize(texts.mapInArrow(_band_keys(weighted, bands, rows), f"doc_id {id_type}, same_a long, same_b long, bands array<long>, sketch array<long>"), spark, "bands")
    first = materialize(signed.groupBy("same_a", "same_b").agg(F.min("doc_id").alias("u"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("its")), spark, "first")
    in_bucket = first.select(F.col("u").alias("doc_id"), "its.sketch", F.explode("its.bands").alias("bucket"))
    shared = in_bucket.groupBy("bucket").agg(F.count("doc_id").alias("n")).where("n > 1")
    # A text that others were copied from meets more documents than its copies do: it leads its buckets.
    met = in_bucket.join(shared, "bucket").groupBy("doc_id").agg(F.sum("n").alias("met"), F.collect_set("bucket").alias("buckets"), F.any_value("sketch").alias("sketch"))
    members = materialize(met, spark, "members")
    candidates = materialize(texts.join(members.select("doc_id"), "doc_id", "left_semi"), spark, "candidates")

    def linked(pairs: DataFrame) -> DataFrame:
        """The links among pairs (u, v), by exact comparison."""
        left = pairs.distinct().join(candidates.toDF("u", "x"), "u")
        return left.join(candidates.toDF("v", "y"), "v").select("u", "v", "x", "y").mapInArrow(_similar(similarity, weighted), f"u {id_type}, v {id_type}")

    placed = members.select("*", F.explode("buckets").alias("bucket"))
    leads = placed.groupBy("bucket").agg(F.max(F.struct("met", "doc_id", "sketch")).alias("lead"), F.count("doc_id").alias("n")).select("bucket", "n", F.col("lead.doc_id").alias("v"), F.col("lead.sketch").alias("v_sketch"))
    near = _may_be_similar(F.col("sketch"), F.col("v_sketch"), similarity, bands * rows)
    followers = materialize(placed.join(leads, "bucket").where("doc_id <> v").select("bucket", "n", "doc_id", "v", near.alias("near")), spark, "followers")
    classes = connected_components(materialize(linked(followers.where("near").select(F.col("doc_id").alias("u"), "v")), spark, "links"))
    # The lead has met everyone, so only buckets of three or more can hold pairs that are still to be compared.
    grouped = followers.where("n > 2").join(classes, F.col("doc_id") == F.col("node"), "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    several = grouped.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least <> most")
    mixed = grouped.join(several.select("bucket"), "bucket").groupBy("doc_id").agg(F.any_value("class").alias("class"))
    open_texts = materialize(mixed.join(candidates, "doc_id"), spark, "open")
    pairs = materialize(_pairs_between_classes(open_texts, similarity, weighted), spark, "pairs")
    new = materialize(linked(pairs), spark, "links")
    if not new.isEmpty():
        # Classes so far are links to their first document.
        classes = connected_components(classes.toDF("u", "v").union(new))
    copies = signed.join(first.select("same_a", "same_b", "u"), ["same_a", "same_b"]).select("doc_id", "u")
    return copies.join(classes.withColumnRenamed("node", "u"), "u", "left").select("doc_id", F.coalesce("component", "u").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document.

    Returns (doc_id, class_id, kept): the class is named by its smallest id,
    and that document is the one to keep. Documents without words are classes
    of their own.
    """
    docs = read_table(spark, folder, "documents")
    classes = near_duplicate_classes(docs)
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
