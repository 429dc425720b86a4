"""N-gram language-model scores from a log-frequency Bloom filter.

The filter holds, for every n-gram that repeats, its count's power of two: an
n-gram of level q is entered q times, each time with its level number. Asking
for level 1, 2, ... until a probe fails gives the level back, and with it the
count within a factor of two. Workers receive the filter once. It always holds
every repeating word; word pairs enter it from the most frequent level down, as
far as its largest size allows. Pairs below that are looked up by a join with
their counts, so the scores don't depend on the filter's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.text import ASCII_LOWER, fold, hash_spans, mix, read_table, slices, utf8, words
from kpiforge.session import materialize

END = np.uint64(0x5DEECE66D1234567)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PROBES = 3
_SEGMENT_BITS = 19  # an n-gram's probes stay within one segment of the filter
_FILTER_BITS = 1 << 28  # 32 MB
_FILL = 0.3
_TOP_LEVEL = 48
_REPEATS = 1.4  # the usual count within a level, as a multiple of its least


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes, the hashes of each token with the one before it, and the count of each text.

    Tokens are the words between white space with A to Z in lower case; an end
    token closes every text and stands before the first word of the next.
    """
    data, offsets = utf8(texts)
    starts, ends, counts = words(data, offsets)
    found = np.insert(hash_spans(ASCII_LOWER[data], starts, ends), np.cumsum(counts), END)
    before = np.concatenate([[END], found[:-1]]) if len(found) else found
    return found, mix(before * _STEP + found), counts + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(0)):
            for order, found in enumerate(tokens(batch.column(0)[a:b])[:2], 1):
                keys, counts = np.unique(found, return_counts=True)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), order, np.int8)), pa.array(counts)], ["key", "size", "n"])


def ngram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(key, size, n): counts of all words and of the word pairs that repeat, over whole texts."""
    counted = docs.select(F.col(text)).mapInArrow(_count, "key long, size byte, n long").groupBy("key", "size").agg(F.sum("n").alias("n"))
    return counted.where("size = 1 or n > 1")


def _positions(keys: np.ndarray, level: int) -> np.ndarray:
    spread = mix(keys + _STEP * np.full(1, level, np.uint64))
    mask = np.uint64((1 << _SEGMENT_BITS) - 1)
    return np.stack([spread >> np.uint64(_SEGMENT_BITS * i) & mask for i in range(_PROBES)])


@dataclass(frozen=True)
class BloomCounts:
    """The filter's bits, packed, and the number of its segments (a power of two).

    It holds all words, and the pairs from level ``least_pairs`` on."""

    bits: np.ndarray
    segments: int
    least_pairs: int

    def levels(self, keys: np.ndarray, least: int = 1) -> np.ndarray:
        """Each n-gram's level; 0 for one that isn't held. ``least`` is the lowest level held of its kind."""
        found = np.zeros(len(keys), np.int64)
        open_keys = np.arange(len(keys))
        segment = (keys & np.uint64(self.segments - 1)) << np.uint64(_SEGMENT_BITS)
        for level in range(least, _TOP_LEVEL):
            inside = np.ones(len(open_keys), bool)
            for position in _positions(keys[open_keys], level):
                at = segment[open_keys] + position
                inside &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            open_keys = open_keys[inside]
            if not len(open_keys):
                break
            found[open_keys] = level
        return found


def _level() -> Column:
    return F.floor(F.log2("n")).cast("long")


def _fill_segments(segments: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, levels, least = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            segment = keys & np.uint64(segments - 1)
            for level in range(1, int(levels.max(initial=0)) + 1):
                held = (levels >= level) & (least <= level)
                positions = _positions(keys[held], level)
                for s in np.unique(segment[held]):
                    bits = own.setdefault(int(s), np.zeros(1 << _SEGMENT_BITS, bool))
                    bits[positions[:, segment[held] == s].ravel()] = True
        for s, bits in own.items():
            yield pa.record_batch([pa.array([s], pa.int64()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["segment", "bits"])

    return fill


def build_filter(counts: DataFrame, largest_bits: int = _FILTER_BITS) -> BloomCounts:
    """The filter of the n-grams that repeat; ``counts`` as from ``ngram_counts``.

    Pairs are entered from the most frequent level down while the filter stays
    within ``largest_bits``; only the words alone can make it larger. Every task
    fills segments of its own, and only the finished bits come to the driver.
    """
    held = counts.where("n > 1").select("key", "size", _level().alias("level"))
    sizes = {(r["size"], r["level"]): r["count"] for r in held.groupBy("size", "level").count().collect()}
    entries = lambda least: sum(n * max(0, q + 1 - (least if size == 2 else 1)) for (size, q), n in sizes.items())
    least = 1
    while least < _TOP_LEVEL and entries(least) * _PROBES > _FILL * largest_bits:
        least += 1
    segments = 1
    while entries(least) * _PROBES > _FILL * (segments << _SEGMENT_BITS):
        segments *= 2
    bits = np.zeros(segments << (_SEGMENT_BITS - 3), np.uint8)
    dealt = held.select("key", "level", F.when(F.col("size") == 2, least).otherwise(1).alias("least")).where("level >= least")
    dealt = dealt.repartition(F.col("key").bitwiseAND(segments - 1))
    width = 1 << (_SEGMENT_BITS - 3)
    for row in dealt.mapInArrow(_fill_segments(segments), "segment long, bits binary").collect():
        bits[row["segment"] * width : (row["segment"] + 1) * width] |= np.frombuffer(row["bits"], np.uint8)
    return BloomCounts(bits, segments, least)


@dataclass(frozen=True)
class LanguageModel:
    """Word-pair model smoothed with word frequencies.

    ``frequent`` has the exact counts of the most frequent words, by ascending key.
    """

    ngrams: BloomCounts
    train_tokens: int
    vocabulary: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    pair_weight: float = 0.2

    def log_probability(self, found: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 of each token's probability after the token before it.

        Also which tokens' pairs the filter leaves open, and their weights: if such
        a pair occurs n times, the token's log10 grows by log10(1 + n * weight).
        """
        distinct, which = np.unique(found, return_inverse=True)
        times = _expected(self.ngrams.levels(distinct), 0.5)
        alone = ((times + 0.5) / (self.train_tokens + 0.5 * (self.vocabulary + 1)))[which]
        context = np.concatenate([times[distinct == END], times[which][:-1]])
        joint = _expected(self.ngrams.levels(pairs, self.ngrams.least_pairs), 0.0)
        probability = np.minimum(1.0, (1 - self.pair_weight) * alone + self.pair_weight * joint / np.maximum(context, np.maximum(joint, 1)))
        # A pair that repeats begins with a word that does.
        still_open = (joint == 0) & (context > 1) if self.ngrams.least_pairs > 1 else np.zeros(len(found), bool)
        return np.log10(probability), still_open, self.pair_weight / (context[still_open] * probability[still_open])


def _expected(levels: np.ndarray, unseen: float) -> np.ndarray:
    return np.where(levels > 0, _REPEATS * np.exp2(levels), unseen)


def train(counts: DataFrame, frequent_words: int = 1 << 18, filter_bits: int = _FILTER_BITS) -> LanguageModel:
    """The model of stored n-gram counts; at most ``frequent_words`` exact counts go with it.

    ``filter_bits`` bounds the filter's room for word pairs, not what is scored."""
    single = counts.where("size = 1")
    total = single.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    step = F.floor(F.log2("n") * 8).cast("int")
    steps = {r["step"]: r["count"] for r in single.groupBy(step.alias("step")).count().collect()}
    least = max(steps, default=0) + 1
    while least > 0 and sum(n for at, n in steps.items() if at >= least - 1) <= frequent_words:
        least -= 1
    rows = single.where(step >= least).select("key", "n").toPandas()
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return LanguageModel(build_filter(counts, filter_bits), total["n"], total["words"], keys[order], rows["n"].to_numpy(np.int64)[order])


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 40
        logs = np.log10(model.frequent_counts + 0.5)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                found, pairs, counts = tokens(batch.column(1)[a:b])
                own = np.repeat(np.arange(b - a), counts)
                at = np.minimum(np.searchsorted(model.frequent, found), max(0, len(model.frequent) - 1))
                known = model.frequent[at] == found if len(model.frequent) else np.zeros(len(found), bool)
                per_text = lambda weights, own=own, n=b - a: np.bincount(own, weights, minlength=n)
                places = lambda chosen, own=own, n=b - a: np.concatenate([[0], np.cumsum(np.bincount(own[chosen], minlength=n))]).astype(np.int32)
                score, still_open, weights = model.log_probability(found, pairs)
                asked = pa.StructArray.from_arrays([pa.array(pairs[still_open].view(np.int64)), pa.array(weights.astype(np.float32))], ["key", "weight"])
                yield pa.record_batch(
                    [
                        pa.array(np.arange(row, row + b - a)),
                        batch.column(0)[a:b],
                        pa.array(counts),
                        pa.array(per_text(known.astype(float)).astype(np.int64)),
                        pa.array(per_text(np.where(known, logs[at], 0.0) if len(logs) else np.zeros(len(found)))),
                        pa.array(per_text(score)),
                        pa.ListArray.from_arrays(places(~known), pa.array(found[~known].view(np.int64))),
                        pa.ListArray.from_arrays(places(still_open), asked),
                    ],
                    ["row", "doc_id", "n_tokens", "n_known", "logs", "score", "rare", "pairs"],
                )
                row += b - a

    return score


def score_documents(docs: DataFrame, counts: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of ``docs``: (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    ``score`` is the model's log10 probability of the whole text, ``base_score``
    the exact one by word frequencies alone. Frequent words and pairs are looked up
    in place; the others join ``counts``. A null text is empty: only its end is scored.
    """
    spark = docs.sparkSession
    id_type = dict(docs.select(F.col(doc_id).alias("doc_id")).dtypes)["doc_id"]
    schema = f"row long, doc_id {id_type}, n_tokens long, n_known long, logs double, score double, rare array<long>, pairs array<struct<key: long, weight: float>>"
    scored = materialize(docs.select(F.col(doc_id), F.col(text)).mapInArrow(_score(spark.sparkContext.broadcast(model)), schema), spark, "scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts.where("size = 1").select("key", "n"), "key", "left")
    rest = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"))
    if model.ngrams.least_pairs > 1:
        left_out = counts.where((F.col("size") == 2) & (F.col("n") > 1)).select("key", _level().alias("level")).where(F.col("level") < model.ngrams.least_pairs)
        gain = F.log10(1 + _REPEATS * F.pow(F.lit(2.0), "level") * F.col("weight"))
        gains = scored.select("row", F.inline("pairs")).join(left_out, "key").groupBy("row").agg(F.sum(gain).alias("gain"))
        scored = scored.join(gains, "row", "left").withColumn("score", F.col("score") + F.coalesce("gain", F.lit(0.0)))
    scale = float(np.log10(model.train_tokens + 0.5 * (model.vocabulary + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from all outside the held-out fold.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score). Held out is one fold in five by a hash of the id.
    """
    docs = read_table(spark, folder, "documents")
    counts = materialize(ngram_counts(docs.where(fold("doc_id", 5) != 1)), spark, "ngrams")
    scores = score_documents(docs, counts, train(counts))
    return scores.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
