"""Toxicity scores for texts that may disguise their words.

A disguised spelling ("1d1ot", "id*ot", "i d i o t", "idioot") is read as the
noisy output of a plain one. All plain readings of a suspicious token form a lattice
of characters; the Viterbi algorithm picks the one that a character language
model and the costs of disguises make likeliest. A linear classifier then
scores the restored text by how much of it is words, or beginnings of words,
that are rare outside toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.text import NOT_ALPHANUMERIC, fold, hash_spans, read_table, slices, utf8, words
from kpiforge.session import materialize

# Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
# Natural logs of the chances of each disguise, and of leaving a sign as it is.
SUBSTITUTED, KEPT, REPEATED, SPLIT = -1.5, -5.0, -4.0, -0.7
# A star may hide any letter.
HIDDEN = -3.3

# What can be disguised: signs next to letters, stars within a word, letters three times in a row, and single
# characters in a row. Words with a doubled letter are read apart from these, as there are many.
_SUSPICIOUS = re.compile(
    r"(?<![\w@$!|+€*])(?:(?:[^\W_][\s.\-_*]){2,}[^\W_](?!\w)|[^\W\d_]*(?:(?:[0-9@$!|+€]+|(?<=[^\W\d_])\*{1,2})[^\W\d_]+)+(?:[0-9]*|[@$€]+)|[^\W\d_]+[@$€]+(?!\w)|[^\W\d_]{3,}[0-9]{1,2}\b|[^\W\d_]*?([^\W\d_])\1\1[^\W\d_]*)"
)
_SIGNS_OR_SPLIT = r"[0-9@$!|+€]\p{L}|\p{L}[@$€]|\p{L}\*{1,2}\p{L}|\p{L}{3}[0-9]{1,2}\b|(?:^|[^\p{L}\p{N}])(?:[\p{L}\p{N}][\s.\-_*]){2}[\p{L}\p{N}](?:$|[^\p{L}\p{N}])"
_LETTER_BEFORE_DIGIT = re.compile(r"(?<=[^\W\d_])(?=\d)")

# Symbols of the character model: 0 for what isn't a letter, a to z, and one for all other letters.
_SYMBOLS = 28
_SYMBOL_OF_BYTE = np.zeros(256, np.int64)
_SYMBOL_OF_BYTE[97:123] = np.arange(1, 27)
_SYMBOL_OF_BYTE[0xC3:] = 27
_BUCKET_BITS = 20
_BEGINNINGS = (4, 5)
# A feature counts as evidence from these log odds (over the average text's) on.
_LEVELS = (0.5, 1.5, 2.5)


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each letter, or the end of a word, follows up to three letters of its word."""
    counts = np.zeros(_SYMBOLS**4, np.int64)
    for batch in batches:
        for a, b in slices(batch.column(0)):
            data, _ = utf8(pc.utf8_lower(batch.column(0)[a:b]))
            symbols = np.concatenate([np.zeros(3, np.int64), _SYMBOL_OF_BYTE[data[(data & 0xC0) != 0x80]], np.zeros(1, np.int64)])
            third, second, first, now = symbols[:-3], symbols[1:-2], symbols[2:-1], symbols[3:]
            second = np.where(first > 0, second, 0)
            third = np.where(second > 0, third, 0)
            cell = ((third * _SYMBOLS + second) * _SYMBOLS + first) * _SYMBOLS + now
            counts += np.bincount(cell[(now > 0) | (first > 0)], minlength=len(counts))
    cell = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(cell), pa.array(counts[cell])], ["cell", "n"])


def train_character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log chances of each symbol after the up to three letters before it in its word, counted over all texts.

    Where few texts have those three letters, the chances lean on the last two, and so on.
    """
    cells = docs.select(F.col(text)).mapInArrow(_count_letters, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_SYMBOLS**4)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape([_SYMBOLS] * 4)
    chances = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for known in range(4):
        seen = counts.sum(tuple(range(3 - known)))
        chances = (seen + 2 * chances) / (seen.sum(-1, keepdims=True) + 2)
    return np.log(chances).astype(np.float32)


def _symbol(character: str) -> int:
    return ord(character) - 96 if "a" <= character <= "z" else 27 if character.isalpha() else 0


def restore(token: str, chances: np.ndarray) -> str:
    """The likeliest plain spelling of a suspicious token, in lower case."""
    token = token.lower()
    start = (0, 0, 0)
    paths: dict[tuple[int, int, int], tuple[float, tuple]] = {start: (0.0, ())}
    for i, character in enumerate(token):
        readings = [(character, KEPT if character in LOOKALIKES else 0.0)]
        readings += [(letter, SUBSTITUTED) for letter in LOOKALIKES.get(character, "")]
        if i and character == token[i - 1] and character.isalpha():
            readings.append(("", REPEATED))
        elif character in " \t\n\r.-_*":
            readings.append(("", SPLIT))
        if character == "*":
            readings += [(letter, HIDDEN) for letter in ascii_lowercase]
        following: dict[tuple[int, int, int], tuple[float, tuple]] = {}
        for before, (score, spelled) in paths.items():
            chance = chances[before].tolist()
            for reading, cost in readings:
                symbol = _symbol(reading) if reading else None
                if symbol is None:
                    state, total = before, score + cost
                elif symbol:
                    state, total = (*before[1:], symbol), score + cost + chance[symbol]
                else:
                    state, total = start, score + cost + (chance[0] if before != start else 0.0)
                if state not in following or total > following[state][0]:
                    following[state] = (total, (spelled, reading))
        paths = following
    _, spelled = max((score + (float(chances[before][0]) if before != start else 0.0), spelled) for before, (score, spelled) in paths.items())
    letters = []
    while spelled:
        spelled, letter = spelled
        letters.append(letter)
    # A number after a word is no part of it.
    return _LETTER_BEFORE_DIGIT.sub(" ", "".join(reversed(letters)))


class Restorer:
    """Restores whole columns; readings of short tokens are remembered."""

    def __init__(self, chances: np.ndarray):
        self._read = lru_cache(100_000)(lambda token: restore(token, chances))
        self._read_long = lambda token: restore(token, chances)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Lower-cased texts with every suspicious token restored."""
        texts = pc.utf8_lower(pc.fill_null(texts, ""))
        data, offsets = utf8(texts)
        suspicious = pc.match_substring_regex(texts, _SIGNS_OR_SPLIT).to_numpy(zero_copy_only=False)
        triple = np.flatnonzero((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (_SYMBOL_OF_BYTE[data[2:]] > 0)) if len(data) > 2 else np.zeros(0, int)
        suspicious[np.searchsorted(offsets, triple, "right") - 1] = True
        if not suspicious.any():
            return texts
        swap = lambda m: self._read(m.group()) if len(m.group()) <= 64 else self._read_long(m.group())
        rows = texts.to_pylist()
        for i in np.flatnonzero(suspicious).tolist():
            rows[i] = _SUSPICIOUS.sub(swap, rows[i])
        return pa.array(rows, pa.string())

    def doubled(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Which words have a doubled letter that the model takes for a disguise, the plain words, and which of them each one is."""
        double = np.flatnonzero((data[1:] == data[:-1]) & (_SYMBOL_OF_BYTE[data[1:]] > 0) & (data[1:] < 128))
        word = np.unique(np.searchsorted(starts, double, "right") - 1)
        _, first, same = np.unique(hashes[word], return_index=True, return_inverse=True)
        raw = data.tobytes()
        spelled = [raw[a:b].decode() for a, b in zip(starts[word[first]].tolist(), ends[word[first]].tolist(), strict=True)]
        plain = [self._read(x) if len(x) <= 64 else x for x in spelled]
        changed = np.array([a != b for a, b in zip(spelled, plain, strict=True)], bool)
        found = np.flatnonzero(changed[same])
        return word[found], pa.array(plain, pa.string()), same[found]


def features(texts: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's distinct words, as restored, and word beginnings, and how many it has."""
    data, offsets = utf8(restorer(texts))
    starts, ends, counts = words(data, offsets, NOT_ALPHANUMERIC)
    own = np.repeat(np.arange(len(counts)), counts) << _BUCKET_BITS
    hashes = hash_spans(data, starts, ends)
    parts = lambda data, starts, ends: [hash_spans(data, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in _BEGINNINGS]
    word, plain, which = restorer.doubled(data, starts, ends, hashes)
    letters, at = utf8(plain)
    keys = [(own, k) for k in (hashes, *parts(data, starts, ends))]
    keys += [(own[word], k[which]) for k in (hash_spans(letters, at[:-1], at[1:]), *parts(letters, at[:-1], at[1:]))]
    cells = np.unique(np.concatenate([text | (k >> np.uint64(20)).astype(np.int64) & ((1 << _BUCKET_BITS) - 1) for text, k in keys]))
    return cells & ((1 << _BUCKET_BITS) - 1), np.bincount(cells >> _BUCKET_BITS, minlength=len(counts))


def _density(odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each text's evidence above each level, scaled by the root of its number of features."""
    own = np.repeat(np.arange(len(counts)), counts)
    sums = [np.bincount(own, np.maximum(odds - level, 0), minlength=len(counts)) for level in _LEVELS]
    return np.stack(sums, axis=1) / np.sqrt(np.maximum(counts, 1))[:, None]


def _log_odds(toxic: np.ndarray, texts: np.ndarray, share: float) -> np.ndarray:
    """Log odds that a text with a feature is toxic, over those of any text; rare features stay near 0."""
    chance = (toxic + 4 * share) / (texts + 4)
    return np.log(chance / (1 - chance)) - np.log(share / (1 - share))


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, each feature's log odds, and the classifier's weights with the intercept last."""

    chances: np.ndarray
    odds: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array, restorer: Restorer) -> np.ndarray:
        bucket, counts = features(texts, restorer)
        return 1 / (1 + np.exp(-np.clip(_density(self.odds[bucket], counts) @ self.weights[:-1] + self.weights[-1], -50, 50)))


def _fit(density: np.ndarray, labels: np.ndarray, shares: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression of the labels on the densities, by Newton steps."""
    rows, weights = np.column_stack([density, np.ones(len(density))]), np.zeros(len(_LEVELS) + 1)
    ridge = np.append(np.full(len(_LEVELS), penalty), 1e-9)
    shares = shares / shares.sum()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (shares * (chance - labels)) + ridge * weights
        curve = (rows * (shares * chance * (1 - chance))[:, None]).T @ rows + np.diag(ridge)
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def train_toxicity_model(docs: DataFrame, labelled: DataFrame, text: str = "text", toxic: str = "toxic", sample_per_label: int = 5000, stand_for: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Learn the character model from all ``docs`` and the classifier from ``labelled`` (text, toxic) rows.

    Features are counted over all labelled rows; their counts come to a table
    of fixed size. If ``labelled`` is a sample, ``stand_for`` says how many
    rows of label 0 and of label 1 each of its rows stands for. The classifier's weights are fitted on about
    ``sample_per_label`` rows of each label, chosen by a hash of the text and
    weighted to the labels' true shares; a row is left out of the counts that
    describe it. Rows without a label are left out. If one label is missing,
    every text scores as the other; without any label, as not toxic.
    """
    spark = docs.sparkSession
    chances = train_character_model(docs, text)
    rows = labelled.where(F.col(toxic).isin(0, 1)).select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(toxic).cast("int").alias("toxic"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(chances)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                bucket, counts = features(batch.column(0)[a:b], restorer)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.record_batch([batch.column(1)[a:b], batch.column(2)[a:b], pa.ListArray.from_arrays(ends, pa.array(bucket.astype(np.int32)))], ["toxic", "draw", "buckets"])

    draw = F.xxhash64("text").bitwiseAND(0xFFFFFF) / float(1 << 24)
    encoded = materialize(rows.select("text", "toxic", draw.alias("draw")).mapInArrow(encode, "toxic int, draw double, buckets array<int>"), spark, "features")
    sizes = {r["toxic"]: r["count"] for r in encoded.groupBy("toxic").count().collect()}
    stands = np.array(stand_for, np.float32)
    if len(sizes) < 2:
        return ToxicityModel(chances, np.zeros(1 << _BUCKET_BITS, np.float32), np.append(np.zeros(len(_LEVELS)), 50.0 if 1 in sizes else -50.0))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.int64)
        for batch in batches:
            size = pc.list_value_length(batch.column(1)).to_numpy()
            bucket, label = pc.list_flatten(batch.column(1)).to_numpy(), np.repeat(batch.column(0).to_numpy(), size)
            for k in (0, 1):
                counts[k] += np.bincount(bucket[label == k], minlength=counts.shape[1])
        bucket = np.flatnonzero(counts.any(0))
        yield pa.record_batch([pa.array(bucket.astype(np.int32)), pa.array(counts[0, bucket]), pa.array(counts[1, bucket])], ["bucket", "usual", "toxic"])

    counted = encoded.select("toxic", "buckets").mapInArrow(tally, "bucket int, usual long, toxic long").groupBy("bucket")
    table = counted.agg(F.sum("usual").cast("int").alias("usual"), F.sum("toxic").cast("int").alias("toxic")).toArrow()
    # Rows of label 1, and of either label.
    seen = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    seen[0, table["bucket"].to_numpy()] = table["toxic"].to_numpy() * stands[1]
    seen[1, table["bucket"].to_numpy()] = table["usual"].to_numpy() * stands[0]
    seen[1] += seen[0]
    del table
    share = float(sizes[1] * stands[1] / (sizes[0] * stands[0] + sizes[1] * stands[1]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.list_value_length(batch.column(1)).to_numpy().astype(np.int64)
            bucket, label = pc.list_flatten(batch.column(1)).to_numpy(), np.repeat(batch.column(0).to_numpy(), size)
            density = _density(_log_odds(seen[0, bucket] - label * stands[1], seen[1, bucket] - stands[label], share), size)
            ends = np.arange(len(density) + 1, dtype=np.int32) * len(_LEVELS)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, density.ravel())], ["toxic", "density"])

    chosen = encoded.where(F.col("draw") < F.when(F.col("toxic") == 1, sample_per_label / sizes[1]).otherwise(sample_per_label / sizes[0]))
    sample = chosen.select("toxic", "buckets").mapInArrow(describe, "toxic int, density array<double>").toPandas()
    labels = sample["toxic"].to_numpy()
    shares = np.where(labels == 1, share / max(1, (labels == 1).sum()), (1 - share) / max(1, (labels == 0).sum()))
    return ToxicityModel(chances, _log_odds(seen[0], seen[1], share).astype(np.float32), _fit(np.stack(sample["density"]), labels, shares))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Column expression: the chance that the whole text is toxic. Null texts count as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(model.chances)
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(model.score(texts[a:b], restorer) for a, b in slices(texts))]))

    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 20_000) -> tuple[DataFrame, tuple[float, float]]:
    """Texts of about ``per_label`` documents of each label, and how many each of them stands for.

    Documents are chosen by a hash of their id, all of them where a label has
    fewer. Only the chosen ids and labels travel, so texts are read in place.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    stand_for = tuple(max(1.0, sizes.get(k, 0) / per_label) for k in (0, 1))
    draw = F.xxhash64("doc_id").bitwiseAND(0xFFFFFF) / float(1 << 24)
    chosen = known.where(draw < F.when(F.col("toxic") == 1, 1 / stand_for[1]).otherwise(1 / stand_for[0]))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), stand_for


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from ``labels`` outside the held-out fold.

    Returns (doc_id, held_out, score, predicted). Held out is one fold in five
    by a hash of the id; its labels are never seen.
    """
    docs = read_table(spark, folder, "documents")
    labelled, stand_for = labelled_sample(docs, read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    model = train_toxicity_model(docs, labelled, stand_for=stand_for)
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
