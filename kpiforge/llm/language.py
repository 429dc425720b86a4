"""Language identification: the family first, then the language within it.

Texts become histograms of hashed byte trigrams. Linear support vector
machines, each trained to tell two classes apart, first vote on the language
family and then on the languages of that family, so closely related languages
are separated by machines that saw nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm.text import fold, read_table, slices, utf8

UNDETERMINED = "und"

# Language families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "bn", "ur", "mr", "gu", "pa", "ne"],
    "semitic": ["ar", "he", "mt", "am"],
}

_BUCKETS = 2048


@dataclass(frozen=True)
class LanguageModel:
    """Families with their languages, and for each pair of rivals a linear machine.

    ``machines`` maps (a, b) to weights and an intercept; a positive margin speaks for a.
    """

    members: dict[str, list[str]]
    machines: dict[tuple[str, str], tuple[np.ndarray, float]]


def trigram_histograms(texts: pa.Array) -> np.ndarray:
    """A row of hashed trigram frequencies, scaled to length 1, for each lower-cased text."""
    data, offsets = utf8(pc.utf8_lower(texts))
    codes = data.astype(np.uint32)
    grams = np.zeros(len(codes), np.uint32)
    if len(codes) > 2:
        grams[:-2] = (codes[:-2] * 961 + codes[1:-1] * 31 * 7 + codes[2:]) * np.uint32(2654435761) >> np.uint32(21)
    rows = np.zeros((len(texts), _BUCKETS), np.float32)
    for i in range(len(texts)):
        own = grams[offsets[i] : max(offsets[i], offsets[i + 1] - 2)]
        if len(own):
            rows[i] = np.sqrt(np.bincount(own, minlength=_BUCKETS))
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _features(texts: pa.Array) -> pa.Array:
    rows = [trigram_histograms(texts[a:b]) for a, b in slices(texts)]
    flat = np.concatenate(rows) if rows else np.zeros((0, _BUCKETS), np.float32)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * _BUCKETS, flat.ravel())


def _machine(rows: DataFrame, column: str, a: str, b: str) -> tuple[np.ndarray, float]:
    pair = rows.where(F.col(column).isin(a, b)).select("features", (F.col(column) == a).cast("double").alias("label"))
    fitted = LinearSVC(maxIter=12, tol=1e-3, regParam=1e-4, standardization=False).fit(pair)
    return fitted.coefficients.toArray(), float(fitted.intercept)


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", sample_per_language: int = 1500) -> LanguageModel:
    """Fit the machines on labelled documents.

    About ``sample_per_language`` documents of each language are used, chosen
    by a hash of the text, so the fit costs the same however many there are.
    Rows without a label or text are left out. If no row is left, the model has
    no languages and finds every text undetermined.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, {})
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    share = F.create_map(*[F.lit(x) for code, n in counts.items() for x in (code, min(1.0, sample_per_language / n))])
    family = F.create_map(*[F.lit(x) for code in counts for x in (code, family_of.get(code, code))])
    draw = (F.xxhash64("text").bitwiseAND(0xFFFFFF)) / float(1 << 24)
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", family[F.col("lang")].alias("family"), array_to_vector(_features("text")).alias("features")).persist()
    members: dict[str, list[str]] = {}
    for code in sorted(counts):
        members.setdefault(family_of.get(code, code), []).append(code)
    machines = {(a, b): _machine(sample, "family", a, b) for a, b in combinations(members, 2)}
    for codes in members.values():
        machines |= {(a, b): _machine(sample, "lang", a, b) for a, b in combinations(codes, 2)}
    sample.unpersist()
    return LanguageModel(members, machines)


def _vote(rows: np.ndarray, names: list[str], machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """The index of the name with the highest mean chance against its rivals, and that chance."""
    if len(names) == 1:
        return np.zeros(len(rows), int), np.ones(len(rows))
    chance = np.zeros((len(rows), len(names)))
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        weights, intercept = machines[a, b]
        for_a = 1 / (1 + np.exp(np.clip(-3 * (rows @ weights + intercept), -50, 50)))
        chance[:, i] += for_a
        chance[:, j] += 1 - for_a
    best = chance.argmax(1)
    return best, chance[np.arange(len(rows)), best] / (len(names) - 1)


def predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; a text without a letter is ``und`` with score 0."""
    if not model.members:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    rows = trigram_histograms(texts)
    families = list(model.members)
    family, score = _vote(rows, families, model.machines)
    lang = np.full(len(rows), UNDETERMINED, object)
    for k, name in enumerate(families):
        own = np.flatnonzero(family == k)
        best, within = _vote(rows[own], model.members[name], model.machines)
        lang[own] = np.array(model.members[name], object)[best]
        score[own] *= within
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    lang[~letters], score[~letters] = UNDETERMINED, 0.0
    return lang, score


def language(text: str | Column, model: LanguageModel) -> Column:
    """Column expression: struct(lang, score) predicted from the whole text."""

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        parts = [predict(texts[a:b], model) for a, b in slices(texts)] or [(np.zeros(0, object), np.zeros(0))]
        lang, score = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return classify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold.

    Returns (doc_id, held_out, lang_pred, score). Held out is one fold in five
    by a hash of the id; its labels are never seen. A null text, or one without
    a letter, is ``und``.
    """
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(fold("doc_id", 5) != 0))
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
