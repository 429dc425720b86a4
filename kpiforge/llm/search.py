"""Ranked lexical search, turned round: documents stream through an index of the searches.

The searched items are few and the documents many, so the inverted index is
built over the items' terms and sent to every task. Each document's term counts
pass through it and raise the scores of the items that share its terms. A task
keeps only a bounded heap of the best documents per item; the heaps are merged
at the end. Documents are never shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.text import ASCII_LOWER, NOT_ALPHANUMERIC, hash_spans, read_table, slices, utf8, words

# How much a document's length counts against its terms, in percent.
LENGTH_PERCENT = 90
_UNIT = 1_000_000_000
_CELLS = 4_000_000
_ITEM_COST = 100
_NO_ID = 2**63 - 1


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (runs of letters and digits, A to Z in lower case), and how many each text has."""
    data, offsets = utf8(texts)
    data = ASCII_LOWER[data]
    starts, ends, counts = words(data, offsets, NOT_ALPHANUMERIC)
    return hash_spans(data, starts, ends), counts


@dataclass(frozen=True)
class ItemTerms:
    """An inverted index: for each of the sorted ``terms``, the items between two ``bounds`` of ``postings``."""

    items: list
    terms: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are terms, and which terms they are."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == hashes)
        return hit, at[hit]


def index_terms(items: list, texts: pa.Array) -> ItemTerms:
    """Index items by their distinct terms; rows that share an item id count as one item."""
    names = list(dict.fromkeys(items))
    number = {item: i for i, item in enumerate(names)}
    hashes, counts = text_terms(texts)
    own = np.repeat(np.array([number[item] for item in items], np.int64), counts)
    terms, term = np.unique(hashes, return_inverse=True)
    pairs = np.unique(term.astype(np.int64) * max(1, len(names)) + own)
    term, postings = np.divmod(pairs, max(1, len(names)))
    return ItemTerms(names, terms, np.searchsorted(term, np.arange(len(terms) + 1)), postings)


@dataclass(frozen=True)
class Corpus:
    """What the scores need of all documents: how many have terms, all terms, and the documents with each indexed term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.holding.tolist()], np.int64)


def count_documents(texts: DataFrame, index: ItemTerms) -> Corpus:
    """One pass over a column of texts; one row per indexed term and two totals come back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(index.terms), np.int64), 0, 0
        for batch in batches:
            for a, b in slices(batch.column(0)):
                hashes, counts = text_terms(batch.column(0)[a:b])
                documents, total = documents + int((counts > 0).sum()), total + len(hashes)
                hit, term = index.find(hashes)
                text = np.repeat(np.arange(b - a), counts)[hit]
                holding += np.bincount(np.unique(text * len(holding) + term) % len(holding), minlength=len(holding)) if len(hit) else 0
        known = np.flatnonzero(holding)
        yield pa.record_batch([pa.array([-2, -1, *known.tolist()], pa.int64()), pa.array([documents, total, *holding[known].tolist()], pa.int64())], ["term", "n"])

    rows = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found, holding = {r["term"]: r["n"] for r in rows}, np.zeros(len(index.terms), np.int64)
    for term, n in found.items():
        if term >= 0:
            holding[term] = n
    return Corpus(found.get(-2, 0), found.get(-1, 0), holding)


def item_scores(texts: pa.Array, index: ItemTerms, corpus: Corpus, weights: np.ndarray) -> np.ndarray:
    """Scores of every text (row) for every item (column), in whole numbers."""
    hashes, counts = text_terms(texts)
    hit, term = index.find(hashes)
    text = np.repeat(np.arange(len(counts)), counts)[hit]
    pairs, times = np.unique(text * max(1, len(index.terms)) + term, return_counts=True)
    text, term = np.divmod(pairs, max(1, len(index.terms)))
    length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * counts.astype(np.int64) * corpus.documents) // max(1, corpus.terms)
    impact = weights[term] * ((_UNIT * times) // (1000 * times + 8 * length[text]))
    begin, n = index.bounds[term], index.bounds[term + 1] - index.bounds[term]
    pair = np.repeat(np.arange(len(term)), n)
    item = index.postings[np.arange(len(pair)) + np.repeat(begin - np.cumsum(n) + n, n)]
    scores = np.zeros(len(counts) * len(index.items), np.int64)
    np.add.at(scores, text[pair] * len(index.items) + item, impact[pair])
    return scores.reshape(len(counts), len(index.items))


def _best_of_task(index: ItemTerms, corpus: Corpus, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, rows_at_once = corpus.weights(), max(1, _CELLS // max(1, len(index.items)))
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.items]
        least = np.ones(len(index.items), np.int64)
        for batch in batches:
            ids = pc.fill_null(batch.column(0), _NO_ID).to_numpy()
            for a, b in slices(batch.column(1)):
                for begin in range(a, b, rows_at_once):
                    scores = item_scores(batch.column(1)[begin : min(b, begin + rows_at_once)], index, corpus, weights)
                    for row, item in zip(*(x.tolist() for x in np.nonzero(scores >= least)), strict=True):
                        heap, entry = heaps[item], (int(scores[row, item]), -int(ids[begin + row]))
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
                    least = np.array([heap[0][0] if len(heap) == k else 1 for heap in heaps], np.int64)
        found = [(i, -own, score) for i, heap in enumerate(heaps) for score, own in heap]
        if found:
            item, own, score = (np.array(c, np.int64) for c in zip(*found, strict=True))
            yield pa.record_batch([pa.array(item), pa.array(own, mask=own == _NO_ID), pa.array(score)], ["item", "doc_id", "score"])

    return search


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", block_characters: int = 4_000_000) -> DataFrame:
    """The ``k`` documents that score highest for each item: (item_id, rank, doc_id, score).

    A term in few documents counts more, as does one that a document repeats; a
    long document's terms count less. Only scores above 0 are ranked, equal ones
    by ascending document id (ids are integers; rows without one come last).
    Null texts have no terms. Rows that repeat an item id are one item, with the
    terms of all. Items are indexed in blocks of about ``block_characters``,
    which bounds what is sent to the tasks; each block passes over the documents
    twice, once to count and once to score.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = asked.agg(F.sum(F.length("text") + _ITEM_COST)).first()[0] or 0
    blocks = size // block_characters + 1
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        index = index_terms([r["item_id"] for r in part], pa.array([r["text"] for r in part], pa.string()))
        corpus = count_documents(rows.select(text), index)
        best = rows.mapInArrow(_best_of_task(index, corpus, k), "item long, doc_id long, score long")
        names = spark.createDataFrame([(i, item) for i, item in enumerate(index.items)], f"item long, item_id {dict(items.dtypes)[item_id]}")
        best = best.join(names, "item").drop("item")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ``documents`` that rank highest for each item of ``benchmark``."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
