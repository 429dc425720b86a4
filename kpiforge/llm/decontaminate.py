"""Benchmark decontamination: find training documents that contain test items.

The test items form a BM25 inverted index whose impacts are shares of an
item's own full score, so a passage that holds an item scores 1 for it. Every
passage of every document is a query: passages overlap by half and are twice as
long as the longest item, so each item lies whole within one. A block-max WAND
search returns all items above the threshold, and an item counts as leaked when
the passage also repeats its question and its answer word for word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.text import NOT_ALPHANUMERIC, hash_spans, read_table, slices, utf8, words

K1, B = 1.2, 0.75
_BLOCK_ITEMS = 64
_SHINGLE_WORDS = 5
_LARGEST_INDEX = 64 << 20  # bytes of test items that go to every worker


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(pc.utf8_lower(texts))
    starts, ends, counts = words(data, offsets, NOT_ALPHANUMERIC)
    return hash_spans(data, starts, ends), counts


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item given as one text: the answer is what
    follows the last question mark, else the last sentence."""
    text = text.strip()
    cut = text.rfind("?") + 1
    if not cut or cut == len(text):
        ends = [m.end() for m in re.finditer(r"[.!?]\s+", text)]
        cut = ends[-1] if ends else len(text)
    return text[:cut], text[cut:]


@dataclass(frozen=True)
class ItemIndex:
    """Postings by term, each term's ordered by item, with the highest impact of every block of items.

    Slots list each item's rarest terms, item after item; ``rare_terms`` has
    their hashes in ascending order and ``rare_slots`` where they stand.
    ``needed`` is the score that an item must gain from its rare terms to reach
    the threshold, given all it can gain from the others.
    """

    ids: list
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    span: int
    threshold: float
    postings: dict[int, tuple[np.ndarray, np.ndarray, dict[int, float]]]
    rare_terms: np.ndarray
    rare_slots: np.ndarray
    slot_items: np.ndarray
    slot_impacts: np.ndarray
    needed: np.ndarray

    def search(self, query: np.ndarray) -> dict[int, float]:
        """All items that score at least the threshold for the distinct terms of ``query``."""
        lists = [self.postings[t] for t in query.tolist() if t in self.postings]
        at, found = [0] * len(lists), {}
        most = [max(blocks.values()) for _, _, blocks in lists]
        while True:
            # Lists by their next item; the pivot is the first item that all lists up to it could lift to the threshold.
            order = sorted((int(items[i]), k) for k, (i, (items, _, _)) in enumerate(zip(at, lists, strict=True)) if i < len(items))
            bound, pivot = 0.0, None
            for item, k in order:
                bound += most[k]
                if bound >= self.threshold - 1e-9:
                    pivot = item
                    break
            if pivot is None:
                return found
            block = pivot // _BLOCK_ITEMS
            upto = [k for item, k in order if item <= pivot]
            if sum(lists[k][2].get(block, 0.0) for k in upto) < self.threshold - 1e-9:
                # No item of this block up to the next list's can reach it: skip there at once.
                later = [item for item, _ in order if item > pivot]
                goal = min([(block + 1) * _BLOCK_ITEMS, *later[:1]])
            else:
                score = 0.0
                for k in upto:
                    items, impacts, _ = lists[k]
                    i = at[k] + int(np.searchsorted(items[at[k] :], pivot))
                    if i < len(items) and items[i] == pivot:
                        score += float(impacts[i])
                if score >= self.threshold - 1e-9:
                    found[pivot] = score
                goal = pivot + 1
            for k in upto:
                at[k] += int(np.searchsorted(lists[k][0][at[k] :], goal))


def build_index(ids: list, questions: list[str], answers: list[str], threshold: float = 0.7) -> ItemIndex:
    """Index test items; items without a word are left out."""
    if sum(len(q) + len(a) for q, a in zip(questions, answers, strict=True)) > _LARGEST_INDEX:
        raise ValueError("the test items are too large for one index: search them in parts")
    hashes, counts = _word_hashes(pa.array([*questions, *answers], pa.string()))
    parts = np.split(hashes, np.cumsum(counts)[:-1]) if len(counts) else []
    whole = [(i, q, a) for i, q, a in zip(ids, parts[: len(ids)], parts[len(ids) :], strict=True) if len(q) + len(a)]
    sizes = np.array([len(q) + len(a) for _, q, a in whole], float)
    terms = [np.unique(np.concatenate([q, a]), return_counts=True) for _, q, a in whole]
    every, spread = np.unique(np.concatenate([t for t, _ in terms]) if terms else np.zeros(0, np.uint64), return_counts=True)
    rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    rare: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    needed = np.zeros(len(whole))
    for item, (term, times) in enumerate(terms):
        held_by = spread[np.searchsorted(every, term)]
        idf = np.log(1 + (len(whole) - held_by + 0.5) / (held_by + 0.5))
        impact = idf * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[item] / sizes.mean()))
        impact /= impact.sum()
        rows.append((term, np.full(len(term), item), impact))
        order = np.lexsort((term, held_by))[::-1]  # the most common first
        common = np.cumsum(impact[order]) < 0.7 * threshold
        needed[item] = threshold - impact[order][common].sum()
        rare.append((term[order][~common], np.full((~common).sum(), item), impact[order][~common]))
    term, item, impact = (np.concatenate(x) for x in zip(*rows, strict=True)) if rows else (np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0))
    order = np.lexsort((item, term))
    term, item, impact = term[order], item[order], impact[order]
    first = np.flatnonzero(np.diff(term, prepend=term[:1] ^ np.uint64(1))) if len(term) else np.zeros(0, int)
    postings = {}
    for a, b in zip(first, np.append(first, len(term))[1:], strict=True):
        blocks: dict[int, float] = {}
        for block, value in zip((item[a:b] // _BLOCK_ITEMS).tolist(), impact[a:b].tolist(), strict=True):
            blocks[block] = max(value, blocks.get(block, 0.0))
        postings[int(term[a])] = (item[a:b], impact[a:b], blocks)
    rare_terms, rare_items, rare_impacts = (np.concatenate(x) for x in zip(*rare, strict=True)) if rare else (term, item, impact)
    order = np.argsort(rare_terms, kind="stable")
    longest = int(sizes.max()) if len(sizes) else 1
    return ItemIndex([i for i, _, _ in whole], [q for _, q, _ in whole], [a for _, _, a in whole], longest, threshold, postings, rare_terms[order], order, rare_items, rare_impacts, needed)


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of the part's runs of five words that the passage repeats (of all its words, if it has fewer)."""
    if not len(part):
        return 1.0
    n = min(_SHINGLE_WORDS, len(part))
    runs = lambda x: {x[i : i + n].tobytes() for i in range(len(x) - n + 1)}
    own = runs(part)
    return len(own & runs(passage)) / len(own)


def leaked_items(texts: pa.Array, index: ItemIndex, overlap: float = 0.8) -> list[list[tuple]]:
    """For each text its leaked items: (item id, score, question overlap, answer overlap).

    A passage is searched only if its rare terms alone leave an item a chance
    to reach the threshold. That is the search's own first bound, taken for
    all passages at once.
    """
    found: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
    hashes, counts = _word_hashes(texts)
    firsts = np.cumsum(counts) - counts
    lo, hi = np.searchsorted(index.rare_terms, hashes, "left"), np.searchsorted(index.rare_terms, hashes, "right")
    hit = np.flatnonzero(hi > lo)
    which = np.repeat(hit, (hi - lo)[hit])
    posting = np.repeat(lo[hit] - np.cumsum((hi - lo)[hit]) + (hi - lo)[hit], (hi - lo)[hit]) + np.arange(len(which))
    text = np.searchsorted(firsts + counts, which, "right")
    # A word lies in the passage that begins in its own half and in the one before.
    half = (which - firsts[text]) // index.span
    longest = int(counts.max(initial=0)) // index.span + 1
    passage = text * longest + half
    keys = np.concatenate([passage, passage[half > 0] - 1]) * len(index.rare_slots) + np.concatenate([index.rare_slots[posting], index.rare_slots[posting[half > 0]]])
    passage, slot = np.divmod(np.unique(keys), max(1, len(index.rare_slots)))
    item = index.slot_items[slot]
    group = np.flatnonzero((np.diff(passage, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
    if not len(group):
        return [[] for _ in found]
    gained = np.add.reduceat(index.slot_impacts[slot], group)
    open_passages = np.unique(passage[group][gained >= index.needed[item[group]] - 1e-9])
    for row, begin in zip(*(x.tolist() for x in np.divmod(open_passages, longest)), strict=True):
        a = firsts[row] + begin * index.span
        passage = hashes[a : min(a + 2 * index.span, firsts[row] + counts[row])]
        for item, score in index.search(np.unique(passage)).items():
            question, answer = _overlap(index.questions[item], passage), _overlap(index.answers[item], passage)
            if min(question, answer) >= overlap:
                found[row][item] = max(found[row].get(item, ()), (score, question, answer))
    return [[(index.ids[item], *values) for item, values in sorted(x.items())] for x in found]


def leaks(text: str | Column, index: ItemIndex, id_type: str = "long", overlap: float = 0.8) -> Column:
    """Column expression: the test items a whole text contains, as an array of structs.

    Null and empty texts contain none.
    """
    names = ["item_id", "score", "question_overlap", "answer_overlap"]
    kind = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    fields = pa.list_(pa.struct(list(zip(names, [kind, *[pa.float64()] * 3], strict=True))))

    @F.arrow_udf(f"array<struct<item_id:{id_type},score:double,question_overlap:double,answer_overlap:double>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [x for a, b in slices(texts) for x in leaked_items(texts[a:b], index, overlap)]
        return pa.array([[dict(zip(names, hit, strict=True)) for hit in row] for row in rows], fields)

    return find(text)


def index_items(items: DataFrame, item_id: str = "item_id", text: str = "text") -> ItemIndex:
    """Index a table of test items that have question and answer in one text."""
    rows = items.select(F.col(item_id), F.coalesce(F.col(text), F.lit(""))).collect()
    pairs = [split_item(r[1]) for r in rows]
    return build_index([r[0] for r in rows], [q for q, _ in pairs], [a for _, a in pairs])


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of ``benchmark``, one row per item.

    Returns (doc_id, item_id, score, question_overlap, answer_overlap).
    """
    items = read_table(spark, folder, "benchmark")
    found = leaks("text", index_items(items), dict(items.dtypes)["item_id"])
    return read_table(spark, folder, "documents").select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")
