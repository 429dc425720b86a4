"""Ranked search against plain scoring of all pairs. All texts are made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from kpiforge.llm import search

WORDS = "river stone the a of cloud paper green window É7 x1 Straße".split()


def terms(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word) for word in words]


def plain_ranking(texts, items, k):
    counts = [Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    rows = set()
    for item, asked in items.items():
        scored = []
        for own, count in enumerate(counts):
            length = 100 - 90 + (90 * count.total() * n) // max(1, total)
            score = 0
            for term in set(terms(asked)) & count.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in counts) + 1)))
                score += weight * ((1_000_000_000 * count[term]) // (1000 * count[term] + 8 * length))
            if score:
                scored.append((-score, own))
        rows |= {(item, rank, own, -score) for rank, (score, own) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("block", [4_000_000, 150])
def test_ranking_agrees_with_all_pairs(spark, documents, block):
    rng = random.Random(3)
    sentence = lambda n: rng.choice([" ", "-", ", "]).join(rng.choice([str.upper, str])(rng.choice(WORDS) + rng.choice(["", "s", "2"])) for _ in range(n))
    texts = [sentence(rng.randrange(1, 60)) for _ in range(300)] + [None, "", "!!", "the " * 30_000]
    texts += texts[:40]  # copies score alike: the smaller id ranks first
    items = {**{i: sentence(rng.randrange(1, 12)) for i in range(8)}, 8: None, 9: "", 10: "unheard", 11: "the"}
    table = spark.createDataFrame([(i, t, "kept") for i, t in items.items()], "item_id long, text string, score string")
    found = search.best_documents(documents(texts), table, k=7, block_characters=block)
    assert {tuple(r) for r in found.collect()} == plain_ranking(texts, items, 7)


def test_odd_tables(spark, documents):
    items = spark.createDataFrame([(1, "river"), (1, "stone"), (None, "cloud")], "item_id long, text string")
    docs = documents(["river", "stone", "cloud", "paper", "paper"])
    found = search.best_documents(docs, items).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in found) == [(0, 1, 2), (1, 1, 0), (1, 2, 1)]
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
    assert search.best_documents(docs.selectExpr("nullif(doc_id, 2) doc_id", "text"), items.where("item_id is null")).first()["doc_id"] is None
