"""The corpus jobs on whole tables, each against plain Python."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from kpiforge.llm import lm_score, search, secrets, token_files, warc


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select(*columns).collect()]


def test_archived_pages(spark, folder):
    pages = {i: (html or "").encode() for i, html in table(spark, folder, "pages", "page_id", "html")}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    expected = {(i, len(x), base64.b32encode(hashlib.sha1(x).digest()).decode(), *(("response", None) if first[x] == i else ("revisit", first[x]))) for i, x in pages.items()}
    assert {tuple(r) for r in warc.archived_pages(spark, folder).collect()} == expected


def test_ranked_documents(spark, folder):
    lower = {c: c + 32 for c in range(65, 91)}
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    docs = {i: Counter(terms(text)) for i, text in table(spark, folder, "documents", "doc_id", "text")}
    holding = Counter(term for count in docs.values() for term in count)
    n, total = sum(map(bool, docs.values())), sum(count.total() for count in docs.values())
    expected = set()
    for item, text in table(spark, folder, "benchmark", "item_id", "text"):
        found = []
        for own, count in docs.items():
            length = 10 + 90 * count.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * length)) for t in set(terms(text)) & count.keys())
            if score > 0:
                found.append((-score, own))
        expected |= {(item, rank, own, -score) for rank, (score, own) in enumerate(sorted(found)[:10], 1)}
    assert {tuple(r) for r in search.benchmark_matches(spark, folder).collect()} == expected


def test_secrets_by_pattern(spark, folder):
    patterns = {
        "assign": (r"""(?a:(?i:(password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    found = {r["doc_id"]: r for r in secrets.document_secrets(spark, folder).collect()}
    for own, text in table(spark, folder, "documents", "doc_id", "text"):
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (pattern, fits)) in enumerate(patterns.items()) for m in re.finditer(pattern, text or "") if fits(m)]
        listed = ",".join(span for *_, span in sorted(spans))
        row = found.pop(own)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(row["spans"].split(","))
    assert not found


def test_token_files(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, set()
    for own, text in sorted(table(spark, folder, "documents", "doc_id", "text")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.add((own, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in token_files.document_tokens(spark, folder).collect()} == expected


def test_word_scores(spark, folder):
    lower = {c: c + 32 for c in range(65, 91)}
    docs = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), None] for i, text in table(spark, folder, "documents", "doc_id", "text")}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in docs}
    counts = Counter(token for i, tokens in docs.items() if not held_out[i] for token in tokens)
    total, scale = counts.total(), math.log10(counts.total() + 0.5 * (len(counts) + 1))
    for row in lm_score.document_scores(spark, folder).collect():
        tokens = docs.pop(row["doc_id"])
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[row["doc_id"]], len(tokens), sum(t in counts for t in tokens), total)
        assert row["base_score"] == pytest.approx(sum(math.log10(counts[t] + 0.5) - scale for t in tokens))
        assert row["score"] < 0
    assert not docs


def test_whole_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    start = 0
    for row in rows:
        assert row["start"] == start
        start += row["n_tokens"]
    known = {i for i, in table(spark, folder, "documents", "doc_id")}
    assert rows and {r["doc_id"] for r in rows} <= known
