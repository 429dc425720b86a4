"""Archives read back whole, and payloads against plain digests. All pages are made up for these tests."""

import base64
import gzip
import hashlib
import os
import uuid

import pytest

from kpiforge.llm import warc
from kpiforge.session import workspace

PAGES = ["<p>a</p>", None, "", "<p>a</p>", "é" * 50_000, "x\r\n\r\ny\r\n\r\n", "<p>a</p>", "WARC/1.1\r\n\r\n", ""]
URLS = ["http://a/b c", None, "http://a/\r\nWARC-Type: x", *[f"http://a/{i}" for i in range(6)]]


def pages(spark, texts=PAGES):
    rows = [(i, URLS[i], text, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)


def folder(spark):
    return f"{workspace(spark)}/test-{uuid.uuid4().hex}"


@pytest.mark.parametrize("least", [0, 1])
@pytest.mark.parametrize("archive_bytes", [1, 1 << 30])
def test_pages_are_read_back_and_copies_refer_to_the_first(spark, least, archive_bytes):
    root = folder(spark)
    records = warc.write_archives(pages(spark), f"{root}/a", archive_bytes=archive_bytes)
    archives = warc.normalize_archives(records, f"{root}/a", f"{root}/b", warc.repeated_payloads(records, least))
    assert archives.count() == (len(PAGES) if archive_bytes == 1 else 3)
    found = {int(r["page_id"]): r for r in warc.read_archives(spark, f"{root}/b").collect()}
    assert sorted(found) == list(range(len(PAGES)))
    for i, text in enumerate(PAGES):
        body = (text or "").encode()
        first = min(k for k, t in enumerate(PAGES) if (t or "") == (text or "")) if len(body) >= least else i
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        row = found[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), digest)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == i else ("revisit", str(first)))
        assert row["payload"] == (body if first == i else None)
    assert (found[0]["url"], found[1]["url"], found[2]["url"]) == ("http://a/b%20c", None, "http://a/%0D%0AWARC-Type:%20x")


def test_index_finds_each_record_of_a_foreign_archive(spark, scratch):
    record = b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
    blocks = [b"software: made up for this test", b"", b"long" * 1_000_000]
    whole = b"".join(record % (b"resource", len(b), b) for b in blocks)
    half = len(whole) // 2  # a file of two members that don't end with records
    with open(os.path.join(scratch, "x.warc.gz"), "wb") as out:
        out.write(gzip.compress(whole[:half]) + gzip.compress(whole[half:]))
    archives = spark.createDataFrame([("x.warc.gz",)], "archive string")
    target = folder(spark)
    assert warc.normalize_archives(archives, f"file://{scratch}", target).first()["records"] == 3
    path = target.removeprefix("file://")
    data = open(f"{path}/x.warc.gz", "rb").read()
    for line, block in zip(open(f"{path}/x.warc.gz.idx").read().splitlines(), blocks, strict=True):
        offset, length, kind = line.split()
        assert kind == "resource"
        assert gzip.decompress(data[int(offset) : int(offset) + int(length)]).endswith(b"\r\n\r\n" + block + b"\r\n\r\n")


def test_cut_archives_and_empty_tables(spark, scratch):
    with open(os.path.join(scratch, "cut.warc.gz"), "wb") as out:
        out.write(gzip.compress(b"WARC/1.0\r\nContent-Length: 99\r\n\r\nshort"))
    with pytest.raises(EOFError):
        warc.normalize_archive(f"file://{scratch}/cut.warc.gz", f"file://{scratch}", "out.warc.gz", iter(()))
    root = folder(spark)
    records = warc.write_archives(pages(spark).limit(0), f"{root}/a")
    warc.normalize_archives(records, f"{root}/a", f"{root}/b", warc.repeated_payloads(records))
    assert warc.read_archives(spark, f"{root}/b").count() == 0
