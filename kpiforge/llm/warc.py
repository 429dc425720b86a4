"""Web archives (WARC): write pages, normalise whole-file gzip streams, read records back.

Archives are often compressed as one gzip stream per file, from which no record
can be read alone. ``normalize_archives`` inflates each such stream once and
writes every record as a gzip member of its own, beside an index of where each
one begins. On the way, records whose payload an earlier record already holds
can become revisits, which refer to it. Records pass through in pieces, so
memory doesn't grow with an archive or a record.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import itertools
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.text import read_table
from kpiforge.session import workspace

_END = b"\r\n\r\n"
_PIECE = 1 << 20
_BATCH_BYTES = 8 << 20
_RECORDS_AT_ONCE = 5_000
_ID = "urn:page:"
_REVISIT_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NOT_IN_URIS = re.compile(rb"[\x00-\x20<>\x7f]")


def payload_digest(digest: bytes) -> str:
    """A SHA-1 digest as archives write it: in base 32."""
    return base64.b32encode(digest).decode()


def _page_uri(page_id: object) -> bytes:
    return b"<%s%s>" % (_ID.encode(), b"" if page_id is None else urllib.parse.quote(str(page_id), safe="-").encode())


def _response(page_id: object, url: str | None, payload: bytes, digest: str, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + _END
    target = b"" if url is None else b"WARC-Target-URI: %s\r\n" % _NOT_IN_URIS.sub(lambda m: b"%%%02X" % m.group()[0], url.encode())
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: %s\r\n%sWARC-Date: %s\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: %d"
    return head % (_page_uri(page_id), target, date.encode(), digest.encode(), len(http) + len(payload)) + _END + http + payload + _END


class _File:
    """A file under a name of its own until it is whole, so that a stopped or doubled task leaves no half file."""

    def __init__(self, folder: str, name: str):
        self._store, path = fs.FileSystem.from_uri(folder)
        self._own, self._final = f"{path}/_{name}-{uuid.uuid4().hex}", f"{path}/{name}"
        self._out = self._store.open_output_stream(self._own, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.size += self._out.write(data)

    def close(self) -> None:
        self._out.close()
        self._store.move(self._own, self._final)


def _create(folder: str) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html", date: dt.datetime | None = None, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write every page as a response record, each archive being one gzip stream.

    ``folder`` is a URI that every executor can write to and that must not
    exist yet. Null payloads are empty; pages without a URL have no target. An
    archive ends after about ``archive_bytes`` before compression. Returns the
    list of records (archive, number, page_id, payload_bytes, payload_digest),
    also kept in ``folder/records``. No page is shuffled.
    """
    _create(folder)
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    id_type = dict(pages.dtypes)[page_id]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, part = None, itertools.count()
        for batch in batches:
            rows = []
            for own, target, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, number, held = f"pages-{TaskContext.get().partitionId():06d}-{next(part):04d}.warc.gz", 0, 0
                    out, packer = _File(folder, name), zlib.compressobj(6, zlib.DEFLATED, 31)
                digest = payload_digest(hashlib.sha1(body).digest())
                record = _response(own, target, body, digest, stamp)
                out.write(packer.compress(record))
                rows.append((name, number, own, len(body), digest))
                number, held = number + 1, held + len(record)
                if held >= archive_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
            if rows:
                archive, numbers, ids, sizes, digests = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(archive), pa.array(numbers, pa.int64()), pa.array(ids, batch.column(0).type), pa.array(sizes, pa.int64()), pa.array(digests)], ["archive", "number", "page_id", "payload_bytes", "payload_digest"])
        if out is not None:
            out.write(packer.flush())
            out.close()

    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.select(page_id, url, body).mapInArrow(write, f"archive string, number long, page_id {id_type}, payload_bytes long, payload_digest string")
    records.write.parquet(f"{folder}/records")
    return pages.sparkSession.read.parquet(f"{folder}/records")


def repeated_payloads(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The records whose payload another record with a smaller page id holds: (archive, number, refers_to).

    Payloads under ``least_bytes`` don't count. Records without an id come last.
    """
    counted = records.where(F.col("payload_bytes") >= least_bytes)
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "archive", "number")
    first = counted.groupBy("payload_digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = counted.join(first, "payload_digest").where("archive <> first.archive or number <> first.number")
    return repeats.select("archive", "number", F.col("first.page_id").cast("string").alias("refers_to"))


def _headers(stream: gzip.GzipFile) -> list[bytes]:
    """Header lines up to the empty line, without line ends."""
    lines = []
    while line := stream.readline().rstrip(b"\r\n"):
        lines.append(line)
    return lines


def _value(lines: Iterable[bytes], name: bytes) -> bytes | None:
    return next((line[len(name) + 1 :].strip() for line in lines if line[: len(name) + 1].lower() == name.lower() + b":"), None)


def _pieces(stream: gzip.GzipFile, size: int) -> Iterator[bytes]:
    while size:
        piece = stream.read(min(size, _PIECE))
        if not piece:
            raise EOFError("an archive ends within a record")
        size -= len(piece)
        yield piece


def _as_revisit(head: list[bytes], http: list[bytes], refers_to: str) -> tuple[list[bytes], bytes]:
    """A response's headers as those of a revisit, and its block, which keeps the HTTP headers alone."""
    block = b"\r\n".join(http) + _END
    kept = [line for line in head if not line.lower().startswith((b"warc-type:", b"content-length:"))]
    own = [b"WARC-Type: revisit", b"WARC-Profile: " + _REVISIT_PROFILE, b"WARC-Refers-To: " + _page_uri(refers_to), b"Content-Length: %d" % len(block)]
    return [*kept, *own], block


def normalize_archive(source: str, folder: str, name: str, revisits: Iterator[tuple[int, str]]) -> int:
    """Rewrite the archive ``source`` as ``folder/name``, one gzip member per record; returns its records.

    ``revisits`` gives (number, page id) of the records to turn into revisits,
    in order. ``folder/name.idx`` has a line per record: offset, length and type.
    """
    store, path = fs.FileSystem.from_uri(source)
    out, index, number = _File(folder, name), _File(folder, f"{name}.idx"), 0
    wanted = next(revisits, None)
    with store.open_input_stream(path, compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            head = [line.strip(), *_headers(stream)]
            left = int(_value(head, b"Content-Length") or 0)
            body: Iterable[bytes] = _pieces(stream, left)
            if wanted and wanted[0] == number:
                before = stream.tell()
                http = _headers(stream)
                rest = _pieces(stream, left - (stream.tell() - before))
                head, block = _as_revisit(head, http, wanted[1])
                for _ in rest:
                    pass
                body, wanted = [block], next(revisits, None)
            packer, start = zlib.compressobj(6, zlib.DEFLATED, 31), out.size
            out.write(packer.compress(b"\r\n".join(head) + _END))
            for piece in body:
                out.write(packer.compress(piece))
            out.write(packer.compress(_END) + packer.flush())
            index.write(b"%d %d %s\n" % (start, out.size - start, _value(head, b"WARC-Type") or b"-"))
            number += 1
    index.close()
    out.close()
    return number


def normalize_archives(archives: DataFrame, source: str, folder: str, revisits: DataFrame | None = None) -> DataFrame:
    """Normalise the files named in ``archives`` (archive) from ``source`` into ``folder``.

    Each file is one task's work, read and written once. ``revisits``
    (archive, number, refers_to) names the records that only repeat a payload.
    Returns (archive, records), also kept in ``folder/archives``.
    """
    _create(folder)
    # A file's own row comes before its revisits, which follow in the order of its records.
    rows = archives.select("archive", F.lit(-1).cast("long").alias("number"), F.lit(None).cast("string").alias("refers_to")).distinct()
    if revisits is not None:
        rows = rows.unionByName(revisits.select("archive", "number", "refers_to"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for name, own in itertools.groupby(listed, key=lambda row: row[0]):
            next(own)
            n = normalize_archive(f"{source}/{name}", folder, name, (row[1:] for row in own))
            yield pa.record_batch([pa.array([name]), pa.array([n], pa.int64())], ["archive", "records"])

    # A number of its own keeps Spark from joining tasks that look small by their rows.
    ordered = rows.repartitionByRange(max(1, archives.select("archive").distinct().count()), "archive").sortWithinPartitions("archive", "number")
    ordered.mapInArrow(rewrite, "archive string, records long").write.parquet(f"{folder}/archives")
    return archives.sparkSession.read.parquet(f"{folder}/archives")


def read_record(data: bytes) -> tuple[str, str | None, str | None, int, str | None, str | None, bytes | None]:
    """A gzip member as (type, page id, URL, payload bytes, payload digest, id referred to, payload).

    A revisit has no payload; its size and digest are those of the full one.
    """
    head, block = zlib.decompress(data, 31)[: -len(_END)].split(_END, 1)
    lines = head.split(b"\r\n")
    http, payload = block.split(_END, 1) if _END in block else (b"", block)
    page = lambda uri: urllib.parse.unquote(uri.decode()[len(_ID) + 1 : -1]) or None if uri else None
    kind, url = (_value(lines, name) for name in (b"WARC-Type", b"WARC-Target-URI"))
    known = (kind.decode(), page(_value(lines, b"WARC-Record-ID")), url and url.decode())
    if kind == b"revisit":
        digest = _value(lines, b"WARC-Payload-Digest")
        return *known, int(_value(http.split(b"\r\n"), b"Content-Length")), digest.decode().removeprefix("sha1:"), page(_value(lines, b"WARC-Refers-To")), None
    return *known, len(payload), payload_digest(hashlib.sha1(payload).digest()), None, payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of normalised archives: (page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload).

    The indexes divide an archive among tasks. Ids are text. Without
    ``payloads`` they are read and digested, but not returned.
    """
    archives = spark.read.parquet(f"{folder}/archives").where("records > 0")
    spans = archives.select("archive", F.explode(F.sequence(F.lit(0), F.col("records") - 1, F.lit(_RECORDS_AT_ONCE).cast("long"))).alias("first"))
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for name, first in ((n, k) for batch in batches for n, k in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            with store.open_input_stream(f"{path}/{name}.idx", compression=None) as index:
                lines = itertools.islice(_lines(index.read), first, first + _RECORDS_AT_ONCE)
                places = [tuple(map(int, line.split()[:2])) for line in lines]
            rows, held = [], 0
            with store.open_input_file(f"{path}/{name}") as archive:
                for offset, length in places:
                    archive.seek(offset)
                    kind, page, url, size, digest, refers_to, payload = read_record(archive.read(length))
                    rows.append((page, url, kind, size, digest, refers_to, payload if payloads else None))
                    held += size if payloads else 100
                    if held > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    schema = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    return spans.repartition(max(1, spans.count())).mapInArrow(read, schema)


def _lines(read: Callable[[int], bytes]) -> Iterator[bytes]:
    left = b""
    while piece := read(_PIECE):
        *whole, left = (left + piece).split(b"\n")
        yield from whole


def archived_pages(spark: SparkSession, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive all ``pages`` in the shared workspace, normalise the archives and describe what they hold.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to) as
    read back. Of pages with equal payloads of ``least_bytes`` or more, the one
    with the smallest id keeps its payload; the others refer to it.
    """
    pages = read_table(spark, folder, "pages")
    target, id_type = f"{workspace(spark)}/warc/{uuid.uuid4().hex}", dict(pages.dtypes)["page_id"]
    records = write_archives(pages, f"{target}/crawl")
    normalize_archives(records, f"{target}/crawl", f"{target}/pages", repeated_payloads(records, least_bytes))
    read = read_archives(spark, f"{target}/pages", payloads=False)
    return read.select(F.col("page_id").cast(id_type), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(id_type))
