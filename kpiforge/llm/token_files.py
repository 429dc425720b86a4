"""Token ids in compressed binary files.

``write_token_files`` tokenizes a corpus and writes one file per range of
document ids; ``read_token_files`` reads them back. A file holds

- blocks of up to 4,096 ids, each packed with the patched frame-of-reference
  scheme: the block's minimum is subtracted, the rest is packed at the bit
  width that covers most of the block, and the few larger values follow in a
  list of exceptions (positions and values);
- an index: every document's id and token count, and every block's offset, so
  any block can be read alone;
- a trailer with the sizes of both, and a mark.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.text import ASCII_LOWER, hash_spans, read_table, slices, utf8, words
from kpiforge.session import workspace

BLOCK = 4096
COVERED_PERCENT = 95
_HEAD = "<IIHB"  # minimum, exceptions, ids, width
_TRAILER = "<QQ4s"
_MARK = b"PFR1"
_CACHED_WORDS = 400_000
_ENCODED_AT_ONCE = 20_000
_SLICE_BYTES = 512 << 10
# 1 for letters, 2 for punctuation, 0 for all that is never cut.
_KINDS = np.array([(chr(b).isalpha() + 2 * (33 <= b < 127 and not chr(b).isalnum() and chr(b) not in "'<|>")) if b < 128 else 0 for b in range(256)], np.int8)


def pack_block(ids: np.ndarray) -> bytes:
    """Pack up to ``BLOCK`` unsigned 32-bit ids."""
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype(np.uint32)
    width = int(np.percentile(rest, COVERED_PERCENT, method="higher")).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    head = struct.pack(_HEAD, least, len(odd), len(ids), width)
    return head + np.packbits(bits).tobytes() + odd.astype("<u2").tobytes() + rest[odd].astype("<u4").tobytes()


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids of a packed block."""
    least, n_odd, n, width = struct.unpack_from(_HEAD, data)
    packed = (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    if width:
        bits[:, 32 - width :] = np.unpackbits(np.frombuffer(data, np.uint8, packed, struct.calcsize(_HEAD)), count=n * width).reshape(n, width)
    rest = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    at = struct.calcsize(_HEAD) + packed
    rest[np.frombuffer(data, "<u2", n_odd, at)] = np.frombuffer(data, "<u4", n_odd, at + 2 * n_odd)
    return rest + np.uint32(least)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words, one after another, so
    each distinct word is encoded once and its ids are copied from then on.
    Where the tokenizer also keeps runs of letters apart from punctuation, or
    ignores case, words are cut there, and spellings that differ in case count
    as one. Words are told apart by a 64-bit hash.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self._ignores_case = '"Lowercase"' in json.dumps(settings["normalizer"])
        self._cuts_letters = r"|[\\p{L}]+|" in json.dumps(settings["pre_tokenizer"])
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the known words; where each one's ids begin, and how many they are.
        self._known = np.zeros(0, np.uint64)
        self._starts, self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, spellings: Iterator[str]) -> None:
        """Encode new words, given in the order of their hashes."""
        ids, sizes = [self._ids], []
        for part in batched(spellings, _ENCODED_AT_ONCE):
            found = [x.ids for x in self._tokenizer.encode_batch_fast(list(part), add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.uint32, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        size = np.concatenate(sizes)
        starts = len(self._ids) + np.cumsum(size, dtype=np.int64) - size
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._starts, self._sizes = np.insert(self._starts, at, starts), np.insert(self._sizes, at, size)
        self._ids = np.concatenate(ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and the count of each text."""
        data, offsets = utf8(texts)
        starts, ends, counts = words(data, offsets)
        if self._cuts_letters:
            cuts = _letter_edges(data)
            starts, ends = (np.sort(np.concatenate([x, cuts]), kind="stable") for x in (starts, ends))
            counts = np.diff(np.searchsorted(starts, offsets))
        raw = data.tobytes()
        # Special tokens, such as <|endoftext|>, are matched with their case.
        same_case = ASCII_LOWER[data] if self._ignores_case and b"<|" not in raw else data
        keys, first, word = np.unique(hash_spans(same_case, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > _CACHED_WORDS:
            self._forget()
        row = np.searchsorted(self._known, keys)
        new = np.flatnonzero(np.append(self._known, np.uint64(0))[row] != keys) if len(self._known) else np.arange(len(keys))
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(keys[new], (raw[a:b].decode() for a, b in spans))
            row = np.searchsorted(self._known, keys)
        row = row[word]
        sizes = self._sizes[row].astype(np.int64)
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._starts[row] - after[:-1], sizes) + np.arange(after[-1])]
        ends_at = after[np.cumsum(counts)] if len(counts) else np.zeros(0, np.int64)
        return np.insert(ids, ends_at, np.uint32(end_id)), np.diff(ends_at, prepend=0) + 1


def _letter_edges(data: np.ndarray) -> np.ndarray:
    """Where a letter and a punctuation mark meet, for letters up to \u00ff.

    Apostrophes don't count, as contractions hold them, nor do the marks of special tokens.
    """
    if len(data) < 2:
        return np.zeros(0, np.int64)
    kind = _KINDS[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]  # the multiplication and division signs
    kind[latin] = kind[latin + 1] = 1
    return np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, which keeps the words it has learned from one task to the next."""
    return WordEncoder(tokenizer_json)


def _as_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _writer(folder: str, tokenizer_json: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = None
        shard = TaskContext.get().partitionId()
        left, doc_ids, counts, blocks, at = np.zeros(0, np.uint32), [], [], [], 0
        for batch in batches:
            if store is None:
                store, path = fs.FileSystem.from_uri(folder)
                name = f"ids-{shard:06d}.pfor"
                # An attempt writes under a name of its own and renames at the end: a stopped or doubled task leaves no half file.
                own = f"{path}/_{name}-{uuid.uuid4().hex}"
                out = store.open_output_stream(own)
            doc_ids.append(batch.column(0))
            for a, b in slices(batch.column(1), _SLICE_BYTES):
                ids, n = encoder(tokenizer_json).encode(batch.column(1)[a:b], end_id)
                counts.append(n)
                left = np.concatenate([left, ids])
                whole = len(left) // BLOCK * BLOCK
                for i in range(0, whole, BLOCK):
                    blocks.append(at)
                    at += out.write(pack_block(left[i : i + BLOCK]))
                left = left[whole:]
        if store is None:
            return
        if len(left):
            blocks.append(at)
            at += out.write(pack_block(left))
        n = np.concatenate(counts)
        index = _as_bytes(pa.table({"doc_id": pa.chunked_array(doc_ids), "n_tokens": n}))
        starts = np.array([*blocks, at], "<i8").tobytes()
        out.write(index + starts + struct.pack(_TRAILER, len(index), len(starts), _MARK))
        out.close()
        store.move(own, f"{path}/{name}")
        yield pa.record_batch({"shard": pa.array([shard], pa.int64()), "file": [name], "n_docs": pa.array([len(n)], pa.int64()), "n_ids": pa.array([int(n.sum())], pa.int64())})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize ``docs`` and write the ids to ``folder`` in ascending id order.

    ``folder`` is a URI that every executor can write to and that must not
    exist yet. Null texts are empty documents, of the end id only; repeated
    document ids stay together, ordered by text. Returns the list of files
    (shard, file, n_docs, n_ids), also kept in ``folder/files``. The tokenizer
    must not join characters across white space.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_json = source.read()
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(_writer(folder, tokenizer_json, end_id), "shard long, file string, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_shard(file: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token counts and all ids of a file, some megabytes at a time."""
    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_file(path) as source:
        size = source.size()
        trailer = struct.calcsize(_TRAILER)
        source.seek(size - trailer)
        index_size, starts_size, mark = struct.unpack(_TRAILER, source.read(trailer))
        if mark != _MARK:
            raise ValueError(f"{file} is no token file")
        source.seek(size - trailer - starts_size - index_size)
        index = pa.ipc.open_stream(source.read(index_size)).read_all().combine_chunks()
        starts = np.frombuffer(source.read(starts_size), "<i8")
        counts = index["n_tokens"].to_numpy()
        ends = np.cumsum(counts)
        ids, done, doc = np.zeros(0, np.uint32), 0, 0
        for first in range(0, len(starts) - 1, 256):
            last = min(first + 256, len(starts) - 1)
            source.seek(starts[first])
            data = memoryview(source.read(int(starts[last] - starts[first])))
            ids = np.concatenate([ids, *(unpack_block(data[starts[k] - starts[first] :]) for k in range(first, last))])
            upto = int(np.searchsorted(ends, done + len(ids), "right"))
            if upto > doc:
                taken = int(ends[upto - 1]) - done
                yield index["doc_id"].chunk(0)[doc:upto], counts[doc:upto], ids[:taken]
                ids, done, doc = ids[taken:], done + taken, upto


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Every document in the files: doc_id, start (ids before it), n_tokens and ids.

    ``ids`` are the document's token ids as little-endian unsigned 32-bit
    integers. Each file is read by one task, piece by piece.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select(F.coalesce(before, F.lit(0)).alias("start"), F.concat(F.lit(f"{folder}/"), "file").alias("file"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, file in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for doc_ids, counts, ids in read_shard(file):
                    ends = np.cumsum(counts)
                    packed = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(np.concatenate([[0], ends]) * 4), pa.py_buffer(ids.astype("<u4"))])
                    yield pa.record_batch([doc_ids, pa.array(start + ends - counts), pa.array(counts), packed.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])

    return listed.repartition(max(1, files.count())).mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None, docs: DataFrame | None = None) -> DataFrame:
    """Write every document's token ids to files in the shared workspace and describe what they hold.

    Returns (doc_id, start, n_tokens, ids_crc32) as read back from the files.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = f"{workspace(spark)}/tokens/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents") if docs is None else docs
    write_token_files(docs, target, tokenizer_file, end_id=2)
    return read_token_files(spark, target, dict(docs.dtypes)["doc_id"]).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
