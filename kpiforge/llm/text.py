"""Vectorised text primitives shared by the operators of this package.

Tasks receive Arrow string columns. These helpers view a column's UTF-8 bytes
as one numpy array and find words and hash them for many documents at once, so
no Python object is made per word. Work goes in slices of about ``SLICE_BYTES``
of text, which bounds a task's memory however many rows an Arrow batch has (a
longer text is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

# Bytes that end a word: white space only, or all ASCII that is no letter or digit.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Lower-cases A to Z and leaves every other byte.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def fold(id_column: str | Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(column.cast("string").cast("binary")) % folds


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``max_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(column):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield start, min(stop, len(column))
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each row begins (and the last ends).

    Null texts count as empty.
    """
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and how many words each row has."""
    gap = gaps[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = True, True
    starts = np.flatnonzero(~gap & before)
    ends = np.flatnonzero(~gap & after) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit keys over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        step = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        grown = np.full(max(size, SLICE_BYTES + 1), step, np.uint64)
        grown[0] = 1
        _powers[kind] = np.multiply.accumulate(grown)
    return _powers[kind][:size]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over all bytes.

    The hash is a polynomial in the bytes' codes, so a span's value is the
    difference of two running sums, shifted back to position 0.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words in a row, and how many each row has.

    A row of fewer words has one shingle, of all its words; one without words has none.
    """
    firsts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    row = np.repeat(np.arange(len(counts)), n)
    begin = firsts[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    last = firsts[row] + counts[row]
    total = np.zeros(len(row), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        word = np.where(begin + k < last, padded[begin + k], np.uint64(0))
        total = (total ^ word) * np.uint64(_BASE) + np.uint64(k + 1)
    return mix(total), n


def word_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of a text column: runs of ``size`` words of letters and digits, in lower case."""
    data, offsets = utf8(pc.utf8_lower(column))
    starts, ends, counts = words(data, offsets, NOT_ALPHANUMERIC)
    return shingles(hash_spans(data, starts, ends), counts, size)
