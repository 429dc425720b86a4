"""Secret scans: known patterns, and character statistics for what has no pattern.

Two character Markov models, one of random strings and one of ordinary words
and identifiers, are trained from labelled samples. A long token that the first
explains much better than the second is reported as ``random``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.text import read_table, slices, utf8

KINDS = ("assign", "access", "hex", "random")

# Patterns work on UTF-8 bytes, where ignoring case means A to Z only.
_ASSIGN = rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = rb"AKIA[A-Z0-9]+"
_HEX = rb"[0-9a-f]{32,}"
# Texts without any of these hold no secret that follows a pattern.
_WORTH_A_LOOK = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{32}"""
# Character statistics look at strings of letters, digits and the signs that join them.
_IN_TOKEN = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
# Shorter strings, and those of fewer different characters, prove nothing.
_LEAST_RANDOM, _LEAST_DIFFERENT = 12, 6

_SYMBOLS = np.full(256, 62, np.int64)
for _first, _size, _code in ((97, 26, 0), (65, 26, 26), (48, 10, 52)):
    _SYMBOLS[_first : _first + _size] = _code + np.arange(_size)
_START, _STATES = 63, 64


def known_spans(raw: bytes) -> list[tuple[int, int, str, int]]:
    """Secrets that follow a pattern: (start, end, kind, where the value starts), in bytes."""
    found = [(m.start(), m.end(), "assign", m.start(2)) for m in re.finditer(_ASSIGN, raw, re.IGNORECASE) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), m.end(), "access", m.start()) for m in re.finditer(_ACCESS, raw) if m.end() - m.start() >= 16]
    return found + [(m.start(), m.end(), "hex", m.start()) for m in re.finditer(_HEX, raw)]


def _transitions(raw: bytes) -> np.ndarray:
    """How often each character follows each, over the tokens of at least 8 characters."""
    codes = np.frombuffer(raw, np.uint8)
    inside = _SYMBOLS[codes] < 62
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
    starts, ends = edges[np.diff(edges, axis=1)[:, 0] >= 8].T
    within = np.zeros(len(codes) + 1, np.int64)
    np.add.at(within, starts, 1)
    np.add.at(within, ends, -1)
    symbols = _SYMBOLS[codes]
    here = np.flatnonzero(np.cumsum(within)[:-1])
    before = np.where(np.isin(here, starts, assume_unique=True), _START, symbols[here - 1])
    return np.bincount(before * _STATES + symbols[here], minlength=_STATES * _STATES)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transition counts of labelled samples: values that follow a pattern, and all other tokens."""
    counts = np.zeros((2, _STATES * _STATES), np.int64)
    for batch in batches:
        for a, b in slices(batch.column(0)):
            texts = batch.column(0)[a:b]
            data, offsets = utf8(texts)
            # A space after each text keeps neighbours apart.
            data, offsets = np.insert(data, offsets[1:], 32), offsets + np.arange(len(offsets))
            for i in np.flatnonzero(_worth_a_look(texts)):
                raw = data[offsets[i] : offsets[i + 1]].tobytes()
                for start, end, _, value in known_spans(raw):
                    counts[1] += _transitions(raw[value:end])
                    data[offsets[i] + start : offsets[i] + end] = 32
            counts[0] += _transitions(data.tobytes())
    secret, cell = np.nonzero(counts)
    yield pa.record_batch([pa.array(secret), pa.array(cell), pa.array(counts[secret, cell])], ["secret", "cell", "n"])


def _worth_a_look(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, _WORTH_A_LOOK), False).to_numpy(zero_copy_only=False)


def train_character_models(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratios of each character after each, random strings over ordinary tokens.

    The samples label themselves: values found by pattern are random strings,
    all other long tokens ordinary. Counts cover every document and come to a
    table of fixed size. Random strings may use characters that the samples
    lack, so their model is half uniform; a twentieth of the ordinary tokens' is,
    so that no single rare pair of letters decides. Signs that join words, as in paths,
    speak for neither.
    """
    rows = docs.select(F.col(text)).mapInArrow(_sample, "secret long, cell long, n long").groupBy("secret", "cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros((2, _STATES * _STATES))
    for row in rows:
        counts[row["secret"], row["cell"]] = row["n"]
    counts = counts.reshape(2, _STATES, _STATES)
    # After characters that seldom occur, the next one is about as likely as it is anywhere.
    anywhere = counts.sum(1, keepdims=True) + 0.5
    chances = (counts + 32 * anywhere / anywhere.sum(2, keepdims=True)) / (counts.sum(2, keepdims=True) + 32)
    ratios = np.log(0.5 * chances[1] + 0.5 / 62) - np.log(0.95 * chances[0] + 0.05 / 62)
    ratios[62, :] = ratios[:, 62] = 0.0
    return ratios


def random_strings(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray, least_ratio: float) -> dict[int, list[tuple[int, int]]]:
    """For each text its strings that look random: (start, end) in bytes.

    Within every token the run of characters with the highest ratio decides, so
    that ordinary words joined to a secret don't hide it. The span is the run,
    widened to the signs around it.
    """
    inside = np.append(_IN_TOKEN[data], False)
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.concatenate([[False], inside[:-1]])
    before[inner] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside[1:].copy()
    after[inner - 1] = False
    ends = np.flatnonzero(inside[:-1] & ~after) + 1
    symbols = _SYMBOLS[data]
    previous = np.concatenate([[_START], symbols[:-1]])[: len(data)]
    previous[starts] = _START
    gain = np.where(inside[:-1], ratios[previous, symbols], 0.0)
    most = np.concatenate([[0.0], np.cumsum(np.maximum(gain, 0))])
    found: dict[int, list[tuple[int, int]]] = {}
    for i in np.flatnonzero((ends - starts >= _LEAST_RANDOM) & (most[ends] - most[starts] >= least_ratio)):
        a, b = int(starts[i]), int(ends[i])
        sums = np.concatenate([[0.0], np.cumsum(gain[a:b])])
        lowest = np.minimum.accumulate(sums)
        last = int(np.argmax(sums - lowest))
        if sums[last] - lowest[last] < least_ratio:
            continue
        first = last - int(np.argmin(sums[last::-1]))
        joints = np.flatnonzero(symbols[a:b] == 62)
        low = int(joints[joints < first].max(initial=-1)) + 1
        high = int(joints[joints >= last].min(initial=b - a))
        if high - low >= _LEAST_RANDOM and len(np.unique(data[a + low : a + high])) >= _LEAST_DIFFERENT:
            text = int(np.searchsorted(offsets, a, "right")) - 1
            found.setdefault(text, []).append((a + low - int(offsets[text]), a + high - int(offsets[text])))
    return found


def spans(raw: bytes, random: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind), in characters, by start and then kind."""
    known = [x[:3] for x in known_spans(raw)]
    found = known + [(start, end, "random") for start, end in random if not any(a < end and start < b for a, b, _ in known)]
    if not found:
        return found
    place = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return sorted(((int(place[a]), int(place[b]), kind) for a, b, kind in found), key=lambda x: (x[0], KINDS.index(x[2])))


def secrets(text: str | Column, ratios: np.ndarray, least_ratio: float = 12.0) -> Column:
    """Column expression: array of structs (kind, start, end), over the whole text.

    Positions count characters, with the end excluded. Patterns apply from left
    to right without overlap within a kind; a ``random`` span never overlaps
    one found by pattern. Null and empty texts have none.
    """
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for a, b in slices(texts):
            data, offsets = utf8(texts[a:b])
            random = random_strings(data, offsets, ratios, least_ratio)
            for i in sorted({*np.flatnonzero(_worth_a_look(texts[a:b])).tolist(), *random}):
                raw = data[offsets[i] : offsets[i + 1]].tobytes()
                rows[a + i] = [{"kind": kind, "start": start, "end": end} for start, end, kind in spans(raw, random.get(i, []))]
        return pa.array(rows, fields)

    return find(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts of
    the three patterns, a digest of their kind:start:end list, and the list of
    all spans, which character statistics may add to.
    """
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secrets("text", train_character_models(docs)).alias("found"))
    listed = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(F.filter("found", lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
