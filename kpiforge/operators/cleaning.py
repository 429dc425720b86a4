"""Row-level cleaning operators: headers, missing keys, positivity, renames,
whole-row duplicates and label validation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UnparsableLabel(ValueError):
    """Raised when a period label in the cleaned rows cannot be read."""


def normalize_header(name: str) -> str:
    """Lower-case, strip, white-space runs to ``_``, drop anything outside
    ``[a-z0-9_]`` — in that order."""
    name = name.lower().strip()
    name = re.sub(r"\s+", "_", name)
    return re.sub(r"[^a-z0-9_]", "", name)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`; two columns that end
    up with the same name are an error."""
    names = [normalize_header(c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"columns collide after normalising: {clashes}")
    return df.toDF(*names)


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail with the list of required columns ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns are missing: {missing}")


def drop_missing_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=cols)


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is above 0; NULL is dropped."""
    return df.where(F.col(col) > 0)


def drop_duplicates(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows equal in ``cols`` (all columns by default); NULL equals NULL.

    Rows are shuffled before they are compared. Few rows of a feed repeat, so
    comparing them within each input split first would hold most of it in
    memory, or on disk, and save little of the shuffle."""
    cols = cols or df.columns
    return df.repartition(*cols).dropDuplicates(cols)


def assert_labels_parse(df: DataFrame, label: str, parsed: Column, what: str = "period") -> None:
    """Fail when a non-NULL ``label`` does not parse. Runs as its own small
    aggregate (only the label column is read) before any output is written,
    because a check inlined in the projection would be skipped for rows that
    later filters remove."""
    bad = df.where(F.col(label).isNotNull() & parsed.isNull())
    row = bad.agg(F.count(F.lit(1)).alias("n"), F.min(label).alias("example")).first()
    if row["n"]:
        raise UnparsableLabel(f"{row['n']} row(s) with an unparsable {what} label, e.g. {row['example']!r}")
