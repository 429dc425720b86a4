"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("ae_returns", "bed_returns", "feed_files", "site_returns", "site_files")


def duckdb_rows(feeds_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feeds_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, feeds_dir: str, sql: str, digits: int = 6, ignore: tuple[str, ...] = ()) -> str | None:
    """None when equal as multisets (same column names in the same order);
    otherwise a short description of the difference."""
    cols, expected = duckdb_rows(feeds_dir, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    a, b = normalize(got, digits), normalize(exp, digits)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return (f"rows spark={sum(a.values())} sql={sum(b.values())}; "
            f"only in spark {only_spark}; only in sql {only_sql}")
