"""Data checks.

Checks return the offending rows or values, and
:func:`run_checks` evaluates a whole suite with one aggregate per table for
the row-level checks plus one grouped aggregate per uniqueness or
accepted-values check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Values (non-NULL) occurring more than once, with their counts."""
    return df.dropna(subset=cols).groupBy(*cols).count().where("count > 1")


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their counts."""
    return df.where(~F.col(col).isin(*values)).groupBy(col).count()


def check_range(df: DataFrame, col: str, low: float, high: float) -> DataFrame:
    """Rows with ``col`` outside [low, high]; NULL passes."""
    return df.where(~F.col(col).between(low, high))


def check_not_future(df: DataFrame, col: str, today: dt.date | None = None) -> DataFrame:
    """Rows with ``col`` after today (or the given date); NULL passes."""
    limit = F.lit(today) if today else F.current_date()
    return df.where(F.col(col) > limit)


@dataclass(frozen=True)
class Check:
    """One data check. ``kind`` is not_null, unique, accepted, range or future."""

    model: str
    kind: str
    column: str
    values: tuple = ()
    low: float | None = None
    high: float | None = None

    @property
    def name(self) -> str:
        return f"{self.model}:{self.kind}:{self.column}"

    def row_predicate(self, today: Column) -> Column | None:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "range":
            return ~c.between(self.low, self.high)
        if self.kind == "future":
            return c > today
        return None

    def fails(self, today: Column) -> Column:
        """Whether a row fails this check; NULL fails only a not-NULL check."""
        if self.kind == "accepted":
            return F.coalesce(~F.col(self.column).isin(*self.values), F.lit(False))
        pred = self.row_predicate(today)
        if pred is None:
            raise ValueError(f"{self.name} can't be judged row by row")
        return F.coalesce(pred, F.lit(False))

    def failures(self, today: Column) -> Column | None:
        """Aggregate counting this check's failures, or None for a check that
        needs its own grouping (uniqueness)."""
        pred = self.row_predicate(today)
        if pred is not None:
            return F.count_if(pred)
        if self.kind == "accepted":
            c = F.col(self.column)
            return F.count_distinct(F.when(~c.isin(*self.values), c))
        return None


def failed_checks(checks: list[Check], today: dt.date | None = None) -> Column:
    """The names of all row-level checks that a row fails, in suite order."""
    today_col = F.lit(today) if today else F.current_date()
    return F.filter(F.array(*[F.when(c.fails(today_col), F.lit(c.name)) for c in checks]), lambda name: name.isNotNull())


def run_checks(tables: dict[str, DataFrame], checks: list[Check], today: dt.date | None = None) -> DataFrame:
    """Evaluate a suite: one row per check (check_name, failures, passed), in
    suite order. All checks of a table except uniqueness share one aggregate
    (one scan): row checks count offending rows, accepted-values checks count
    distinct offending values. Uniqueness counts values occurring more than
    once with its own grouping."""
    today_col = F.lit(today) if today else F.current_date()
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for model, df in tables.items():
        mine = [(i, ch) for i, ch in enumerate(checks) if ch.model == model]
        shared = [(i, ch) for i, ch in mine if ch.failures(today_col) is not None]
        if shared:
            agg = df.agg(*[ch.failures(today_col).alias(f"c{i}") for i, ch in shared])
            stack = ", ".join(f"{i}, c{i}" for i, _ in shared)
            parts.append(agg.selectExpr(f"stack({len(shared)}, {stack}) AS (pos, failures)"))
        for i, ch in mine:
            if ch.kind != "unique":
                continue
            offending = check_unique(df, [ch.column])
            parts.append(offending.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(i).alias("pos"), "failures"))
    names = spark.createDataFrame([(i, ch.name) for i, ch in enumerate(checks)], "pos int, check_name string")
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    return (
        names.join(results, "pos")
        .orderBy("pos")
        .select("check_name", F.col("failures").cast("bigint").alias("failures"),
                (F.col("failures") == 0).alias("passed"))
    )
