"""Month and quarter expressions.

Labels are parsed with a strict pattern first and a safe cast second, because
Spark's date cast alone accepts things a period label must not be (``202203``
reads as the year 202203) and its datetime patterns cannot read a quarter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiforge.functions._cols import as_col
from kpiforge.functions.text import strip_ws

MONTH_LABEL = r"^\d{4}-\d{1,2}(-\d{1,2})?\z"
QUARTER_LABEL = r"^(\d{4})-?[Qq]([1-4])\z"

_GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def parse_month(col) -> Column:
    """``2022-03``, ``2022-3`` or ``2022-03-15`` (outer white space ignored) to the
    first day of that month; NULL for anything else, including impossible dates."""
    s = strip_ws(col)
    return F.when(s.rlike(MONTH_LABEL), F.trunc(s.try_cast("date"), "month"))


def parse_quarter(col) -> Column:
    """``2023Q2``, ``2023q2`` or ``2023-Q2`` to 2023-04-01; NULL for anything else."""
    c = as_col(col)
    year = F.regexp_extract(c, QUARTER_LABEL, 1)
    quarter = F.regexp_extract(c, QUARTER_LABEL, 2)
    return F.when(
        c.rlike(QUARTER_LABEL),
        F.make_date(year.cast("int"), quarter.cast("int") * 3 - 2, F.lit(1)),
    )


def period_start(col, grain: str = "quarter") -> Column:
    """First day of the date's month, quarter or year (a DATE, not a timestamp)."""
    return F.trunc(as_col(col), grain)


def shift_months(col, n: int) -> Column:
    """Move a date by ``n`` calendar months."""
    return F.add_months(as_col(col), n)


def month_index(col) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    c = as_col(col)
    return F.year(c) * 12 + F.month(c) - 1


def period_label(col, grain: str = "month") -> Column:
    """Date to ``YYYY-MM`` or ``YYYYQn``."""
    c = as_col(col)
    if grain == "month":
        return F.date_format(c, "yyyy-MM")
    return F.format_string("%dQ%d", F.year(c), F.quarter(c))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / micros_per_day).cast("int"))


def days_after(ts, date) -> Column:
    """Days (fractional) from midnight UTC of ``date`` to the instant ``ts``."""
    micros_per_day = 86_400_000_000
    return (F.unix_micros(as_col(ts)) - F.unix_date(as_col(date)).cast("long") * micros_per_day) / micros_per_day
