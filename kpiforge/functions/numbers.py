"""Numeric expressions: coercion of text counts, rates and changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiforge.functions._cols import as_col

# An optional sign, digits and an optional decimal part. Anything else (``1,204``,
# ``12k``, ``inf``, hexadecimal or exponent forms) is junk.
NUMERIC_TEXT = r"^[+-]?\d+(\.\d*)?\z"


def coerce_numeric(col) -> Column:
    """Text to double; junk and NULL become NULL. The pattern guard comes first
    because ``try_cast`` alone accepts ``NaN``, ``12d`` and ``0x1p3``."""
    c = as_col(col)
    return F.when(c.rlike(NUMERIC_TEXT), c.try_cast("double"))


def clip_lower(col, low: float = 0.0) -> Column:
    """Values below ``low`` become ``low``; NULL stays NULL (unlike ``greatest``)."""
    c = as_col(col)
    return F.when(c < low, F.lit(low)).otherwise(c)


def rate_pct(num, den) -> Column:
    """Percentage rounded to two places the way a pandas ``.round(2)`` rounds a
    double: scale by 100 twice, round half to even, divide by 100. NULL when
    either side is NULL or the denominator is 0. Not capped at 100."""
    ratio = F.try_divide(as_col(num), as_col(den))
    return F.rint(ratio * 100 * 100) / 100


def pct_change(cur, prev) -> Column:
    """Relative change in percent; NULL when the base is NULL or 0."""
    cur, prev = as_col(cur), as_col(prev)
    return F.when(prev != 0, (cur - prev) / prev * 100)


def safe_ratio_pct(num, den) -> Column:
    """``num / den * 100`` as a double; NULL when ``den`` is NULL or 0."""
    num, den = as_col(num), as_col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double") * 100)


def mean_exact(col) -> Column:
    """Mean of the non-NULL values as a double, summed exactly first (decimals
    stay decimal until the division), so the result does not depend on the
    order in which partitions are combined. NULL when there are none."""
    c = as_col(col)
    return F.sum(c).cast("double") / F.count(c)
