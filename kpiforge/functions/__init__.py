"""Column expressions. Every function returns a native Spark ``Column``, so
the work stays inside whole-stage code generation; none is a Python UDF."""

from kpiforge.functions.bands import (
    band_status,
    flag_above,
    flag_below,
    performance_band,
    risk_band,
)
from kpiforge.functions.numbers import (
    clip_lower,
    coerce_numeric,
    mean_exact,
    pct_change,
    rate_pct,
    safe_ratio_pct,
)
from kpiforge.functions.periods import (
    days_after,
    month_index,
    parse_month,
    parse_quarter,
    period_label,
    period_start,
    shift_months,
    utc_date,
)
from kpiforge.functions.text import (
    MISSING_TOKENS,
    WHITESPACE_CLASS,
    normalize_text,
    null_if_missing,
    strip_ws,
)

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE_CLASS",
    "band_status",
    "clip_lower",
    "coerce_numeric",
    "days_after",
    "flag_above",
    "flag_below",
    "mean_exact",
    "month_index",
    "normalize_text",
    "null_if_missing",
    "parse_month",
    "parse_quarter",
    "pct_change",
    "performance_band",
    "period_label",
    "period_start",
    "rate_pct",
    "risk_band",
    "safe_ratio_pct",
    "shift_months",
    "strip_ws",
    "utc_date",
]
