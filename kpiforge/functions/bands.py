"""Threshold flags and traffic-light bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiforge.functions._cols import as_col


def flag_below(col, limit: float) -> Column:
    """``col < limit``; a missing value gives false."""
    return F.coalesce(as_col(col) < limit, F.lit(False))


def flag_above(col, limit: float) -> Column:
    """``col > limit``; a missing value gives false."""
    return F.coalesce(as_col(col) > limit, F.lit(False))


def performance_band(col, green: float = 95, amber: float = 85) -> Column:
    """``Green`` from ``green``, ``Amber`` from ``amber``, else ``Red`` (NULL is Red)."""
    c = as_col(col)
    return F.when(c >= green, "Green").when(c >= amber, "Amber").otherwise("Red")


def risk_band(col, low: float = 85, moderate: float = 92) -> Column:
    """``Low risk`` below ``low``, ``Moderate risk`` below ``moderate``, else
    ``High risk`` (NULL is High risk)."""
    c = as_col(col)
    return F.when(c < low, "Low risk").when(c < moderate, "Moderate risk").otherwise("High risk")


def band_status(risk) -> Column:
    """Traffic-light colour of a risk band."""
    r = as_col(risk)
    return (
        F.when(r == "Low risk", "Green")
        .when(r == "Moderate risk", "Amber")
        .when(r == "High risk", "Red")
    )
