"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiforge.functions._cols import as_col

# Texts that the pandas CSV reader treats as missing by default; a landed
# field exactly equal to one of them is read as NULL.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The characters Python's str.strip() removes: ASCII tab to carriage return,
# the four information separators, space, NEL, no-break space, Ogham space,
# the en quad to hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space. Written as
# a character class that both Java and RE2 regular expressions accept.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same characters as a plain string, for a character-set trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(col, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the text equals a missing-value token exactly; NULL stays NULL."""
    c = as_col(col)
    return F.when(~c.isin(*tokens), c)


def strip_ws(col) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip``.
    A character-set trim: no regular expression runs per row."""
    return F.btrim(as_col(col), F.lit(WHITESPACE_CHARS))


def normalize_text(col, upper: bool = False) -> Column:
    """Strip white space; optionally upper-case (used for codes)."""
    c = strip_ws(col)
    return F.upper(c) if upper else c
