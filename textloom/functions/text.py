"""Missing values as a CSV reader sees them, and the text used in their place."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a pandas-style CSV reader turns into a missing value by
# default (compared exactly, no trimming).  Labels and texts holding one of
# these are treated as missing throughout the library.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The string a missing value becomes once it is cast to text.
MISSING_TEXT = "nan"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the value is null or exactly one of the missing tokens."""
    c = _col(c)
    tokens = list(tokens)
    if not tokens:
        return c.isNull()
    return c.isNull() | c.isin(tokens)


def missing_to_null(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The value, or null when it is a missing token (what a CSV reader yields)."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def as_text(
    c: Column | str,
    missing: str = MISSING_TEXT,
    tokens: Iterable[str] = MISSING_TOKENS,
) -> Column:
    """The string a label or text is used as: missing values become ``missing``.

    Everything else is kept exactly: case, outer white space, line breaks and
    Unicode form are not touched, so ``' abc'``, ``'Abc'`` and ``'abc'`` stay
    three different values.
    """
    c = _col(c).cast("string")
    return F.when(is_missing(c, tokens), F.lit(missing)).otherwise(c)
