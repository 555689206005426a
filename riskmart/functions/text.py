"""Column expressions that parse and validate the text the feeds carry.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
behave the same with ANSI mode on or off: bad text gives NULL through ``try_cast``, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan ids end in the loan start date written as _YYYY_MM_DD.
DATE_SUFFIX = r"_\d{4}_\d{2}_\d{2}"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_underscores(col: str | Column, mode: str = "both") -> Column:
    """Remove stray underscores: ``'both'`` strips all leading and trailing ones,
    ``'one_trailing'`` removes a single trailing underscore."""
    c = _c(col)
    if mode == "both":
        return F.regexp_replace(c, r"^_+|_+$", "")
    if mode == "one_trailing":
        return F.regexp_replace(c, r"_$", "")
    raise ValueError(f"unknown strip mode {mode!r}")


def parse_number(col: str | Column, dtype: str) -> Column:
    """Text to a number of ``dtype``; unparseable or empty text, and NaN, give NULL."""
    c = _c(col)
    v = c.try_cast(dtype)
    if dtype in ("float", "double"):
        v = F.when(~F.isnan(v), v)
    return v


def null_unless_matches(col: str | Column, pattern: str) -> Column:
    """Keep the value only if the whole of it matches ``pattern``."""
    c = _c(col)
    return F.when(c.rlike(pattern), c)


def null_outside(col: str | Column, lo=None, hi=None, lo_open: bool = False, hi_open: bool = False) -> Column:
    """Keep the value only inside the given bounds (either may be omitted)."""
    c = _c(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c > lo) if lo_open else (c >= lo))
    if hi is not None:
        cond = cond & ((c < hi) if hi_open else (c <= hi))
    return F.when(cond, c)


def null_if_in(col: str | Column, values: list) -> Column:
    """Placeholder values become NULL; others pass unchanged."""
    c = _c(col)
    return F.when(~c.isin(values), c)


def duration_years(col: str | Column) -> Column:
    """``'N Years and M Months'`` as ``round(N + M / 12, 2)``; NULL if either part is missing."""
    c = _c(col)
    pattern = r"^\s*(\d+)\s+Years?\s+and\s+(\d+)\s+Months?\s*$"
    years = F.regexp_extract(c, pattern, 1).try_cast("int")
    months = F.regexp_extract(c, pattern, 2).try_cast("int")
    return F.when(c.rlike(pattern), F.round(years + months / F.lit(12.0), 2))


def split_compound(col: str | Column, pattern: str, positions: list[int]) -> list[Column]:
    """Pieces of an underscore-joined code that matches ``pattern``; NULL pieces otherwise."""
    c = _c(col)
    parts = F.split(c, "_")
    return [F.when(c.rlike(pattern), F.get(parts, p)) for p in positions]


def entity_from_id(col: str | Column, suffix: str = DATE_SUFFIX) -> Column:
    """Text before the first date part of a composite id, or the whole id if it has none."""
    c = _c(col)
    return F.regexp_replace(c, f"(?s){suffix}.*$", "")


def has_suffix(col: str | Column, suffix: str = DATE_SUFFIX) -> Column:
    return _c(col).rlike(suffix)


def trim_whitespace(col: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (tabs and newlines included)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")
