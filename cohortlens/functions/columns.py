"""Column expressions shared by the operators (all JVM-side, no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-6

# Unicode white space as Python's str.split() sees it: the White_Space
# property plus the four information separators U+001C..U+001F.
WS_CLASS = r"\s\x{1c}-\x{1f}"
WORD_RUN = r"(?U)[^" + WS_CLASS + r"]+"
EDGE_SPACE = r"(?U)^[" + WS_CLASS + r"]+|[" + WS_CLASS + r"]+$"


def unit_fraction(c: Column) -> Column:
    """A share that must lie in 0..1: NaN and values outside become NULL."""
    return F.when(F.isnan(c) | (c < 0) | (c > 1), F.lit(None).cast("double")).otherwise(c)


def in_range(c: Column, lo: float, hi: float) -> Column:
    """NULL unless ``lo <= c <= hi`` (NaN is out of range)."""
    return F.when(F.isnan(c) | (c < lo) | (c > hi), F.lit(None).cast("double")).otherwise(c)


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def norm_category(c: Column) -> Column:
    """Trimmed, lower-cased category; empty becomes NULL."""
    s = F.lower(strip_ws(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def safe_div(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def round9(c: Column) -> Column:
    """Round before sign tests so float noise does not flip a flag."""
    return F.round(c, 9)
