"""Expressions for non-finite values: NaN, +infinity and -infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_inf(c) -> Column:
    """True for +inf or -inf, false otherwise (null stays null)."""
    c = col_of(c)
    return (c == F.lit(POS_INF)) | (c == F.lit(NEG_INF))


def is_finite(c) -> Column:
    """True only for a real number: not null, not NaN, not infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(POS_INF))


def finite_or_null(c) -> Column:
    """The value if finite, otherwise null."""
    return F.when(is_finite(c), col_of(c))


def is_missing(c) -> Column:
    """Missing means null or NaN; infinity is a value."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def inf_to_null(c) -> Column:
    """Replace +inf and -inf by null and keep everything else, NaN included."""
    c = col_of(c)
    return F.when(c.isNull() | ~is_inf(c), c)


def normalized(c) -> Column:
    """Turn -0.0 into 0.0 so that the two compare and group as one value."""
    return col_of(c) + F.lit(0.0)
