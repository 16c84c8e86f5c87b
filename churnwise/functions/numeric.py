"""Exact numeric expressions.

Rates and means are rounded half away from zero in integer arithmetic, so the
result does not depend on binary floating point or on the order in which rows
were summed.  Money is summed in integer cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and fraction
# (or a fraction alone), optional exponent.  NaN, infinity, thousands
# separators and lone signs do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_decimal(text: Column) -> Column:
    """Text to double; blank, junk, NULL, NaN and infinity give NULL.

    Leading and trailing white space is ignored.  A value too large for a
    double (which would parse as infinity) is also NULL.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    value = trimmed.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite, value)


def cents(money: Column) -> Column:
    """Money as integer cents (stored values carry at most two decimals)."""
    return F.round(money * 100).cast("long")


def int_div(a: Column, b: Column) -> Column:
    """Exact integral division of longs (SQL ``div``)."""
    return F.call_function("div", a, b)


def rounded_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``1/scale``, as a double.

    ``num`` and ``den`` are integer columns.  NULL when ``den`` is 0 or NULL.
    The rounding is ``(2*|num|*scale + den) div (2*den)``, so no floating point
    is involved before the final, correctly rounded division by ``scale``.
    """
    a = F.abs(num.cast("long"))
    d = den.cast("long")
    q = int_div(a * (2 * scale) + d, d * 2)
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def rate_pct(hits: Column, total: Column, digits: int = 2) -> Column:
    """``100 * hits / total`` rounded half away from zero to ``digits``."""
    return rounded_ratio(hits.cast("long") * 100, total, 10**digits)


def mean_rounded(total: Column, count: Column, digits: int) -> Column:
    """Mean of integers ``total / count`` rounded half away from zero."""
    return rounded_ratio(total, count, 10**digits)


def cents_mean(total_cents: Column, count: Column) -> Column:
    """Mean money from a cents total, rounded half away from zero to cents."""
    return rounded_ratio(total_cents, count * 100, 100)


def cents_to_money(total_cents: Column) -> Column:
    return total_cents.cast("double") / F.lit(100.0)
