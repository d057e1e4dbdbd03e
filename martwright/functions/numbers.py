"""Numeric functions that tolerate dirty data."""

from __future__ import annotations

import math

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column


def finite(number: ColumnOrName) -> Column:
    """Replace infinite values and NaN (which Spark sorts above infinity) with null."""
    return F.when(F.abs(number) < math.inf, as_column(number))


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part * 100 / whole`` without rounding, or null if ``whole`` is zero."""
    return F.try_divide(as_column(part) * 100.0, whole)


def whole_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to cents, rounding half away from zero. The result is still a double."""
    return F.round(as_column(amount) * 100)


def two_decimals(number: ColumnOrName) -> Column:
    """Format a number as a fixed-point string with two decimal places, such as '25000.00'."""
    return F.when(
        as_column(number).isNotNull(), F.format_string("%.2f", F.round(number, 2))
    )


def sum_or_zero(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))


def safe_unit(largest_magnitude: float) -> float:
    """Return a power-of-two scale factor near a column's largest magnitude.

    Dividing by it is exact and prevents overflow when the values are squared.
    """
    return math.ldexp(0.5, math.frexp(largest_magnitude)[1])
