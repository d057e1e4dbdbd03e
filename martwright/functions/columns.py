"""Helpers shared by the column functions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def holds(condition: Column) -> Column:
    """Convert a condition to a non-null boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return holds(reduce(operator.or_, conditions))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        operator.add,
        (holds(condition).cast("int") for condition in conditions),
        F.lit(0),
    )


def fingerprint(columns: Iterable[ColumnOrName], salt: int = 0) -> Column:
    """Compute a deterministic 64-bit row hash. Each ``salt`` gives a different hash.

    Spark's hash skips nulls, so a null flag per column is needed to distinguish rows such as (x, null) and (null, x).
    """
    return F.xxhash64(
        F.lit(salt),
        *[part for col in map(as_column, columns) for part in (col.isNull(), col)],
    )
