"""Joins between potentially skewed fact tables and tables with one row per key."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_COL = "_hot"
"""The column that marks the rows of a key too frequent for one task."""

# The random suffix avoids collisions with the caller's columns.
_KEY_LENGTH_COL = f"_key_length_{uuid.uuid4().hex[:8]}"
# Maximum number of batch rows per task on the build side of a hash join.
_MAX_HASH_JOIN_ROWS = 1_000_000


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key of ``facts`` across tasks.

    No join hint is used: Spark broadcasts ``dimension`` if it is small, and otherwise shuffles both sides and
    splits skewed partitions. Skew join optimization applies only if both inputs come directly from a shuffle and
    no later step reuses the join's partitioning. That fails in the most common case, where ``dimension`` was just
    reduced to one row per key. Adding the key's length as an extra join key leaves the result unchanged but
    gives the join its own partitioning, so both conditions always hold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_length = F.expr(f"octet_length(CAST(`{join_keys[0]}` AS string))")
    left, right = (
        df.withColumn(_KEY_LENGTH_COL, key_length) for df in (facts, dimension)
    )
    return left.join(right, [*join_keys, _KEY_LENGTH_COL], how).drop(_KEY_LENGTH_COL)


def hint_hash_join(
    batch_df: DataFrame, n_rows: int | None, n_buckets: int | None
) -> DataFrame:
    """Hint a shuffle hash join with ``batch_df`` as the build side, to avoid sorting the bucketed table.

    A batch of unknown size, or one too large for the table's buckets, falls back to a sort-merge join, which can spill.
    """
    fits_in_memory = (
        n_rows is not None and n_buckets and n_rows <= n_buckets * _MAX_HASH_JOIN_ROWS
    )
    return batch_df.hint("shuffle_hash") if fits_in_memory else batch_df


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def filter_new_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a non-null key not in ``existing_df``, which an insert-only merge would add.

    Intended for input with one row per key. Unlike :func:`lookup_join`, it does not shuffle a bucketed table.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .join(existing_df.select(key), key, "left_anti")
        .select(*df.columns)
    )


def flag_existing_keys(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where the row's key exists in ``parent_df``. Keys in ``parent_df`` must be unique."""
    joined_df = lookup_join(df, parent_df.select(key, F.lit(True).alias(flag_col)), key)
    return joined_df.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))
