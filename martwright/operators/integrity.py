"""Primary and foreign key checks for pre-load validation and table audits, since Parquet enforces no constraints.

Validation never drops a row. It records the first rule that the row violates in ``reason``, so that every input row
can be accounted for.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import fingerprint
from martwright.functions.numbers import sum_or_zero
from martwright.operators.joins import (
    HOT_KEY_COL,
    distinct_keys,
    hint_hash_join,
    lookup_join,
)
from martwright.operators.rows import union_all
from martwright.runtime import materialize, shuffle_partitions, create_small_dataframe
from martwright.schemas import POSITION
from martwright.sources.files import Location

REASON_COL = "reason"
NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
ALREADY_STORED = "already_stored"

# Hot keys are detected from a sample. These settings affect only task balance, never validation results.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10
_SPLITS_PER_TASK = 4


def mark_rejected(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the rejection reason on rows matching ``condition``, keeping any reason set by an earlier rule."""
    reason_expr = F.when(condition, reason)
    return df.withColumn(
        REASON_COL,
        (
            F.coalesce(REASON_COL, reason_expr)
            if REASON_COL in df.columns
            else reason_expr
        ),
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that no rule has rejected."""
    return (
        df.filter(F.col(REASON_COL).isNull()).drop(REASON_COL)
        if REASON_COL in df.columns
        else df
    )


def screen_primary_key(
    df: DataFrame,
    key: str,
    existing_df: DataFrame | None = None,
    n_buckets: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Reject null keys, all but the first row of a duplicate key, and keys already in ``existing_df``.

    Rows are shuffled once, by key. With ``n_buckets``, the output is co-partitioned with a table of that many buckets.
    :func:`salt_hot_keys` is applied first, unless the caller already did so while waiting for ``existing_df``.
    Passing the row count of ``df`` as ``n_rows`` allows a hash join, which avoids sorting the existing keys.
    """
    salted_df = df if "_slot" in df.columns else salt_hot_keys(df, key)
    partitioned_df = (
        salted_df.repartition(n_buckets, "_slot") if n_buckets else salted_df
    )
    rank = F.row_number().over(
        Window.partitionBy("_slot").orderBy(F.col(REASON_COL).isNotNull(), POSITION)
    )
    validated_df = mark_rejected(partitioned_df, rank > 1, DUPLICATE_KEY)
    if existing_df is not None:
        existing_keys = existing_df.selectExpr(
            f"CAST({key} AS string) AS _slot", "true AS _stored"
        )
        joined_df = hint_hash_join(validated_df, n_rows, n_buckets).join(
            existing_keys, "_slot", "left"
        )
        validated_df = mark_rejected(joined_df, F.col("_stored"), ALREADY_STORED)
    return validated_df.drop("_slot", "_stored")


def salt_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Reject null keys and most duplicates of hot keys, and add ``_slot``: the key as a string, salted for those rows.

    Any row that follows another with the same key is a duplicate. One early sampled row of a hot key is therefore
    enough to reject all but about a hundred of its rows before the shuffle, and those can be spread across tasks.
    """
    validated_df = mark_rejected(df, F.col(key).isNull(), NULL_KEY)
    n_splits = _SPLITS_PER_TASK * shuffle_partitions(df.sparkSession)
    first_valid_position = F.min(
        F.when(F.col(REASON_COL).isNull(), F.col(POSITION))
    ).alias("seen_at")
    sample_counts = (
        validated_df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg(F.count("*").alias("n"), first_valid_position)
    )
    # Any key outside the n_splits most frequent is smaller than one split. This limit bounds the broadcast below.
    top_keys = (
        sample_counts.filter(F.col("n") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("n"))
        .take(n_splits)
    )
    if not top_keys:
        return validated_df.withColumn("_slot", F.col(key).cast("string"))

    total = sum(row.n for row in top_keys)
    hot_keys_df = create_small_dataframe(
        validated_df.sparkSession,
        [
            (row[key], row.seen_at, math.ceil(n_splits * row.n / total))
            for row in top_keys
        ],
        f"_hot_key {dict(validated_df.dtypes)[key]}, _seen_at bigint, _n_pieces bigint",
    )
    joined_df = validated_df.join(
        F.broadcast(hot_keys_df), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
    )
    flagged_df = mark_rejected(
        joined_df, F.col(POSITION) > F.col("_seen_at"), DUPLICATE_KEY
    )
    salt = F.when(
        F.col(REASON_COL).isNotNull(), F.pmod(F.xxhash64(POSITION), "_n_pieces")
    )
    return flagged_df.select(
        *validated_df.columns, F.concat_ws("#", key, salt).alias("_slot")
    )


def screen_foreign_key(
    df: DataFrame,
    key: str,
    parent_df: DataFrame,
    n_buckets: int | None = None,
    n_rows: int | None = None,
    scratch_dir: Location | None = None,
    hot_from: float | None = None,
) -> DataFrame:
    """Reject rows whose key is missing from ``parent_df`` as ``unknown_<key>``. Null keys pass, as they do in SQL.

    The missing keys are materialized first, in ``scratch_dir`` if given, so Spark knows their size and can broadcast
    a small set instead of shuffling the rows. With ``hot_from``, the same pass counts rows per key and adds
    ``HOT_KEY_COL``, which is true for keys with at least that many rows.
    """
    is_hot = F.count("*") >= hot_from if hot_from else F.lit(False)
    child_keys = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(is_hot.alias(HOT_KEY_COL))
    )
    flagged_keys = _flag_missing_parents(child_keys, key, parent_df, n_buckets, n_rows)
    missing_or_hot_keys = materialize(
        flagged_keys.filter(F.col("_unknown") | F.col(HOT_KEY_COL)), scratch_dir
    )
    flag_cols = (
        [F.col(HOT_KEY_COL).eqNullSafe(True).alias(HOT_KEY_COL)] if hot_from else []
    )
    flagged_df = lookup_join(df, missing_or_hot_keys, key).select(
        *df.columns, "_unknown", *flag_cols
    )
    return mark_rejected(flagged_df, F.col("_unknown"), f"unknown_{key}").drop(
        "_unknown"
    )


def find_missing_parent_keys(
    child_df: DataFrame,
    key: str,
    parent_df: DataFrame,
    n_buckets: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the distinct non-null keys of ``child_df`` that are missing from ``parent_df`` and need stub rows.

    The keys are deduplicated before the join, so a hot key is a single row. A parent table stored in
    ``n_buckets`` buckets is not shuffled, and is not sorted either if ``n_rows`` bounds the child row count.
    """
    return (
        _flag_missing_parents(
            distinct_keys(child_df, key), key, parent_df, n_buckets, n_rows
        )
        .filter("_unknown")
        .select(key)
    )


def _flag_missing_parents(
    child_keys: DataFrame,
    key: str,
    parent_df: DataFrame,
    n_buckets: int | None,
    n_rows: int | None,
) -> DataFrame:
    """Add ``_unknown``, true for keys missing from ``parent_df``. ``child_keys`` has one row per key."""
    partitioned_keys = (
        child_keys.repartition(n_buckets, key) if n_buckets else child_keys
    )
    joined_df = hint_hash_join(partitioned_keys, n_rows, n_buckets).join(
        parent_df.selectExpr(key, "true AS _known"), key, "left"
    )
    return joined_df.withColumn("_unknown", F.isnull("_known")).drop("_known")


def count_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_rows``, ``n_null_keys`` (rows) and ``n_repeated_keys`` (distinct non-null keys)."""
    key_counts = df.groupBy(key).count()
    return key_counts.agg(
        sum_or_zero("count").alias("n_rows"),
        sum_or_zero(F.when(F.col(key).isNull(), F.col("count"))).alias("n_null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("count") > 1)).alias(
            "n_repeated_keys"
        ),
    )


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that violate a primary key constraint: nulls and duplicates."""
    return (
        df.groupBy(key)
        .count()
        .filter(F.col(key).isNull() | (F.col("count") > 1))
        .select(key)
    )


def primary_key_violations(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per duplicate key, and one for all null keys, in each ``within`` group.

    ``conflicting`` distinguishes differing rows from exact duplicates. Fingerprints are shuffled instead of full rows.
    """
    row_hash = fingerprint([name for name in df.columns if name != POSITION])
    hashed_df = df.select(*within, key, POSITION, row_hash.alias("_content"))
    key_stats = hashed_df.groupBy(*within, key).agg(
        F.count("*").alias("n_rows"),
        F.min(POSITION).alias("first_src_pos"),
        (F.min("_content") != F.max("_content")).alias("conflicting"),
    )
    return key_stats.filter(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        *within,
        F.when(F.col(key).isNull(), "null").otherwise("repeated").alias("violation"),
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key_value"),
        "n_rows",
        "first_src_pos",
        "conflicting",
    )


class ForeignKey(NamedTuple):
    """A foreign key between two named tables."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def foreign_key_violations(
    tables: dict[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count null-key, checked and orphaned child rows, and distinct missing keys, for each foreign key.

    All child and parent keys are unioned into one aggregation instead of one join per foreign key. Map-side
    partial aggregation keeps hot keys from causing skew.
    """
    spark = tables[foreign_keys[0].child_table].sparkSession

    def select_keys(table: str, column: str, index: int, is_child: bool) -> DataFrame:
        key_expr = f"CAST(`{column}` AS string) AS key"
        return tables[table].selectExpr(
            f"{index} AS link", key_expr, f"{is_child} AS child"
        )

    child_dfs = [
        select_keys(fk.child_table, fk.child_column, index, True)
        for index, fk in enumerate(foreign_keys)
    ]
    parent_dfs = [
        select_keys(fk.parent_table, fk.parent_column, index, False)
        for index, fk in enumerate(foreign_keys)
    ]
    key_stats = (
        union_all(child_dfs + parent_dfs)
        .groupBy("link", "key")
        .agg(F.count_if("child").alias("n"), F.bool_and("child").alias("no_parent"))
    )
    has_key = F.col("key").isNotNull()
    is_orphan = has_key & F.col("no_parent")
    fk_stats = key_stats.groupBy("link").agg(
        F.sum(F.when(~has_key, F.col("n"))).alias("n_null"),
        F.sum(F.when(has_key, F.col("n"))).alias("n_checked"),
        F.sum(F.when(is_orphan, F.col("n"))).alias("n_violations"),
        F.count_if(is_orphan).alias("n_missing_keys"),
    )
    fk_metadata = create_small_dataframe(
        spark,
        [
            (index, fk.child_table, fk.child_column, fk.parent_table)
            for index, fk in enumerate(foreign_keys)
        ],
        "link int, child_table string, child_column string, parent_table string",
    )
    return fk_metadata.join(fk_stats, "link", "left").drop("link").fillna(0)
