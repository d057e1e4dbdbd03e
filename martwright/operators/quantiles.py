"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts the values
first, then aggregates the counts into narrow log-scale buckets. Cumulative counts identify the few buckets that
contain the target ranks. Ids or epoch times can be skewed into one bucket, so those buckets are split into slices
between their own min and max, and only the target slices are sorted, each in its own task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import any_of
from martwright.functions.numbers import finite
from martwright.operators.joins import lookup_join
from martwright.runtime import create_small_dataframe

# Each bucket has a relative width of 0.1%, so the range from 0.01 to one billion takes 26,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1024
# The logarithm of the smallest positive double is about -744.4.
_LOG_OFFSET = 746
_SLICES_PER_BUCKET = 1 << 16


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value`` rows in one scan, keeping only finite values."""
    numeric_df = df.select(
        *[finite(F.col(name).cast("double")).alias(name) for name in columns]
    )
    return numeric_df.unpivot([], list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )


def value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each non-null ``value`` in each group."""
    return (
        df.filter(F.col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(F.count("*").alias("n"))
    )


def column_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`value_counts` for several numeric columns, grouped by ``column_name``."""
    return value_counts(unpivot_numeric_columns(df, columns), ["column_name"])


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], percentiles: dict[str, float]
) -> DataFrame:
    """Return one row per group of :func:`value_counts`, with ``n_values`` and a column per entry of ``percentiles``.

    With a group's values sorted and ranked from 0, the quantile lies at ``(n - 1) * percent / 100`` and is
    linearly interpolated between the adjacent values. The ``by`` columns must not be null.
    """
    target_ranks = {
        name: (F.col("n_values") - 1) * percent / 100
        for name, percent in percentiles.items()
    }
    bucketed = counts.withColumn("band", _log_bucket(F.col("value")))
    prev_rank = F.col("first_rank") - 1
    next_rank = F.col("first_rank") + F.col("size")
    has_target_rank = any_of(
        (rank > prev_rank) & (rank < next_rank) for rank in target_ranks.values()
    )

    group_window = Window.partitionBy(*by).orderBy("band")
    bucket_aggs = (
        F.sum("n").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    rank_exprs = {
        "first_rank": F.sum("size").over(group_window) - F.col("size"),
        "n_values": F.sum("size").over(
            group_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    buckets = (
        bucketed.groupBy(*by, "band")
        .agg(*bucket_aggs)
        .withColumns(rank_exprs)
        .filter(has_target_rank)
        .drop("size")
    )

    bucket_fraction = F.try_divide(
        F.col("value") - F.col("least"), F.col("most") - F.col("least")
    )
    slice_index = F.coalesce(F.floor(bucket_fraction * _SLICES_PER_BUCKET), F.lit(0))
    sliced = lookup_join(bucketed, buckets, ["band", *by], "inner").withColumn(
        "slice", slice_index
    )
    slice_sizes = sliced.groupBy(*by, "band", "slice", "first_rank", "n_values").agg(
        F.sum("n").alias("size")
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy(*by, "band").orderBy("slice")
    ) - F.col("size")
    slices = slice_sizes.withColumn(
        "first_rank", F.col("first_rank") + offset_in_bucket
    ).filter(has_target_rank)

    slice_keys = [*by, "band", "slice"]
    last_rank = prev_rank + F.sum("n").over(
        Window.partitionBy(*slice_keys).orderBy("value")
    )
    ranked = (
        sliced.select(*slice_keys, "value", "n")
        .join(slices, slice_keys)
        .withColumn("last_rank", last_rank)
    )
    quantiles = [
        value_at_rank(rank, F.col("last_rank")).alias(name)
        for name, rank in target_ranks.items()
    ]
    return ranked.groupBy(*by, "n_values").agg(*quantiles)


def value_at_rank(position: Column, last_rank: Column) -> Column:
    """Aggregate value counts to the interpolated ``value`` at a fractional rank, given each row's last rank."""
    lower, upper = (
        F.min(F.when(last_rank >= rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))


def fill_missing_summaries(
    summary: DataFrame, columns: Sequence[str], count_columns: list[str]
) -> DataFrame:
    """Add a row for each of ``columns`` missing from a summary by ``column_name``, with ``count_columns`` set to 0."""
    names = create_small_dataframe(
        summary.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names.join(summary, "column_name", "left").fillna(0, count_columns)


def impute_median(
    df: DataFrame, columns: Sequence[str], among: Column | None = None
) -> DataFrame:
    """Fill each column's nulls with its exact median, computed over the rows matching ``among`` (default: all)."""
    reference_df = df if among is None else df.filter(among)
    medians = exact_quantiles(
        column_value_counts(reference_df, columns), ["column_name"], {"median": 50}
    ).collect()
    return df.withColumns(
        {
            row.column_name: F.coalesce(row.column_name, F.lit(row.median))
            for row in medians
        }
    )


def _log_bucket(value: Column) -> Column:
    """Return an integer bucket id on a signed log scale, monotonically non-decreasing in ``value``."""
    magnitude = (F.log(F.abs(value)) + _LOG_OFFSET) * _BUCKETS_PER_LOG_UNIT
    return F.coalesce(F.floor(F.signum(value) * magnitude), F.lit(0))
