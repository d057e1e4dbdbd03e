"""Outlier detection with Tukey's rule: values more than 1.5 interquartile ranges beyond the quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import holds
from martwright.functions.numbers import finite, sum_or_zero
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import (
    column_value_counts,
    exact_quantiles,
    fill_missing_summaries,
    value_at_rank,
)
from martwright.operators.rows import with_offsets
from martwright.runtime import materialize, create_small_dataframe

FENCE_FACTOR = 1.5
QUARTILES = {"q1": 25, "median": 50, "q3": 75}


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` columns computed from ``q1`` and ``q3``."""
    margin = FENCE_FACTOR * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns(
        {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
    )


def within_fences(column: str = "value") -> Column:
    """Return whether ``column`` lies between the row's fences, inclusive."""
    return F.col(column).between(F.col("lower_fence"), F.col("upper_fence"))


def exact_fences(counts: DataFrame, by: Sequence[str] = ("column_name",)) -> DataFrame:
    """Compute exact quartiles and fences for each group of value counts."""
    return with_fences(exact_quantiles(counts, by, QUARTILES))


def flag_outliers(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Add a boolean outlier flag for each ``{flag: column}`` entry. Missing values are not flagged."""
    fences = {
        row.column_name: row
        for row in exact_fences(column_value_counts(df, list(flags.values()))).collect()
    }

    def is_outlier(column: str) -> Column:
        if column not in fences:
            return F.lit(False)
        return holds(
            ~finite(column).between(
                fences[column].lower_fence, fences[column].upper_fence
            )
        )

    return df.withColumns({flag: is_outlier(column) for flag, column in flags.items()})


def boxplots(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, fences, whiskers and outlier counts for each of ``columns`` from its value counts."""
    fences = exact_fences(counts)
    value = F.col("value")
    # Safe to broadcast: there is one row of fences per column, regardless of data size.
    boxplot_stats = (
        counts.join(F.broadcast(fences), "column_name")
        .groupBy(*fences.columns)
        .agg(
            F.min(F.when(within_fences(), value)).alias("lower_whisker"),
            F.max(F.when(within_fences(), value)).alias("upper_whisker"),
            sum_or_zero(F.when(value < F.col("lower_fence"), F.col("n"))).alias(
                "n_below"
            ),
            sum_or_zero(F.when(value > F.col("upper_fence"), F.col("n"))).alias(
                "n_above"
            ),
        )
    )
    return fill_missing_summaries(
        boxplot_stats, columns, ["n_values", "n_below", "n_above"]
    )


def outlier_values(counts: DataFrame) -> DataFrame:
    """Return each value beyond the box plot whiskers, with its side and frequency."""
    # Safe to broadcast: there is one row of fences per column, regardless of data size.
    outliers = counts.join(F.broadcast(exact_fences(counts)), "column_name").filter(
        ~within_fences()
    )
    side = F.when(F.col("value") < F.col("lower_fence"), "below").otherwise("above")
    return outliers.select(
        "column_name", "value", side.alias("side"), F.col("n").alias("n_values")
    )


def approx_fences(
    values: DataFrame, columns: Sequence[str], accuracy: int = 5_000
) -> DataFrame:
    """Compute approximate quartiles, their fences and the exact count of values outside those fences.

    The rank error is at most ``1 / accuracy``, and the values are never shuffled. A sketch depends on its merge
    order, so the estimates (one row per column) are collected to freeze them before outliers are counted.
    """
    sketch = F.percentile_approx(
        "value", [percent / 100 for percent in QUARTILES.values()], accuracy
    )
    estimates = values.groupBy("column_name").agg(F.count("*"), sketch).collect()
    quartiles = create_small_dataframe(
        values.sparkSession,
        [(name, n_values, *estimate) for name, n_values, estimate in estimates],
        "column_name string, n_values bigint, q1 double, median double, q3 double",
    )
    fences = with_fences(quartiles)
    values_with_fences = values.join(F.broadcast(fences), "column_name")
    outlier_counts = values_with_fences.groupBy("column_name").agg(
        F.count_if(~within_fences()).alias("n_outliers")
    )
    return fill_missing_summaries(
        fences.join(outlier_counts, "column_name"), columns, ["n_values", "n_outliers"]
    )


def trim_outliers_iteratively(counts: DataFrame, by: str) -> DataFrame:
    """Iteratively remove each group's outliers until none remain, and summarize the retained values.

    ``counts`` holds value counts, which are ranked and materialized once. A group's retained values always form a
    contiguous rank range, so each pass only updates one row of bounds per group.

    Returns ``n_values``, ``n_kept``, ``n_passes`` (passes that removed values), ``low``, ``high`` and ``mean``.
    """
    ranked = materialize(with_offsets(counts, by, ["value"], "n"))
    start = F.col("offset")
    end = F.col("offset") + F.col("n")
    bounds = F.min(start).alias("first_kept"), (F.max(end) - F.min(start)).alias(
        "n_kept"
    )
    ranges = materialize(
        ranked.groupBy(by)
        .agg(*bounds)
        .selectExpr("*", "n_kept AS n_values", "0 AS n_passes")
    )

    def get_retained(groups: DataFrame) -> DataFrame:
        return lookup_join(ranked, groups, by, "inner").filter(
            (start - F.col("first_kept")).between(0, F.col("n_kept") - 1)
        )

    n_passes = 0
    while not (active := ranges.filter(F.col("n_passes") == n_passes)).isEmpty():
        quartile_ranks = {
            name: F.col("first_kept") + (F.col("n_kept") - 1) * QUARTILES[name] / 100
            for name in ("q1", "q3")
        }
        quartiles = [
            value_at_rank(rank, end - 1).alias(name)
            for name, rank in quartile_ranks.items()
        ]
        fences = with_fences(
            get_retained(active).groupBy(*ranges.columns).agg(*quartiles)
        )
        removed_any = (F.sum("n") < F.max("n_kept")).cast("int")
        inliers = get_retained(fences).filter(within_fences()).groupBy(by, "n_values")
        trimmed_ranges = inliers.agg(
            *bounds, (removed_any + n_passes).alias("n_passes")
        )
        ranges = materialize(
            ranges.filter(F.col("n_passes") < n_passes).unionByName(trimmed_ranges)
        )
        n_passes += 1
    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    summary_aggs = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        mean.alias("mean"),
    )
    return (
        get_retained(ranges)
        .groupBy(by, "n_values", "n_kept", "n_passes")
        .agg(*summary_aggs)
    )
