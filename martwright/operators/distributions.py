"""Column distributions: histograms, kernel density estimates and drift between batches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.batches import batch_rank, rank_day
from martwright.functions.numbers import finite, safe_unit
from martwright.operators.quantiles import value_counts
from martwright.runtime import materialize, create_small_dataframe
from martwright.schemas import DELTA_DATE

# Beyond this many bandwidths a Gaussian kernel is exactly 0 in double precision.
_KERNEL_CUTOFF = 39


def histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Count the finite values in equal-width bins from the minimum to the maximum, including empty bins.

    The maximum falls in the last bin. A constant column has one bin, and an empty column has none.
    """
    values = _finite_values(df, column)
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    if min_value == max_value:
        n_bins, min_value, value_range, bin_index = (
            int(min_value is not None),
            min_value or 0.0,
            0.0,
            F.lit(0),
        )
    else:
        value_range = max_value - min_value
        bin_index = F.least(
            F.floor(n_bins * (F.col("value") - min_value) / value_range),
            F.lit(n_bins - 1),
        )
    bins = _sum_per_bin(
        values.select(bin_index.alias("slot"), F.lit(1).alias("amount")), n_bins
    )

    def get_bin_edge(index: Column) -> Column:
        return min_value + index * value_range / max(n_bins, 1)

    return bins.select(
        F.col("slot").cast("int").alias("bin"),
        get_bin_edge(F.col("slot")).alias("bin_start"),
        get_bin_edge(F.col("slot") + 1).alias("bin_end"),
        F.col("amount").alias("n_values"),
    )


def kernel_density(df: DataFrame, column: str, n_points: int) -> DataFrame:
    """Estimate the Gaussian kernel density, with Scott's bandwidth, at evenly spaced points across the finite values.

    Each distinct value is evaluated once, and only at the points within the kernel cutoff. The result is empty
    if there are fewer than two distinct values.
    """
    values = _finite_values(df, column)
    n, min_value, max_value = values.agg(
        F.count("*"), F.min("value"), F.max("value")
    ).first()
    if min_value == max_value:
        return create_small_dataframe(
            df.sparkSession,
            [],
            "point int, value double, density double, bandwidth double",
        )
    scale = safe_unit(max(-min_value, max_value))
    values = values.withColumn("value", F.col("value") / scale)
    min_value = min_value / scale
    max_value = max_value / scale
    bandwidth = values.agg(F.stddev("value")).first()[0] * n ** (-1 / 5)
    step = (max_value - min_value) / (n_points - 1)
    grid_point = min_value + F.col("slot") * (max_value - min_value) / (n_points - 1)

    grid_index = F.floor((F.col("value") - min_value) / step)
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step) + 1
    support_indices = F.sequence(
        F.greatest(grid_index - radius, F.lit(0)),
        F.least(grid_index + radius, F.lit(n_points - 1)),
    )
    weight = F.col("n") * F.exp(-(((grid_point - F.col("value")) / bandwidth) ** 2) / 2)
    kernel_weights = (
        value_counts(values, [])
        .withColumn("slot", F.explode(support_indices))
        .select("slot", weight.alias("amount"))
    )
    return _sum_per_bin(kernel_weights, n_points).select(
        F.col("slot").cast("int").alias("point"),
        (grid_point * scale).alias("value"),
        (F.col("amount") / (n * bandwidth * math.sqrt(2 * math.pi)) / scale).alias(
            "density"
        ),
        F.lit(bandwidth * scale).alias("bandwidth"),
    )


def drift_from_initial(values: DataFrame) -> DataFrame:
    """Compare each delta with the initial extract, given rows of ``column_name``, ``delta_date`` and ``value``.

    Returns the delta's row count, its number of distinct values absent from the initial extract, and the total
    variation distance. That distance, half the sum of absolute differences in relative frequency, equals one minus
    the summed overlap. Values absent from a delta have no overlap, so deltas need not be paired with all initial values.
    """
    # Wrap the value in a struct to make the join below null-safe.
    keys = "column_name", batch_rank().alias("rank"), F.struct("value").alias("value")
    counts = materialize(
        values.groupBy("column_name", DELTA_DATE, "value")
        .count()
        .select(*keys, "count")
    )
    is_initial = rank_day("rank").isNull()
    batch_sizes = counts.groupBy("column_name", "rank").agg(
        F.sum("count").alias("n_rows")
    )
    batch_stats = batch_sizes.withColumn(
        "has_initial", F.bool_or(is_initial).over(Window.partitionBy("column_name"))
    )
    # Safe to broadcast: batch_stats has one row per column and day, regardless of data volume.
    frequencies = counts.join(
        F.broadcast(batch_stats), ["column_name", "rank"]
    ).selectExpr("*", "count / n_rows AS share")

    baseline_df = frequencies.filter(is_initial).selectExpr(
        "column_name", "value", "share AS initial_share"
    )
    joined_df = frequencies.filter(~is_initial).join(
        baseline_df, ["column_name", "value"], "left"
    )
    overlap = F.sum(F.least("share", F.coalesce("initial_share", F.lit(0.0))))
    return joined_df.groupBy(
        "column_name", rank_day("rank").alias(DELTA_DATE), "n_rows"
    ).agg(
        F.count_if(F.col("initial_share").isNull()).alias("n_new_values"),
        F.when(F.bool_or("has_initial"), F.greatest(1 - overlap, F.lit(0.0))).alias(
            "distance"
        ),
    )


def _finite_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(finite(F.col(column).cast("double")).alias("value")).filter(
        F.col("value").isNotNull()
    )


def _sum_per_bin(df: DataFrame, n_bins: int) -> DataFrame:
    """Sum ``amount`` for every bin index (``slot``) below ``n_bins``, filling empty bins with 0."""
    empty_bins = df.sparkSession.range(n_bins, numPartitions=1).selectExpr(
        "id AS slot", "0 AS amount"
    )
    return (
        df.unionByName(empty_bins).groupBy("slot").agg(F.sum("amount").alias("amount"))
    )
