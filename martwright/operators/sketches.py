"""Approximate statistics from mergeable sketches, for columns whose exact frequency table would be too large."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% in about 8 kB.
_HLL_LG_CONFIG_K = 14
# Tracking this many items per top-k item keeps the count error below a tenth of the reporting threshold.
_TRACKED_ITEMS_FACTOR = 40


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )


def approx_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in one scan."""

    def summarize_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
            F.least(F.hll_sketch_estimate(distinct_sketch(name)), F.count(name)).alias(
                "approx_distinct"
            ),
        )

    return df.agg(F.array(*map(summarize_column, columns)).alias("summaries")).select(
        F.inline("summaries")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the values (as strings) in roughly ``min_support`` or more of each column's non-null rows, in one scan."""
    k = math.ceil(1 / min_support)
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    values = string_df.unpivot([], list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    top_k = F.expr(f"approx_top_k(value, {k}, {k * _TRACKED_ITEMS_FACTOR})")
    summaries = values.groupBy("column_name").agg(
        top_k.alias("top"), F.count("*").alias("n_values")
    )
    candidates = summaries.selectExpr(
        "column_name", "inline(top) AS (value, approx_count)", "n_values"
    )
    return candidates.filter(F.col("approx_count") >= min_support * F.col("n_values"))
