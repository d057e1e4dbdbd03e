"""Building blocks for table profiling.

A profile is a long-format table of ``metric``, ``column_name``, ``item`` and ``value``; unused labels are ''.
:func:`overview_metrics` computes aggregate metric expressions together in one pass. The other metric functions
return rows with the same schema, so they can be unioned with its result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martwright.functions.columns import fingerprint
from martwright.functions.numbers import percent_of, sum_or_zero
from martwright.operators.cleaning import nullify_non_finite
from martwright.operators.outliers import boxplots
from martwright.operators.quantiles import column_value_counts


def metric_struct(
    metric: str, value: Column, column_name: Column | str = "", item: Column | str = ""
) -> Column:
    """Build one profile row as a struct. String labels are treated as literals."""
    return F.struct(
        F.lit(metric).alias("metric"),
        F.lit(column_name).alias("column_name"),
        F.lit(item).alias("item"),
        value.cast("double").alias("value"),
    )


def overview_metrics(df: DataFrame, *extra_metrics: Column) -> DataFrame:
    """Compute 'rows', 'columns', 'duplicate_rows', per-column 'nulls' and any ``extra_metrics``.

    Only the duplicate count needs a shuffle, and it shuffles a 128-bit fingerprint instead of each row, regardless
    of row size. Across a trillion rows, the probability of any hash collision is about 1e-15.
    """
    metrics = F.array(
        metric_struct("rows", F.count("*")),
        metric_struct("columns", F.lit(len(df.columns))),
        *[
            metric_struct("nulls", F.count("*") - F.count(name), name)
            for name in df.columns
        ],
        *extra_metrics,
    )
    totals = df.agg(metrics.alias("figures")).select(F.inline("figures"))
    hashes = [
        fingerprint(df.columns, variant).alias(f"half_{variant}")
        for variant in range(2)
    ]
    return totals.union(
        _explode_metrics(
            _count_duplicates(df, *hashes), metric_struct("duplicate_rows", F.col("n"))
        )
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type and non-null count, along with the total row count."""
    column_exprs = [
        f"struct('{name}' AS column_name, {position} AS column_position, '{dtype}' AS data_type, "
        f"count(*) AS n_rows, count(`{name}`) AS n_filled)"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*map(F.expr, column_exprs)).alias("columns")).select(
        F.inline("columns")
    )


def frequency_metrics(df: DataFrame, *columns: str) -> DataFrame:
    """Compute the 'count' metric: the frequency of each non-null value in each of ``columns``."""
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    values = string_df.unpivot([], list(columns), "column_name", "item").filter(
        F.col("item").isNotNull()
    )
    counts = values.groupBy("column_name", "item").count()
    return _explode_metrics(
        counts,
        metric_struct("count", F.col("count"), F.col("column_name"), F.col("item")),
    )


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Compute the 'distinct' metric: the number of distinct values, counting null as a value."""
    count_df = df.select(column).distinct().agg(F.count("*").alias("n"))
    return _explode_metrics(count_df, metric_struct("distinct", F.col("n"), column))


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Compute the 'duplicate_keys' metric: rows beyond the first for each candidate key value, including null."""
    return _explode_metrics(
        _count_duplicates(df, F.col(column)),
        metric_struct("duplicate_keys", F.col("n"), column),
    )


def nulls_by_group(
    df: DataFrame, group: str, columns: Sequence[str], metric: str
) -> DataFrame:
    """Count the nulls in each of ``columns`` per non-null value of ``group``, which is reported as ``item``."""
    null_aggs = [F.count_if(F.col(name).isNull()).alias(name) for name in columns]
    null_counts = df.filter(F.col(group).isNotNull()).groupBy(group).agg(*null_aggs)
    return _explode_metrics(
        null_counts,
        *[metric_struct(metric, F.col(name), name, F.col(group)) for name in columns],
    )


def outlier_metrics(
    df: DataFrame, columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute any of 'outliers', 'lower_fence', 'upper_fence' and 'outlier_percent' (of all rows) per column."""
    n_outliers = F.col("n_below") + F.col("n_above")
    exprs = {
        "outliers": n_outliers,
        "lower_fence": F.col("lower_fence"),
        "upper_fence": F.col("upper_fence"),
        "outlier_percent": percent_of(n_outliers, df.agg(F.count("*")).scalar()),
    }
    stats = boxplots(column_value_counts(df, columns), columns)
    return _explode_metrics(
        stats,
        *[
            metric_struct(metric, exprs[metric], F.col("column_name"))
            for metric in metrics
        ],
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Profile any flat table: overview metrics, each column's type and non-null count, and numeric outliers."""
    cleaned = nullify_non_finite(
        df.toDF(*[name.replace(".", "_") for name in df.columns])
    )
    summary = overview_metrics(
        cleaned,
        *[
            metric_struct("filled", F.count(name), name, dtype)
            for name, dtype in cleaned.dtypes
        ],
    )
    numeric_columns = [
        field.name
        for field in cleaned.schema
        if isinstance(field.dataType, NumericType)
    ]
    if not numeric_columns:
        return summary
    return summary.union(
        outlier_metrics(
            cleaned, numeric_columns, ["outliers", "lower_fence", "upper_fence"]
        )
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count the rows for each combination of columns that are null or NaN together.

    Rows are grouped by boolean flags, and column name lists are built only for the observed combinations. There are
    at most 2^columns of those, which also bounds the size of the unpartitioned window.
    """
    names = sorted(df.columns)
    dtypes = dict(df.dtypes)
    flags = [
        (F.isnull(name) | F.isnan(name) if dtypes[name] == "double" else F.isnull(name))
        for name in names
    ]
    patterns = df.groupBy(
        *[flag.alias(name) for flag, name in zip(flags, names, strict=True)]
    ).count()
    missing_columns = F.array_compact(
        F.array(*[F.when(F.col(name), name) for name in names])
    )
    return patterns.select(
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.size(missing_columns).alias("n_missing"),
        F.col("count").alias("n_rows"),
        percent_of("count", F.sum("count").over(Window.partitionBy())).alias(
            "percent_of_table"
        ),
    )


def _count_duplicates(df: DataFrame, *keys: Column) -> DataFrame:
    return df.groupBy(*keys).count().agg(sum_or_zero(F.col("count") - 1).alias("n"))


def _explode_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
    return df.select(F.inline(F.array(*metrics)))
