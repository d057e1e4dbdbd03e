"""Exact statistics of the raw extracts: quantiles, outliers and distributions. NaN and infinities count as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.batches import batch_label
from martwright.functions.missing import coalesce_unknown
from martwright.functions.numbers import finite, percent_of, whole_cents
from martwright.functions.times import MICROS_PER_SECOND
from martwright.operators.cleaning import nullify_non_finite, parse_timestamps
from martwright.operators.distributions import (
    drift_from_initial,
    histogram,
    kernel_density,
)
from martwright.operators.outliers import (
    boxplots,
    flag_outliers,
    outlier_values,
    trim_outliers_iteratively,
)
from martwright.operators.quantiles import (
    unpivot_numeric_columns,
    exact_quantiles,
    fill_missing_summaries,
    value_counts,
)
from martwright.operators.rows import union_all
from martwright.operators.timeline import duration_statistics, stage_durations
from martwright.schemas import (
    DELTA_DATE,
    MILESTONES,
    POSITION,
    PRODUCT_MEASURES,
    RAW_CUSTOMERS,
    RAW_ITEMS,
    RAW_ORDERS,
    RAW_PAYMENTS,
    RAW_PRODUCTS,
    RAW_REVIEWS,
    STAGES,
)
from martwright.sources.extracts import Extracts, Source, open_extracts
from martwright.warehouse.cleaning import normalized_payment_type

FREIGHT_THRESHOLDS = (100, 300, 400)
PRODUCT_FIGURES = ("product_photos_qty", *PRODUCT_MEASURES)
MONEY = ("price", "freight_value", "payment_value")

_NEGLIGIBLE_DENSITY = 1e-12


def money_values(extracts: Extracts) -> DataFrame:
    """Unpivot prices, freight values and payments into ``column_name`` and ``value`` rows."""
    items = unpivot_numeric_columns(
        extracts.read(RAW_ITEMS), ["price", "freight_value"]
    )
    return items.union(
        unpivot_numeric_columns(extracts.read(RAW_PAYMENTS), ["payment_value"])
    )


def exact_money_quantiles(
    spark: SparkSession,
    source: Source,
    percents: tuple[int, ...] = (0, 1, 25, 50, 75, 99, 100),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of prices, freight and payments."""
    counts = value_counts(money_values(open_extracts(spark, source)), ["column_name"])
    percentiles = {f"p{percent}": percent for percent in percents}
    wide_df = fill_missing_summaries(
        exact_quantiles(counts, ["column_name"], percentiles), MONEY, ["n_values"]
    )
    structs = [
        F.expr(f"struct({percent} AS percent, {name} AS quantile)")
        for name, percent in percentiles.items()
    ]
    return wide_df.select("*", F.inline(F.array(*structs))).select(
        "column_name", "percent", "n_values", "quantile"
    )


def boxplot_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics for numeric product attributes, prices, freight and payments.

    A whisker is the most extreme value within 1.5 interquartile ranges (IQR) of its quartile. ``n_below`` and
    ``n_above`` count the values outside the whiskers.
    """
    summaries = boxplots(
        _boxplot_value_counts(open_extracts(spark, source)), PRODUCT_FIGURES + MONEY
    )
    return summaries.drop("lower_fence", "upper_fence")


def boxplot_outlier_points(spark: SparkSession, source: Source) -> DataFrame:
    """List the values outside the whiskers of :func:`boxplot_summaries`, each with its side and frequency."""
    return outlier_values(_boxplot_value_counts(open_extracts(spark, source)))


def flag_product_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Flag products whose weight or dimensions are outliers. Large products are valid data, so no rows are dropped."""
    flag_names = ("weight_outlier", "length_outlier", "height_outlier", "width_outlier")
    flags = dict(zip(flag_names, PRODUCT_MEASURES, strict=True))
    return flag_outliers(open_extracts(spark, source).read(RAW_PRODUCTS), flags).select(
        POSITION, "product_id", *flags
    )


def high_freight_items(spark: SparkSession, source: Source) -> DataFrame:
    """List items whose freight exceeds 100, with the highest threshold exceeded and freight as a share of price."""
    freight = F.col("freight_value")
    # Filter on the raw column to allow Parquet predicate pushdown. NaN passes, but is nulled and dropped below.
    candidates = (
        open_extracts(spark, source)
        .read(RAW_ITEMS)
        .filter(freight > min(FREIGHT_THRESHOLDS))
    )
    threshold = F.greatest(
        *[F.when(freight > limit, limit) for limit in FREIGHT_THRESHOLDS]
    )
    return (
        nullify_non_finite(
            candidates.select(
                POSITION, "order_id", "product_id", "seller_id", "price", freight
            )
        )
        .filter(freight.isNotNull())
        .withColumns(
            {"threshold": threshold, "freight_percent": percent_of(freight, "price")}
        )
    )


def freight_histogram(
    spark: SparkSession, source: Source, n_bins: int = 100
) -> DataFrame:
    """Count freight values in equal-width bins."""
    return histogram(
        open_extracts(spark, source).read(RAW_ITEMS), "freight_value", n_bins
    )


def freight_density(
    spark: SparkSession, source: Source, n_points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of freight values."""
    kde = kernel_density(
        open_extracts(spark, source).read(RAW_ITEMS), "freight_value", n_points
    )
    density = F.when(F.col("density") < _NEGLIGIBLE_DENSITY, 0.0).otherwise(
        F.col("density")
    )
    return kde.withColumnRenamed("value", "freight").withColumn("density", density)


def stage_duration_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute IQR fences on whole-day durations, and the mean duration within them, per batch and delivery stage.

    Order loads use these typical durations to repair timestamps; here they are computed from unrepaired timestamps.
    """
    orders = parse_timestamps(open_extracts(spark, source).read(RAW_ORDERS), MILESTONES)
    durations = stage_durations(
        orders.withColumn("batch", batch_label()), STAGES, "batch"
    )
    with_micros = durations.withColumn("micros", F.col("seconds") * MICROS_PER_SECOND)
    return duration_statistics(with_micros, ["batch", "stage"]).select(
        "batch",
        "stage",
        "n_rows",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        (F.col("n_rows") - F.col("n_usual")).alias("n_outliers"),
        (
            F.col("usual_micros").cast("double") / F.col("n_usual") / MICROS_PER_SECOND
        ).alias("mean_seconds"),
    )


def trim_outliers_until_stable(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the range and mean in cents for each payment type, iteratively removing outliers until none remain.

    Removing outliers narrows the IQR and exposes new ones, so a single pass leaves the mean of a long-tailed
    distribution too high.
    """
    payments = open_extracts(spark, source).read(RAW_PAYMENTS)
    payment_type = coalesce_unknown(normalized_payment_type())
    cents = finite(whole_cents("payment_value"))
    amounts = payments.select(payment_type.alias("payment_type"), cents.alias("value"))
    trimmed = trim_outliers_iteratively(
        value_counts(amounts, ["payment_type"]), "payment_type"
    )
    return trimmed.toDF(
        "payment_type",
        "n_values",
        "n_kept",
        "n_rounds",
        "min_cents",
        "max_cents",
        "mean_cents",
    )


def delta_drift_report(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each delta's drift from the initial extract in order status, review score and customer state.

    ``distance`` is the total variation distance, from 0 (identical distributions) to 1 (no values in common). A spike
    or previously unseen values suggest a change in the source system.
    """
    extracts = open_extracts(spark, source)
    monitored_columns = {
        "order_status": RAW_ORDERS,
        "review_score": RAW_REVIEWS,
        "customer_state": RAW_CUSTOMERS,
    }
    values = union_all(
        extracts.read(extract).selectExpr(
            f"'{name}' AS column_name", DELTA_DATE, f"CAST({name} AS string) AS value"
        )
        for name, extract in monitored_columns.items()
    )
    return drift_from_initial(values)


def _boxplot_value_counts(extracts: Extracts) -> DataFrame:
    values = unpivot_numeric_columns(
        extracts.read(RAW_PRODUCTS), PRODUCT_FIGURES
    ).union(money_values(extracts))
    return value_counts(values, ["column_name"])
