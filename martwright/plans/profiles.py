"""Data profiles of the raw extracts, used to inform the cleaning rules.

A profile is a long-format table of ``metric``, ``column_name``, ``item`` and ``value``, and starts with row,
column, duplicate row and null counts. All batches are included, and strings are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import schemas
from martwright.functions.numbers import percent_of, two_decimals
from martwright.operators.cleaning import nullify_non_finite, parse_timestamps
from martwright.operators.profiling import (
    describe_columns,
    distinct_count,
    duplicate_keys,
    metric_struct,
    frequency_metrics,
    nulls_by_group,
    outlier_metrics,
    overview_metrics,
)
from martwright.operators.rows import union_all
from martwright.plans.statistics import FREIGHT_THRESHOLDS, PRODUCT_FIGURES
from martwright.sources.extracts import Source, open_extracts


def describe_extracts(spark: SparkSession, source: Source) -> DataFrame:
    """List every field of every extract with its data type and non-null count."""
    return union_all(
        describe_columns(_read_extract_fields(spark, source, extract)).select(
            F.lit(extract.name).alias("table_name"), "*"
        )
        for extract in schemas.EXTRACTS
    )


def profile_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the category translations for missing values and duplicate rows."""
    return overview_metrics(_read_extract_fields(spark, source, schemas.RAW_CATEGORIES))


def profile_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Profile customers, including duplicate counts for both candidate keys and customer counts per city."""
    customers = _read_extract_fields(spark, source, schemas.RAW_CUSTOMERS)
    duplicate_counts = [
        duplicate_keys(customers, key) for key in ("customer_id", "customer_unique_id")
    ]
    return union_all(
        [
            overview_metrics(customers),
            *duplicate_counts,
            frequency_metrics(customers, "customer_city"),
        ]
    )


def profile_products(spark: SparkSession, source: Source) -> DataFrame:
    """Profile products, including IQR fences and outlier counts for photo count, weight and dimensions."""
    products = _read_extract_fields(spark, source, schemas.RAW_PRODUCTS)
    outliers = outlier_metrics(
        products, PRODUCT_FIGURES, ["outliers", "lower_fence", "upper_fence"]
    )
    return union_all([overview_metrics(products), outliers])


def profile_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Profile sellers, including each column's data type and non-null count, and the distinct city count."""
    sellers = _read_extract_fields(spark, source, schemas.RAW_SELLERS)
    non_null_counts = [
        metric_struct("filled", F.count(name), name, dtype)
        for name, dtype in sellers.dtypes
    ]
    return union_all(
        [
            overview_metrics(sellers, *non_null_counts),
            distinct_count(sellers, "seller_city"),
        ]
    )


def profile_closed_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Profile closed deals, including distinct counts and frequencies for categorical columns and declared revenue."""
    deals = _read_extract_fields(spark, source, schemas.RAW_CLOSED_DEALS)
    revenue = two_decimals("declared_monthly_revenue").alias("declared_monthly_revenue")
    categoricals = deals.select(
        "business_segment", "lead_type", "lead_behaviour_profile", revenue
    )
    distinct_counts = [
        distinct_count(categoricals, name) for name in categoricals.columns
    ]
    return union_all(
        [
            overview_metrics(deals),
            *distinct_counts,
            frequency_metrics(categoricals, *categoricals.columns),
        ]
    )


def profile_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Profile orders, including order counts and missing milestone timestamps per status."""
    orders = _read_extract_fields(spark, source, schemas.RAW_ORDERS)
    milestones = schemas.MILESTONES[1:]
    null_counts = nulls_by_group(
        parse_timestamps(orders, milestones),
        "order_status",
        milestones,
        "missing_by_status",
    )
    return union_all(
        [
            overview_metrics(orders),
            frequency_metrics(orders, "order_status"),
            null_counts,
        ]
    )


def profile_items(spark: SparkSession, source: Source) -> DataFrame:
    """Profile order items, including item number frequencies, maximum freight and counts above freight thresholds."""
    items = _read_extract_fields(spark, source, schemas.RAW_ITEMS)
    freight_col = "freight_value"
    threshold_counts = [
        metric_struct(
            "above",
            F.count_if(F.col(freight_col) > threshold),
            freight_col,
            str(threshold),
        )
        for threshold in FREIGHT_THRESHOLDS
    ]
    summary = overview_metrics(
        items, metric_struct("max", F.max(freight_col), freight_col), *threshold_counts
    )
    return union_all([summary, frequency_metrics(items, "order_item_id")])


def profile_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Profile payments, including instalment and sequence frequencies and the outlier rate of payment amounts."""
    payments = _read_extract_fields(spark, source, schemas.RAW_PAYMENTS)
    outliers = outlier_metrics(
        payments, ["payment_value"], ["outliers", "outlier_percent"]
    )
    value_counts = frequency_metrics(
        payments, "payment_installments", "payment_sequential"
    )
    return union_all([overview_metrics(payments), value_counts, outliers])


def profile_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Profile reviews, including each column's null percentage and the score distribution."""
    reviews = _read_extract_fields(spark, source, schemas.RAW_REVIEWS)
    null_counts = {name: F.count_if(F.isnull(name)) for name in reviews.columns}
    null_percents = [
        metric_struct("null_percent", percent_of(n_null, F.count("*")), name)
        for name, n_null in null_counts.items()
    ]
    return union_all(
        [
            overview_metrics(reviews, *null_percents),
            frequency_metrics(reviews, "review_score"),
        ]
    )


def profile_geolocation(spark: SparkSession, source: Source) -> DataFrame:
    """Profile geolocation points, including the distinct zip code count and point counts per state."""
    points = _read_extract_fields(spark, source, schemas.RAW_GEOLOCATION)
    zip_code_count = distinct_count(points, "geolocation_zip_code_prefix")
    return union_all(
        [
            overview_metrics(points),
            zip_code_count,
            frequency_metrics(points, "geolocation_state"),
        ]
    )


def _read_extract_fields(
    spark: SparkSession, source: Source, extract: schemas.Extract
) -> DataFrame:
    return nullify_non_finite(open_extracts(spark, source).fields(extract))
