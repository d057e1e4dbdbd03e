"""Change history for records resent in later batches, which the insert-only warehouse does not track.

An order's or customer's version in a batch is its last row in that batch. Rows are deduplicated to these versions
first, so each window partition has one row per batch regardless of how often an ID is duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.missing import coalesce_unknown
from martwright.operators.rows import keep_last
from martwright.schemas import DELTA_DATE, POSITION, RAW_CUSTOMERS, RAW_ORDERS
from martwright.sources.extracts import Source, open_extracts


def order_status_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders resent in each delta, grouped by previous and current status."""
    orders = (
        open_extracts(spark, source)
        .read(RAW_ORDERS)
        .withColumn("to_status", coalesce_unknown("order_status"))
    )
    previous_status = F.lag("to_status").over(
        Window.partitionBy("order_id").orderBy(DELTA_DATE)
    )
    transitions = (
        _latest_version_per_batch(orders, "order_id", "to_status")
        .withColumn("from_status", previous_status)
        .dropna(subset="from_status")
    )
    return transitions.groupBy(DELTA_DATE, "from_status", "to_status").agg(
        F.count("*").alias("n_orders")
    )


def customer_address_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each customer's zip code.

    ``valid_from`` is null for the initial extract. ``valid_until`` is exclusive, and null for the current zip code.
    """
    customers = (
        open_extracts(spark, source)
        .read(RAW_CUSTOMERS)
        .withColumnRenamed("customer_zip_code_prefix", "zip_code")
    )
    customer_window = Window.partitionBy("customer_id").orderBy(DELTA_DATE)
    version = F.row_number().over(customer_window)
    is_new = (version == 1) | ~F.col("zip_code").eqNullSafe(
        F.lag("zip_code").over(customer_window)
    )
    zip_changes = (
        _latest_version_per_batch(customers, "customer_id", "zip_code")
        .withColumn("is_new", is_new)
        .filter("is_new")
    )
    return zip_changes.select(
        "customer_id",
        version.alias("version"),
        "zip_code",
        F.col(DELTA_DATE).alias("valid_from"),
        F.lead(DELTA_DATE).over(customer_window).alias("valid_until"),
    )


def _latest_version_per_batch(
    rows: DataFrame, key: str, value_column: str
) -> DataFrame:
    return keep_last(
        rows.filter(F.col(key).isNotNull()).select(
            POSITION, key, DELTA_DATE, value_column
        ),
        key,
        DELTA_DATE,
    )
