"""Approximate aggregations with known error bounds, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import schemas
from martwright.functions.batches import (
    batch_label,
    format_batch_name,
    in_batches,
    parse_batch_date_column,
)
from martwright.functions.missing import coalesce_unknown
from martwright.operators.outliers import approx_fences
from martwright.operators.rows import union_all
from martwright.operators.sketches import (
    approx_cardinalities,
    distinct_sketch,
    frequent_values,
)
from martwright.plans.statistics import MONEY, money_values
from martwright.runtime import cached, path_or_scratch
from martwright.sources.extracts import Source, open_extracts
from martwright.sources.files import Location
from martwright.sources.versions import BatchTable


def approx_outlier_fences(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles and outlier fences for the monetary columns (0.02% rank error), and count the outliers."""
    return approx_fences(money_values(open_extracts(spark, source)), MONEY)


def approx_key_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of every ID column in the five large extracts to identify candidate keys.

    Row and null counts are exact. The estimate has a standard error of 0.8%, and no ID values are shuffled.
    """
    extracts = open_extracts(spark, source)

    def estimate_cardinalities(extract: schemas.Extract) -> DataFrame:
        id_columns = [
            name
            for name, dtype in extract.fields.items()
            if name.endswith("_id") and dtype == "string"
        ]
        return approx_cardinalities(extracts.read(extract), id_columns).select(
            F.lit(extract.name).alias("table_name"), "*"
        )

    return union_all(
        estimate_cardinalities(extract)
        for extract in schemas.EXTRACTS
        if extract.has_deltas
    )


def approx_frequent_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find frequent sellers, products, cities and zip codes: all with at least 1% of the rows, none below 0.5%."""
    extracts = open_extracts(spark, source)
    columns_by_extract = {
        schemas.RAW_ITEMS: ["seller_id", "product_id"],
        schemas.RAW_CUSTOMERS: ["customer_city"],
        schemas.RAW_GEOLOCATION: ["geolocation_zip_code_prefix"],
    }
    # A threshold midway between the 0.5% and 1% guarantees leaves the largest margin for sketch error.
    return union_all(
        frequent_values(extracts.read(extract), columns, 0.0075)
        for extract, columns in columns_by_extract.items()
    )


def approx_buyers_across_deltas(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Estimate the cumulative number of distinct buyers per state as of each batch.

    A single scan stores a sketch for each new batch and state. Running totals use only the stored sketches.
    For earlier batches, only the date column is read to count rows; sketches are rebuilt if the count has changed.
    """
    customers = open_extracts(spark, source).read(schemas.RAW_CUSTOMERS)
    sketch_schema = {"customer_state": "string", "n_rows": "bigint", "sketch": "binary"}
    sketches = BatchTable(
        Location(spark, path_or_scratch(spark, location, "buyers")), sketch_schema
    )
    batch_counts = customers.groupBy(schemas.DELTA_DATE).count().collect()
    stored_counts = sketches.notes()
    pending_batches = {
        batch_date: str(n_rows)
        for batch_date, n_rows in batch_counts
        if stored_counts.get(format_batch_name(batch_date)) != str(n_rows)
    }

    buyers = customers.filter(
        in_batches(pending_batches) & F.isnotnull("customer_unique_id")
    )
    grouped = buyers.groupBy(
        batch_label().alias("batch"),
        coalesce_unknown("customer_state").alias("customer_state"),
    )
    new_sketches = grouped.agg(
        F.count("*").alias("n_rows"),
        distinct_sketch("customer_unique_id").alias("sketch"),
    )
    with cached(new_sketches):
        for batch_date, n_rows in pending_batches.items():
            sketches.write(
                format_batch_name(batch_date),
                new_sketches.filter(
                    F.col("batch") == format_batch_name(batch_date)
                ).hint("rebalance"),
                n_rows,
            )

    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("customer_state").orderBy(parse_batch_date_column("batch"))
    )
    buyers = F.hll_sketch_estimate(cumulative_sketch).alias("approx_buyers")
    return sketches.read().select("batch", "customer_state", "n_rows", buyers)
