"""Data quality checks on the raw extracts: key constraints, timestamps and missing values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import schemas
from martwright.functions.batches import INITIAL, batch_label, batch_rank, rank_day
from martwright.functions.columns import any_of
from martwright.functions.numbers import finite, percent_of
from martwright.functions.times import is_out_of_order, parse_time
from martwright.operators.cleaning import (
    has_invalid_timestamp,
    invalid_times,
    normalize_missing,
    parse_timestamps,
)
from martwright.operators.integrity import (
    ForeignKey,
    accepted,
    foreign_key_violations,
    primary_key_violations,
)
from martwright.operators.joins import distinct_keys, flag_existing_keys, lookup_join
from martwright.operators.profiling import missing_patterns
from martwright.operators.quantiles import exact_quantiles
from martwright.operators.rows import union_all
from martwright.runtime import run_concurrently, path_or_scratch, materialize
from martwright.schemas import (
    APPROVAL,
    CARRIER,
    DELIVERY,
    MILESTONES,
    POSITION,
    RAW_CATEGORIES,
    RAW_CLOSED_DEALS,
    RAW_CUSTOMERS,
    RAW_GEOLOCATION,
    RAW_ORDERS,
    RAW_PRODUCTS,
    RAW_SELLERS,
    RAW_STATES,
    Extract,
)
from martwright.sources.extracts import Source, open_extracts
from martwright.sources.files import Location
from martwright.sources.versions import write_version
from martwright.warehouse import cleaning, views

_RAW_PRIMARY_KEYS = {
    RAW_ORDERS: "order_id",
    RAW_CUSTOMERS: "customer_id",
    RAW_SELLERS: "seller_id",
    RAW_PRODUCTS: "product_id",
    RAW_CATEGORIES: "product_category_name_english",
}

_RAW_FOREIGN_KEYS = (
    ForeignKey(
        "raw_sellers",
        "seller_zip_code_prefix",
        "raw_geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey("raw_closed_deals", "seller_id", "raw_sellers", "seller_id"),
    ForeignKey(
        "raw_customers",
        "customer_zip_code_prefix",
        "raw_geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ForeignKey("raw_reviews", "order_id", "raw_orders", "order_id"),
    ForeignKey(
        "raw_products",
        "product_category_name",
        "raw_categories",
        "product_category_name",
    ),
    ForeignKey("raw_payments", "order_id", "raw_orders", "order_id"),
    ForeignKey("raw_items", "order_id", "raw_orders", "order_id"),
    ForeignKey("raw_items", "product_id", "raw_products", "product_id"),
    ForeignKey("raw_items", "seller_id", "raw_sellers", "seller_id"),
)


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List null and duplicate primary keys within each batch. A key resent in another batch is not a violation."""
    extracts = open_extracts(spark, source)

    def find_violations(extract: Extract, key: str) -> DataFrame:
        batch = batch_label() if extract.has_deltas else F.lit(INITIAL)
        df = extracts.read(extract).select(
            batch.alias("batch"), POSITION, *extract.fields
        )
        return _with_table_name(
            extract, primary_key_violations(df, key, within=["batch"])
        )

    return union_all(
        find_violations(extract, key) for extract, key in _RAW_PRIMARY_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw rows that would violate each of the warehouse's ten foreign keys.

    Returns one row per foreign key. Null keys pass, and parent rows are matched across all batches, so only violations
    that no load order could resolve are counted.
    """
    extracts = open_extracts(spark, source)
    tables = {
        extract.name: extracts.read(extract)
        for extract in schemas.EXTRACTS
        if extract.ordered
    }
    return foreign_key_violations(tables, _RAW_FOREIGN_KEYS)


def orders_without_customer(spark: SparkSession, source: Source) -> DataFrame:
    """List order rows with no customer as of their batch, as 'null_key', 'late' (with the arrival date) or 'unknown'.

    A customer is available from the first batch they appear in. Late-arriving customers matter most, because the
    warehouse keeps their stub record permanently.
    """
    extracts = open_extracts(spark, source)
    arrivals = (
        extracts.read(RAW_CUSTOMERS)
        .groupBy("customer_id")
        .agg(F.min(batch_rank()).alias("arrival"))
    )
    orders = lookup_join(extracts.read(RAW_ORDERS), arrivals, "customer_id")
    is_unmatched = F.col("arrival").isNull()
    reason = (
        F.when(F.col("customer_id").isNull(), "null_key")
        .when(is_unmatched, "unknown")
        .otherwise("late")
    )
    return orders.filter(is_unmatched | (F.col("arrival") > batch_rank())).select(
        POSITION,
        "order_id",
        "customer_id",
        reason.alias("reason"),
        rank_day("arrival").alias("customer_date"),
    )


def lookup_loss_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the states, zip codes and categories that fail lookup during cleaning, and the rows dropped for each."""
    extracts = open_extracts(spark, source)
    states = extracts.read(RAW_STATES)
    category_col = "product_category_name"
    points = cleaning.with_state_names(
        cleaning.geolocation_points(extracts.read(RAW_GEOLOCATION)), states
    )
    zip_codes = distinct_keys(points, "zip_code")
    categories = cleaning.clean_categories(extracts.read(RAW_CATEGORIES))
    translations = categories.dropna(subset="product_category_name_english")

    def count_unmatched(
        extract: Extract, column: str, lookup_keys: DataFrame
    ) -> DataFrame:
        df = extracts.read(extract)
        key_counts = flag_existing_keys(
            df.groupBy(column).count(), lookup_keys.toDF(column), column, "known"
        )
        return key_counts.filter("NOT known").select(
            F.lit(extract.name).alias("table_name"),
            F.coalesce(F.col(column).cast("string"), F.lit("")).alias("lookup_value"),
            F.isnull(column).alias("is_null"),
            F.col("count").alias("n_rows"),
            percent_of("count", df.agg(F.count("*")).scalar()).alias(
                "percent_of_table"
            ),
        )

    return union_all(
        [
            count_unmatched(
                RAW_GEOLOCATION, "geolocation_state", states.select("sigla")
            ),
            count_unmatched(RAW_CUSTOMERS, "customer_zip_code_prefix", zip_codes),
            count_unmatched(RAW_SELLERS, "seller_zip_code_prefix", zip_codes),
            # Products with a null category get the default category, so they are not dropped.
            count_unmatched(
                RAW_PRODUCTS, category_col, distinct_keys(translations, category_col)
            ).filter("NOT is_null"),
        ]
    )


def quarantine_bad_timestamps(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Split each extract with timestamp columns into staged and quarantined rows, and return the invalid values.

    Rows whose timestamps are all valid or missing are parsed and written to ``staged/<extract>``. The rest are written
    unchanged to ``quarantine/<extract>``.
    """
    extracts = open_extracts(spark, source)
    root = Location(spark, path_or_scratch(spark, location, "staging"))
    timestamp_extracts = [extract for extract in schemas.EXTRACTS if extract.times]

    def write_quarantined(extract: Extract) -> DataFrame:
        # Rebalance to avoid small files: otherwise each scan task would write a file with only a few rows.
        invalid_df = (
            extracts.read(extract)
            .filter(has_invalid_timestamp(extract.times))
            .hint("rebalance")
        )
        version_dir = write_version(
            root / "quarantine" / extract.name, invalid_df.write.parquet
        )
        return _with_table_name(
            extract,
            invalid_times(
                spark.read.schema(invalid_df.schema).parquet(version_dir.uri),
                extract.times,
            ),
        )

    def write_staged(extract: Extract) -> None:
        valid_df = parse_timestamps(
            extracts.read(extract).filter(~has_invalid_timestamp(extract.times)),
            extract.times,
        )
        write_version(root / "staged" / extract.name, valid_df.write.parquet)

    results = run_concurrently(
        spark,
        [
            partial(write, extract)
            for write in (write_quarantined, write_staged)
            for extract in timestamp_extracts
        ],
    )
    return union_all(results[: len(timestamp_extracts)])


def timeline_repair_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the initial orders' milestones that the load repairs or imputes, and whether the result is chronological.

    Returns one row per changed timestamp. ``still_out_of_order`` applies to the whole order, because an imputed
    milestone can fall after the next one.
    """
    repairable_cols = MILESTONES[1:]
    parsed = parse_timestamps(
        open_extracts(spark, source).initial(RAW_ORDERS), MILESTONES
    )
    repaired = cleaning.repair_orders(
        parsed.withColumn("old", F.struct(*repairable_cols))
    )
    change_structs = [
        F.expr(
            f"struct('{name}' AS column_name, old.{name} AS old_value, {name} AS new_value)"
        )
        for name in repairable_cols
    ]
    unpivoted = repaired.select(
        "*",
        is_out_of_order(MILESTONES).alias("unsolved"),
        F.inline(F.array(*change_structs)),
    )
    return unpivoted.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        POSITION,
        "column_name",
        "order_id",
        F.when(F.col("old_value").isNull(), "filled")
        .otherwise("repaired")
        .alias("action"),
        "old_value",
        "new_value",
        F.col("unsolved").alias("still_out_of_order"),
    )


def orders_missing_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """List the order rows without a valid approval, carrier or delivery timestamp, with their status."""
    milestones = {
        "no_approval": APPROVAL,
        "no_carrier": CARRIER,
        "no_delivery": DELIVERY,
    }
    flags = [
        parse_time(column).isNull().alias(flag) for flag, column in milestones.items()
    ]
    orders = (
        open_extracts(spark, source)
        .read(RAW_ORDERS)
        .select(POSITION, "order_id", "order_status", *flags)
    )
    return orders.filter(any_of(map(F.col, milestones)))


def products_missing_details(spark: SparkSession, source: Source) -> DataFrame:
    """List the product rows missing a category or a measurement, which the load imputes with a default or a median."""
    has_missing_measure = any_of(
        finite(name).isNull() for name in schemas.PRODUCT_MEASURES
    )
    flags = F.isnull("product_category_name").alias(
        "no_category"
    ), has_missing_measure.alias("no_measure")
    products = (
        open_extracts(spark, source)
        .read(RAW_PRODUCTS)
        .select(POSITION, "product_id", *flags)
    )
    return products.filter("no_category OR no_measure")


def product_fill_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count imputed values per category and measurement, and compare the global median used to the category median."""
    extracts = open_extracts(spark, source)
    group_cols = ["category", "column_name"]
    products = accepted(
        cleaning.translate_products(
            extracts.read(RAW_PRODUCTS), views.categories(extracts)
        )
    )
    category = F.col("product_category_name_english").alias("category")
    unpivoted = products.unpivot(
        [category], list(schemas.PRODUCT_MEASURES), "column_name", "value"
    )
    value_counts = materialize(
        unpivoted.groupBy(*group_cols, "value").agg(F.count("*").alias("n"))
    )

    non_null_counts = value_counts.filter("value IS NOT NULL")
    global_counts = non_null_counts.groupBy("column_name", "value").agg(
        F.sum("n").alias("n")
    )
    global_medians = exact_quantiles(
        global_counts, ["column_name"], {"filled_with": 50}
    ).drop("n_values")
    category_medians = exact_quantiles(
        non_null_counts, group_cols, {"category_median": 50}
    )
    null_counts = (
        value_counts.filter("value IS NULL")
        .join(global_medians, "column_name", "left")
        .join(category_medians, group_cols, "left")
    )
    return null_counts.selectExpr(
        *group_cols,
        "n AS n_missing",
        "ifnull(n_values, 0) AS n_known",
        "filled_with",
        "category_median",
    )


def normalize_missing_markers(spark: SparkSession, source: Source) -> DataFrame:
    """Replace missing-value markers in the closed deals with null, and count the replacements in each row."""
    return normalize_missing(
        open_extracts(spark, source).read(RAW_CLOSED_DEALS), count_as="n_changed"
    )


def missing_value_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Find the combinations of columns that are missing together in products, deals and orders.

    Each pattern is reported with its row count and percentage of the table. Columns that are only ever missing together
    suggest a single upstream defect.
    """
    extracts = open_extracts(spark, source)
    selected_extracts = (RAW_PRODUCTS, RAW_CLOSED_DEALS, RAW_ORDERS)
    return union_all(
        _with_table_name(extract, missing_patterns(extracts.fields(extract)))
        for extract in selected_extracts
    )


def preview_orders(spark: SparkSession, source: Source, n_rows: int = 2) -> DataFrame:
    """Return the first ``n_rows`` rows of each batch of orders, in file order."""
    columns = (
        "batch",
        "row_no",
        POSITION,
        "order_id",
        "customer_id",
        "order_status",
        schemas.PURCHASE,
    )
    return open_extracts(spark, source).preview(RAW_ORDERS, n_rows).select(*columns)


def _with_table_name(extract: Extract, df: DataFrame) -> DataFrame:
    return df.select(F.lit(extract.name).alias("table_name"), "*")
