"""Denormalized sales mart with one row per order item, so dashboards need no joins."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import calendar_days_between
from martwright.operators.joins import distinct_keys, lookup_join
from martwright.runtime import TABLE_CODEC
from martwright.schemas import DELIVERY, ESTIMATE, PURCHASE
from martwright.sources.files import Location
from martwright.sources.versions import latest_version, write_version
from martwright.warehouse.model import (
    CUSTOMER,
    DATA_ORDER,
    DATA_REVIEW,
    ITEM,
    PAYMENT,
    PRODUCT,
    SELLER,
)
from martwright.warehouse.store import Warehouse


def join_items_with_orders(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Left join all stored items to ``orders``, which is expected to be bucketed like the order table.

    Items with non-skewed keys use a bucketed join without a shuffle. Items with hot keys are stored separately,
    distributed across tasks and joined to only the few orders they reference.
    """
    items = warehouse.read_facts(ITEM)
    hot_keys = distinct_keys(items.apart, items.key).repartition(
        items.n_buckets, items.key
    )
    hot_orders = orders.join(hot_keys, items.key, "left_semi")
    return items.ordinary.join(orders, items.key, "left").unionByName(
        lookup_join(items.apart, hot_orders, items.key)
    )


def sales_mart(warehouse: Warehouse) -> DataFrame:
    """Enrich every stored item with order status, on-time flag, payments, reviews, customer, states and category.

    Payments and reviews are pre-aggregated per order, so no join drops or duplicates an item. Customer, seller and
    product lookups run on the key columns only, so the wide rows are shuffled at most once.
    """
    on_time = (calendar_days_between(ESTIMATE, DELIVERY) <= 0).alias("on_time")
    orders = warehouse.read_by_key(DATA_ORDER).select(
        "order_id", "order_status", PURCHASE, on_time
    )
    orders = orders.join(_get_order_customers(warehouse), "order_id", "left")
    scores = {
        "score_sum": F.col("review_score"),
        "n_scores": F.isnotnull("review_score").cast("int"),
    }
    orders = warehouse.read_facts(PAYMENT).add_totals(
        orders, {"paid": F.col("payment_value")}
    )
    sales = join_items_with_orders(
        warehouse, warehouse.read_facts(DATA_REVIEW).add_totals(orders, scores)
    )
    return lookup_join(
        _with_product_seller_key(sales),
        _with_product_seller_key(_get_product_seller_pairs(warehouse)),
        "listing",
    ).select(
        *(
            "orderitem_id",
            "order_id",
            "listing.product_id",
            "listing.seller_id",
            "price",
            "freight_value",
        ),
        *(
            "order_status",
            PURCHASE,
            "on_time",
            "customer_unique_id",
            "customer_state",
            "seller_state",
            "category",
        ),
        F.round("paid", 2).alias("order_paid"),
        F.try_divide("score_sum", "n_scores").alias("order_score"),
    )


def write_sales_mart(warehouse: Warehouse, location: str) -> DataFrame:
    """Write a new version of the mart to ``location`` and read it back. A failed write keeps the previous version."""
    write = partial(sales_mart(warehouse).write.parquet, compression=TABLE_CODEC)
    write_version(Location(warehouse.spark, location), write)
    return read_sales_mart(warehouse.spark, location)


def read_sales_mart(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest completed version of the mart from ``location``."""
    version = latest_version(Location(spark, location))
    if version is None:
        raise FileNotFoundError(f"no finished sales mart in {location}")
    return spark.read.parquet(version.uri)


def _get_order_customers(warehouse: Warehouse) -> DataFrame:
    """Return each order's customer and customer state, partitioned to match the order table's buckets."""
    customers = warehouse.read(CUSTOMER).selectExpr(
        "customer_id", "customer_unique_id", "state_name AS customer_state"
    )
    order_customers = lookup_join(
        warehouse.read(DATA_ORDER).select("order_id", "customer_id"),
        customers,
        "customer_id",
        "inner",
    )
    return order_customers.drop("customer_id").repartition(
        warehouse.n_buckets(DATA_ORDER) or 1, "order_id"
    )


def _get_product_seller_pairs(warehouse: Warehouse) -> DataFrame:
    """Return the distinct product-seller pairs in the item table, with product category and seller state."""
    pairs = warehouse.read(ITEM).select("product_id", "seller_id").distinct()
    sellers = warehouse.read(SELLER).selectExpr(
        "seller_id", "state_name AS seller_state"
    )
    products = warehouse.read(PRODUCT).selectExpr(
        "product_id", "product_category_name_english AS category"
    )
    return lookup_join(lookup_join(pairs, sellers, "seller_id"), products, "product_id")


def _with_product_seller_key(rows: DataFrame) -> DataFrame:
    """Replace the product and seller ids with a null-safe composite join key."""
    return rows.withColumn("listing", F.struct("product_id", "seller_id")).drop(
        "product_id", "seller_id"
    )
