"""Reports on warehouse contents, computed from the stored files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.batches import INITIAL, batch_label
from martwright.functions.columns import count_true
from martwright.functions.numbers import sum_or_zero
from martwright.operators.integrity import (
    REASON_COL,
    ForeignKey,
    foreign_key_violations,
)
from martwright.operators.joins import lookup_join
from martwright.operators.rows import union_all
from martwright.runtime import create_small_dataframe
from martwright.schemas import DELTA_DATE, POSITION
from martwright.warehouse.model import CUSTOMER, DATA_ORDER, DATA_REVIEW, TABLES, Table
from martwright.warehouse.store import Warehouse


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Count the rows, stub rows and null cells in each table."""
    row_stats = (
        warehouse.read(table, "is_stub").selectExpr(
            f"'{table.name}' AS table_name", "is_stub", _null_count_expr(table)
        )
        for table in TABLES
    )
    all_table_names = create_small_dataframe(
        warehouse.spark, [(table.name,) for table in TABLES], "table_name string"
    )
    return (
        union_all([*row_stats, all_table_names])
        .groupBy("table_name")
        .agg(
            F.count("n_null_cells").alias("n_rows"),
            F.count_if("is_stub").alias("n_stubs"),
            sum_or_zero("n_null_cells").alias("n_null_cells"),
        )
    )


def _null_count_expr(table: Table) -> str:
    return (
        " + ".join(f"int(`{name}` IS NULL)" for name in table.columns)
        + " AS n_null_cells"
    )


def stored_keys(warehouse: Warehouse) -> DataFrame:
    """Return each stored row's primary key and first foreign key as strings, along with its null count."""
    return union_all(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).cast("string").alias("key_value"),
            (F.col(table.parents[0].key) if table.parents else F.lit(None))
            .cast("string")
            .alias("parent_key"),
            count_true(F.isnull(name) for name in table.columns).alias("n_null_cells"),
        )
        for table in TABLES
    )


def rows_per_batch(warehouse: Warehouse) -> DataFrame:
    """Count the total rows and stub rows inserted per table and batch."""
    rows = union_all(
        warehouse.read(table, DELTA_DATE, "is_stub").selectExpr(
            f"'{table.name}' AS table_name", DELTA_DATE, "is_stub"
        )
        for table in TABLES
    )
    return rows.groupBy("table_name", batch_label().alias("batch")).agg(
        F.count("*").alias("n_rows"), F.count_if("is_stub").alias("n_stubs")
    )


def first_load_status(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, distinct primary key count and the run that completed its initial load, if any."""
    receipts = {
        table.name: warehouse.ledger.find(table.name, INITIAL) for table in TABLES
    }
    runs = [(name, receipt and receipt.run) for name, receipt in receipts.items()]
    keys = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"CAST({table.key} AS string) AS key"
        )
        for table in TABLES
    )
    counts = keys.groupBy("table_name").agg(
        F.count("*").alias("n_rows"), F.count_distinct("key").alias("n_keys")
    )
    table_runs = create_small_dataframe(
        warehouse.spark, runs, "table_name string, finished_in_run int"
    )
    status = table_runs.join(counts, "table_name", "left").fillna(
        0, ["n_rows", "n_keys"]
    )
    return status.select("table_name", "n_rows", "n_keys", "finished_in_run")


def stored_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Check the referential integrity of the stored rows for all ten foreign keys."""
    fks = [
        ForeignKey(table.name, parent.key, parent.name, parent.key)
        for table in TABLES
        for parent in table.parents
    ]
    return foreign_key_violations(
        {table.name: warehouse.read(table) for table in TABLES}, fks
    )


def quarantine_summary(
    warehouse: Warehouse, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return the count and first source position of quarantined rows per table, batch and rejection reason."""
    quarantined_df = union_all(
        warehouse.quarantine(table).select(
            F.lit(table.name).alias("table_name"), DELTA_DATE, REASON_COL, POSITION
        )
        for table in tables
    )
    return quarantined_df.groupBy("table_name", DELTA_DATE, REASON_COL).agg(
        F.count("*").alias("n_rows"), F.min(POSITION).alias("first_src_pos")
    )


def reviews_with_customers(warehouse: Warehouse) -> DataFrame:
    """Join each stored review to its order's customer and flag whether that customer is a stub row."""
    orders = warehouse.read(DATA_ORDER).select("order_id", "customer_id")
    customers = warehouse.read(CUSTOMER, "is_stub").selectExpr(
        "customer_id", "is_stub AS customer_is_stub"
    )
    reviews = lookup_join(
        lookup_join(warehouse.read(DATA_REVIEW), orders, "order_id"),
        customers,
        "customer_id",
    )
    return reviews.select(
        "review_id", "order_id", "review_score", "customer_id", "customer_is_stub"
    )


def customer_activity(warehouse: Warehouse) -> DataFrame:
    """Return every stored customer with their order and review counts."""
    reviews = (
        warehouse.read(DATA_REVIEW)
        .groupBy("order_id")
        .agg(F.count("*").alias("n_reviews"))
    )
    orders = warehouse.read(DATA_ORDER).join(reviews, "order_id", "left")
    activity = orders.groupBy("customer_id").agg(
        F.count("*").alias("n_orders"), F.sum("n_reviews").alias("n_reviews")
    )
    customers = warehouse.read(CUSTOMER, "is_stub")
    return customers.join(activity, "customer_id", "left").fillna(
        0, ["n_orders", "n_reviews"]
    )
