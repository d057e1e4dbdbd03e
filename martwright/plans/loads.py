"""Initial loads for individual tables and for the whole warehouse.

Each table's load reads its extract with the declared schema, quarantines rows that violate a key constraint, reports
invalid timestamps, adds stubs to parent tables, exports the cleaned rows as CSV and stores them. Loads are
idempotent: rerunning a completed load at the same location writes nothing.
"""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import flag_existing_keys
from martwright.operators.rows import union_all
from martwright.runtime import path_or_scratch, scratch_folder
from martwright.schemas import GAZETTEER, RAW_CLOSED_DEALS, RAW_ITEMS, RAW_ORDERS
from martwright.sources.csv import CsvFormat
from martwright.sources.extracts import Extracts, Source, open_extracts
from martwright.warehouse import inspection, model
from martwright.warehouse.backfill import backfill_stubs
from martwright.warehouse.catalog import create_tables, describe_tables
from martwright.warehouse.loading import load_initial
from martwright.warehouse.model import TABLES, Table
from martwright.warehouse.store import RunStopped, LoadStep, Warehouse, stop_after


def load_categories(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the category translations with IDs in file order, and append a default for uncategorised products.

    Rows are deduplicated on the English name, which is the key, keeping the first. IDs are assigned before
    deduplication, so they may have gaps.
    """
    return _load(spark, source, location, model.CATEGORY_PRODUCT).read(
        model.CATEGORY_PRODUCT
    )


def load_geolocation(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the first point for each zip code, restoring missing minus signs in its coordinates.

    Points in an unknown state are excluded. An out-of-bounds point takes its city's coordinates from the gazetteer,
    or keeps its own if the city is not listed.
    """
    return _load(spark, source, location, model.GEOLOCATION, audit=True).read(
        model.GEOLOCATION
    )


def load_sellers(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the sellers with a known zip code, enriched with its city and state."""
    return _load(spark, source, location, model.SELLER).read(model.SELLER)


def load_closed_deals(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the closed deals that have all required fields, and flag those whose seller is a stub.

    A deal requires a lead, a seller, a valid date and a segment. Many newly signed sellers have no sales yet and are
    missing from the seller extract, so they get a stub.
    """
    warehouse = _load(spark, source, location, model.CLOSED_DEAL)
    stubs = warehouse.read(model.SELLER, "is_stub").filter("is_stub")
    return flag_existing_keys(
        warehouse.read(model.CLOSED_DEAL), stubs, "seller_id", "seller_is_stub"
    )


def load_customers(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the initial customers with a known zip code, enriched with its city and state."""
    return _load(spark, source, location, model.CUSTOMER).read(model.CUSTOMER)


def load_orders(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the initial orders, imputing out-of-order or missing milestone timestamps from typical stage durations.

    The durations are computed before deduplication, but only the first row per ID is stored. Customers that are
    unknown, or were rejected for their zip code, get a stub.
    """
    return _load(spark, source, location, model.DATA_ORDER).read(model.DATA_ORDER)


def load_reviews(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the initial review scores with IDs in file order. Reviews of unknown orders are quarantined."""
    return _load(spark, source, location, model.DATA_REVIEW).read(model.DATA_REVIEW)


def load_products(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load products with English categories, imputing missing weights and sizes with medians.

    Products without a category get the default one. Products whose category has no translation are quarantined and
    excluded from the medians.
    """
    return _load(spark, source, location, model.PRODUCT).read(model.PRODUCT)


def load_payments(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the initial payments with IDs in file order. Payments for unknown orders are quarantined."""
    return _load(spark, source, location, model.PAYMENT).read(model.PAYMENT)


def load_items(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the initial order items with IDs in file order, adding stubs for unknown products and sellers.

    Items of unknown orders are quarantined. ``percentagePF`` is the freight as a percentage of the price.
    """
    return _load(spark, source, location, model.ITEM).read(model.ITEM)


def initial_load(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Run or resume the initial load of all ten tables, and count the stored and excluded rows per table."""
    extracts = open_extracts(spark, source)
    sizes = inspection.table_sizes(
        _load(spark, extracts, location, *TABLES, audit=True)
    )
    source_rows = union_all(
        extracts.initial(table.extract).selectExpr(f"'{table.name}' AS table_name")
        for table in TABLES
    )
    n_default_rows = (F.col("table_name") == model.CATEGORY_PRODUCT.name).cast("int")
    n_not_loaded = (
        F.coalesce("count", F.lit(0))
        + n_default_rows
        - (F.col("n_rows") - F.col("n_stubs"))
    )
    row_counts = sizes.join(
        source_rows.groupBy("table_name").count(), "table_name", "left"
    )
    return row_counts.select(*sizes.columns, n_not_loaded.alias("n_not_loaded"))


def load_plain_files(
    spark: SparkSession, folder: str, gazetteer: DataFrame, location: str
) -> DataFrame:
    """Run or resume the initial load from CSV and JSON files, and list the keys of every stored row.

    The files contain only business fields, so the source position is derived from file name order within the extract
    and record order within the file. Missing-value markers such as 'NA' are read as null in every field.
    """
    extracts = Extracts(
        spark, folder, CsvFormat(markers_as_null=True), given={GAZETTEER: gazetteer}
    )
    return inspection.stored_keys(_load(spark, extracts, location, *TABLES, audit=True))


def create_warehouse(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the catalog database with its ten tables, run the initial load, and describe the stored columns."""
    location = path_or_scratch(spark, location, "warehouse")
    database = database or f"marketplace_{uuid.uuid4().hex}"
    load_initial(create_tables(spark, database, location), open_extracts(spark, source))
    # Every later deployment reruns table creation, so describe the tables as they are after a rerun.
    create_tables(spark, database, location)
    return describe_tables(spark, database)


def resume_initial_load(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate failure recovery in a scratch directory, and report which run completed each table.

    The first run is interrupted after the orders are written but before their load is marked complete. The second
    resumes from the persisted state alone and finishes the load. The third is a no-op.
    """
    extracts = open_extracts(spark, source)
    location = scratch_folder(spark, "warehouse").uri
    with suppress(RunStopped):
        stop_callback = stop_after(model.DATA_ORDER, None, LoadStep.ROWS_STORED)
        load_initial(Warehouse(spark, location, progress=stop_callback), extracts)
    load_initial(Warehouse(spark, location), extracts)
    return inspection.first_load_status(
        _load(spark, extracts, location, *TABLES, audit=True)
    )


def backfill_parent_stubs(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Add customer, seller and product stubs for orphaned keys in the initial facts, and count references to each."""
    extracts = open_extracts(spark, source)
    orders, items, deals = map(
        extracts.initial, (RAW_ORDERS, RAW_ITEMS, RAW_CLOSED_DEALS)
    )
    references = {
        model.CUSTOMER: orders.select("customer_id"),
        model.SELLER: items.select("seller_id").union(deals.select("seller_id")),
        model.PRODUCT: items.select("product_id"),
    }
    warehouse = _load(spark, extracts, location, *references)
    backfill_stubs(warehouse, references)

    def count_stub_references(parent: Table) -> DataFrame:
        stubs = warehouse.read(parent, "is_stub").filter("is_stub").select(parent.key)
        reference_counts = (
            references[parent].groupBy(parent.key).count().join(stubs, parent.key)
        )
        return reference_counts.select(F.lit(parent.name), "*").toDF(
            "table_name", "key_value", "n_references"
        )

    return union_all(map(count_stub_references, references))


def quarantine_report(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Count the rows quarantined during the initial load, by table and reason."""
    return inspection.quarantine_summary(_load(spark, source, location, *TABLES))


def _load(
    spark: SparkSession,
    source: Source,
    location: str | None,
    *tables: Table,
    audit: bool = False,
) -> Warehouse:
    warehouse = Warehouse(spark, path_or_scratch(spark, location, "warehouse"))
    load_initial(warehouse, open_extracts(spark, source), tables, audit)
    return warehouse
