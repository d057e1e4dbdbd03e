"""Incremental loads from extracts whose batches are identified by ``delta_date``.

Batches are applied in date order after the initial extract. When rerun on the same location, a job applies only new
rows, including late-arriving rows for dates it has already loaded. To detect these, it rescans the loaded dates,
except those before ``since``.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.batches import format_batch_name, batch_rank
from martwright.operators.cleaning import parse_timestamps
from martwright.operators.contents import content_of, row_fingerprint
from martwright.operators.integrity import accepted
from martwright.operators.rows import union_all
from martwright.runtime import (
    run_concurrently,
    path_or_scratch,
    materialize,
    create_small_dataframe,
    temporary_folder,
)
from martwright.schemas import (
    DELTA_DATE,
    ORDER_TIMES,
    POSITION,
    RAW_CUSTOMERS,
    RAW_ORDERS,
)
from martwright.sources.extracts import Source, open_extracts
from martwright.sources.files import Location
from martwright.sources.versions import BatchTable, KeyedTable
from martwright.warehouse import inspection, upserts, views
from martwright.warehouse.cleaning import clean_customers
from martwright.warehouse.loading import Batch, load_batches
from martwright.warehouse.model import (
    CUSTOMER,
    DATA_ORDER,
    DATA_REVIEW,
    GEOLOCATION,
    ITEM,
    PAYMENT,
    Table,
)
from martwright.warehouse.refresh import open_pending_batches, refresh_tables
from martwright.warehouse.store import Warehouse
from martwright.warehouse.strict import load_or_reject


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Refresh all ten tables, from the initial load to the latest delta, and count the rows added per batch."""
    warehouse = _open_warehouse(spark, location)
    refresh_tables(warehouse, open_extracts(spark, source), since=since)
    return inspection.rows_per_batch(warehouse)


def merge_customer_deltas(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Insert each batch's new customers. Existing customers are never updated, even if their address changes."""
    extracts = open_extracts(spark, source)
    warehouse = _open_warehouse(spark, location)
    with open_pending_batches(warehouse, extracts, CUSTOMER, since) as pending:
        lookups = (
            {GEOLOCATION: views.places(extracts)}
            if pending and not warehouse.is_loaded(GEOLOCATION)
            else {}
        )
        load_batches(
            warehouse,
            [Batch(CUSTOMER, df, day, given=lookups) for day, df in pending.items()],
        )
    return warehouse.read(CUSTOMER, DELTA_DATE)


def merge_order_deltas(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Repair each batch of orders using its own statistics, add stubs for missing customers and insert new orders.

    A redelivered order keeps its first version, even if it has a newer status; :func:`upsert_order_deltas` keeps
    the latest instead.
    """
    warehouse = _open_warehouse(spark, location)
    refresh_tables(
        warehouse,
        open_extracts(spark, source),
        [CUSTOMER, DATA_ORDER],
        with_deltas=[DATA_ORDER],
        since=since,
    )
    return warehouse.read(DATA_ORDER, DELTA_DATE)


def merge_review_deltas(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Append each batch of reviews with sequential ids, excluding those whose order had not yet arrived.

    Source systems reuse review ids, so a redelivered review cannot be deduplicated and is stored again.
    """
    return _append_order_facts(spark, source, location, DATA_REVIEW, since)


def merge_item_deltas(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Append each batch of items with sequential ids, quarantining those whose order had not yet arrived."""
    return _append_order_facts(spark, source, location, ITEM, since)


def merge_payment_deltas(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Append each batch of payments with sequential ids, quarantining those whose order had not yet arrived."""
    return _append_order_facts(spark, source, location, PAYMENT, since)


def archive_delta_snapshots(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write each cleaned customer delta as a dated snapshot, and return the archive."""
    extracts = open_extracts(spark, source)
    root = Location(spark, path_or_scratch(spark, location, "snapshots"))
    archive = BatchTable(
        root / "snapshots" / CUSTOMER.name,
        {POSITION: "bigint"} | CUSTOMER.columns,
        "load_date",
    )
    days = extracts.delta_days(RAW_CUSTOMERS)
    geolocations = views.places(extracts)
    archived_checksums = {
        batch: [checksum] for batch, checksum in archive.notes().items()
    }
    pending_days = [
        day for day in extracts.pending_days(archived_checksums, RAW_CUSTOMERS) if day
    ]
    with extracts.batches(RAW_CUSTOMERS, pending_days + days[-1:]) as batches:

        def write_snapshot(day: date) -> None:
            checksum = content_of(batches[day].select(row_fingerprint(RAW_CUSTOMERS)))
            archive.write(
                format_batch_name(day),
                accepted(clean_customers(batches[day], geolocations)),
                checksum,
            )

        run_concurrently(spark, [partial(write_snapshot, day) for day in pending_days])
        if days:
            # Geolocations may still arrive for the latest day's zip codes, so every run overwrites its snapshot.
            write_snapshot(days[-1])
    return archive.read().select(
        POSITION, F.col("load_date").cast("date"), *CUSTOMER.columns
    )


def bulk_load_all_or_nothing(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load each order delta atomically, rejecting it if any id is null or duplicated, and report each result."""
    extracts = open_extracts(spark, source)
    folder = Location(spark, path_or_scratch(spark, location, "orders"))
    target = KeyedTable(folder, DATA_ORDER.key, DATA_ORDER.columns)
    days = extracts.delta_days(RAW_ORDERS)
    with extracts.batches(RAW_ORDERS, days) as batches:
        results = [
            load_or_reject(target, parse_timestamps(df, ORDER_TIMES), day)
            for day, df in batches.items()
        ]
    running_totals = accumulate(result.n_inserted for result in results)
    return create_small_dataframe(
        spark,
        [
            (day, *result, total)
            for day, result, total in zip(days, results, running_totals, strict=True)
        ],
        "delta_date date, n_rows bigint, n_null_keys bigint, n_repeated_keys bigint, accepted boolean, "
        "n_inserted bigint, n_rows_after bigint",
    )


def upsert_order_deltas(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Upsert each batch of orders so that the table holds the latest version of every order.

    Only the last merged day may still change; changed rows for an earlier day raise an error.
    """
    extracts = open_extracts(spark, source)
    table = upserts.get_current_orders_table(
        spark, path_or_scratch(spark, location, "orders")
    )
    days = extracts.pending_days(table.contents(), RAW_ORDERS, since=since)
    with extracts.batches(RAW_ORDERS, days) as orders:
        for day in days:
            upserts.upsert_orders(table, orders[day], day)
    return table.read()


def complete_customer_stubs(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Maintain a customer table in which stubs are backfilled from late-arriving customer records.

    Only the last merged day may still change; changed rows for an earlier day raise an error.
    """
    extracts = open_extracts(spark, source)
    table = upserts.get_completed_customers_table(
        spark, path_or_scratch(spark, location, "customers")
    )
    days = extracts.pending_days(
        table.contents(), RAW_CUSTOMERS, RAW_ORDERS, since=since
    )
    with extracts.batches(RAW_CUSTOMERS, days) as customers, extracts.batches(
        RAW_ORDERS, days
    ) as orders:
        for day in days:
            upserts.complete_customers(table, customers[day], orders[day], day)
    return table.read()


def _append_order_facts(
    spark: SparkSession, source: Source, location: str | None, table: Table, since: date
) -> DataFrame:
    """Load one fact table.

    If any of its parent tables is already stored, all of them are refreshed with it to preserve referential
    integrity. Otherwise the table is loaded standalone, and its orders are validated against the raw extract.
    """
    extracts = open_extracts(spark, source)
    warehouse = _open_warehouse(spark, location)
    warehouse.finish_interrupted()
    if any(
        warehouse.is_loaded(parent) or warehouse.ledger.row_count(parent.name)
        for parent in table.parents
    ):
        refresh_tables(warehouse, extracts, {table, *table.ancestors}, since=since)
        return warehouse.read(table, DELTA_DATE)
    with open_pending_batches(
        warehouse, extracts, table, since
    ) as pending, temporary_folder(spark, "arrivals") as folder:
        if pending:
            arrivals = materialize(
                views.get_order_arrivals(extracts, union_all(pending.values())), folder
            )
            orders = {
                day: arrivals.filter(
                    F.col("arrival") <= batch_rank(F.lit(day).cast("date"))
                )
                for day in pending
            }
            batches = [
                Batch(
                    table,
                    pending[day],
                    day,
                    given={DATA_ORDER: orders[day]},
                    add_stubs=False,
                )
                for day in pending
            ]
            load_batches(warehouse, batches)
    return warehouse.read(table, DELTA_DATE)


def _open_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    return Warehouse(spark, path_or_scratch(spark, location, "warehouse"))
