"""Upserts that update existing rows, unlike the insert-only loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.batches import parse_batch_date, format_batch_name
from martwright.operators.cleaning import parse_timestamps
from martwright.operators.contents import content_of, row_fingerprint
from martwright.operators.rows import keep_first_by_id, keep_last, keep_last_by_id
from martwright.schemas import (
    DELTA_DATE,
    ORDER_TIMES,
    POSITION,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    Columns,
)
from martwright.sources.files import Location
from martwright.sources.versions import KeyedTable
from martwright.warehouse.model import DATA_ORDER

_REVISION = "revision"


class UpsertTable:
    """A merge-on-read table that stores the rows changed by each batch; readers see the latest version per key.

    The data a merge shuffles and writes therefore scales with the batch rather than the table, and a failed merge
    leaves the table unchanged. Accumulated changes are periodically compacted into the current rows.
    """

    def __init__(self, folder: Location, key: str, columns: Columns):
        self.key = key
        self.columns = columns
        self.changes = KeyedTable(folder, key, columns | {_REVISION: "int"})

    def contents(self) -> dict[str, set[str]]:
        """Return the content checksum of each merged batch."""
        return {batch: {checksum} for batch, checksum in self.changes.notes().items()}

    def read(self) -> DataFrame:
        """Return the latest version of each row."""
        return self._latest(self.changes.read_by_key()).select(*self.columns)

    def before(self, batch: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys`` as they were before ``batch``, which must be new or the latest batch."""
        self.changes.fold(batch, self._latest)
        return self._latest(self.changes.matching(keys, without=batch)).select(
            *self.columns
        )

    def write(self, batch: str, changed_rows: DataFrame, checksum: str = "") -> None:
        """Write the new versions of the rows changed by a batch."""
        revision = len(set(self.changes.batches()) - {batch})
        self.changes.write(
            batch, changed_rows.withColumn(_REVISION, F.lit(revision)), checksum
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return keep_last(versions, self.key, order_by=_REVISION)


def get_current_orders_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the table maintained by :func:`upsert_orders`."""
    columns = DATA_ORDER.columns | {DELTA_DATE: "date", "n_updates": "int"}
    return UpsertTable(Location(spark, location), "order_id", columns)


def upsert_orders(table: UpsertTable, raw_orders: DataFrame, day: date | None) -> None:
    """Upsert the last row for each order in a batch. ``n_updates`` counts the batches that changed the order."""
    checksum = content_of(raw_orders.select(row_fingerprint(RAW_ORDERS)))
    if not _needs_merging(table, day, checksum):
        return
    payload = F.struct(*[name for name in DATA_ORDER.columns if name != "order_id"])
    incoming = keep_last_by_id(parse_timestamps(raw_orders, ORDER_TIMES), "order_id")
    existing = table.before(format_batch_name(day), raw_orders).select(
        "order_id", payload.alias("stored"), "n_updates"
    )
    n_updates = F.coalesce(
        F.col("n_updates") + (payload != F.col("stored")).cast("int"), F.lit(0)
    )
    audit_cols = {"n_updates": n_updates, DELTA_DATE: F.lit(day).cast("date")}
    table.write(
        format_batch_name(day),
        incoming.join(existing, "order_id", "left").withColumns(audit_cols),
        checksum,
    )


def get_completed_customers_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the table maintained by :func:`complete_customers`."""
    columns = {
        "customer_id": "string",
        "customer_unique_id": "string",
        "zip_code": "bigint",
        "origin": "string",
        "completed_on": "date",
    }
    return UpsertTable(Location(spark, location), "customer_id", columns)


def complete_customers(
    table: UpsertTable, customers: DataFrame, orders: DataFrame, day: date | None
) -> None:
    """Merge one day's raw customers and orders into the customer table, handling late-arriving customers.

    A customer's first source record is either inserted ('direct') or replaces their stub ('completed'), and is never
    updated afterwards. A customer referenced only by orders is inserted as a 'stub'.
    """
    fingerprints = customers.select(row_fingerprint(RAW_CUSTOMERS)), orders.select(
        row_fingerprint(RAW_ORDERS)
    )
    checksum = "+".join(map(content_of, fingerprints))
    if not _needs_merging(table, day, checksum):
        return
    customer_records = customers.selectExpr(
        POSITION,
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix AS zip_code",
    )
    # Keys taken from orders have a null position, so they survive deduplication only if there is no customer record.
    incoming = customer_records.unionByName(
        orders.select("customer_id"), allowMissingColumns=True
    )
    existing = table.before(format_batch_name(day), incoming).selectExpr(
        "customer_id", "origin AS stored_as"
    )
    joined = keep_first_by_id(incoming, "customer_id").join(
        existing, "customer_id", "left"
    )

    has_record = F.col(POSITION).isNotNull()
    is_new = F.col("stored_as").isNull()
    completes_stub = has_record & (F.col("stored_as") == "stub")
    audit_cols = {
        "origin": F.when(completes_stub, "completed")
        .when(has_record, "direct")
        .otherwise("stub"),
        "completed_on": F.when(completes_stub, F.lit(day).cast("date")),
    }
    table.write(
        format_batch_name(day),
        joined.filter(is_new | completes_stub).withColumns(audit_cols),
        checksum,
    )


def _needs_merging(table: UpsertTable, day: date | None, checksum: str) -> bool:
    """Return whether the batch needs merging, which is False for an unchanged replay.

    The latest batch is merged again if its rows have changed. New rows for an older or already compacted batch raise
    ``ValueError``.
    """
    merged_checksums = table.changes.notes()
    if merged_checksums.get(format_batch_name(day)) == checksum:
        return False
    latest_day = max(
        (parse_batch_date(batch) or date.min for batch in merged_checksums),
        default=date.min,
    )
    if (day or date.min) < latest_day or format_batch_name(day) in table.changes.folded:
        raise ValueError(
            f"batch {format_batch_name(day)} has new rows but is older than others that were merged"
        )
    return True
