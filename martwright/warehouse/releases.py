"""Reprocess quarantined fact rows whose late-arriving orders have since been loaded."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.batches import parse_batch_date, format_batch_name
from martwright.operators.integrity import REASON_COL, accepted, screen_foreign_key
from martwright.operators.rows import add_sequential_ids
from martwright.runtime import run_concurrently, materialize
from martwright.schemas import POSITION
from martwright.sources.files import Location, OwnedFolder
from martwright.warehouse.ledger import LoadReceipt
from martwright.warehouse.model import DATA_ORDER, Table
from martwright.warehouse.store import RELEASED, Warehouse


def read_quarantined_orphans(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return all rows ever quarantined for a missing order. Released rows have a non-null ``stored_id``."""
    return warehouse.ever_quarantined(table).filter(
        F.col(REASON_COL) == f"unknown_{DATA_ORDER.key}"
    )


def release(warehouse: Warehouse, table: Table) -> int:
    """Append the table's quarantined rows whose order now exists, and return the number of rows released.

    Rows get new ids after the highest stored id, in source position order, and keep their ``delta_date``.
    Stubs, rows and release markers are published in that order as a single load, so an interrupted or repeated
    release never inserts duplicates.
    """
    warehouse.finish_interrupted()
    staging = warehouse.new_staging("release")
    receipt = None
    try:
        with OwnedFolder(staging, "scratch") as scratch:
            receipt = _stage(warehouse, table, staging, scratch)
    finally:
        if receipt is None:
            staging.discard()
    return warehouse.publish(staging, receipt).n_inserted if receipt else 0


def _stage(
    warehouse: Warehouse, table: Table, staging: Location, scratch: Location
) -> LoadReceipt | None:
    pending_df = (
        read_quarantined_orphans(warehouse, table)
        .filter("stored_id IS NULL")
        .drop(REASON_COL, "stored_id")
    )
    orders = warehouse.read_by_key(DATA_ORDER)
    n_buckets = warehouse.n_buckets(DATA_ORDER)
    validated_df = screen_foreign_key(
        pending_df,
        DATA_ORDER.key,
        orders,
        n_buckets,
        pending_df.count(),
        scratch / "unknown",
    )
    matched_df = materialize(accepted(validated_df), scratch / "ready")
    if not (n_rows := matched_df.count()):
        return None
    first_id = warehouse.ledger.next_id(table.name)
    day = _get_latest_batch_date(warehouse)
    df_with_ids = add_sequential_ids(matched_df, table.row_id).withColumn(
        table.row_id, F.col(table.row_id) + first_id
    )
    rows = materialize(df_with_ids, scratch / "numbered")

    def stage_stubs(parent: Table) -> tuple[str, int]:
        return parent.name, warehouse.stage_stubs(
            staging, parent, rows, warehouse.read_by_key(parent), n_rows, day
        )

    release_markers = rows.selectExpr(
        "load AS origin", POSITION, f"{table.row_id} AS stored_id"
    )
    writes = [
        partial(warehouse.stage_rows, staging, table, rows, n_rows),
        partial(materialize, release_markers, staging / RELEASED),
        *(partial(stage_stubs, parent) for parent in table.backfills),
    ]
    _, _, *stub_counts = run_concurrently(warehouse.spark, writes)
    load_key = (
        table.name,
        format_batch_name(day),
        len(warehouse.ledger.of_batch(table.name, format_batch_name(day))),
    )
    return LoadReceipt(
        *load_key,
        n_inserted=n_rows,
        stubs=dict(stub_counts),
        last_id=first_id + n_rows - 1,
    )


def _get_latest_batch_date(warehouse: Warehouse) -> date | None:
    return max(
        filter(
            None,
            (parse_batch_date(receipt.batch) for receipt in warehouse.ledger.receipts),
        ),
        default=None,
    )
