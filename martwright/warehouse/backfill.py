"""Backfill stub rows outside of a load, for keys referenced by other data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from martwright.functions.batches import INITIAL
from martwright.runtime import run_concurrently
from martwright.warehouse.ledger import LoadReceipt
from martwright.warehouse.model import Table
from martwright.warehouse.store import Warehouse


def backfill_stubs(
    warehouse: Warehouse, references: dict[Table, DataFrame]
) -> dict[str, int]:
    """Insert a stub for each key in ``references`` that is missing from its parent table; return counts per table.

    Existing rows are unchanged, and no ledger entry is written if no keys are missing.
    """
    warehouse.finish_interrupted()
    staging = warehouse.new_staging("backfill")

    def stage_parent_stubs(parent: Table) -> tuple[str, int]:
        existing_df = warehouse.read_by_key(parent)
        n_rows = references[parent].count()
        return parent.name, warehouse.stage_stubs(
            staging, parent, references[parent], existing_df, n_rows, day=None
        )

    stub_counts: dict[str, int] = {}
    try:
        stub_counts = dict(
            run_concurrently(
                warehouse.spark,
                [partial(stage_parent_stubs, parent) for parent in references],
            )
        )
    finally:
        if not any(stub_counts.values()):
            staging.discard()
    if any(stub_counts.values()):
        warehouse.publish(
            staging,
            LoadReceipt(
                "backfill", INITIAL, len(warehouse.ledger.receipts), stubs=stub_counts
            ),
        )
    return stub_counts
