"""Incrementally refresh warehouse tables from extracts whose batches are identified by ``delta_date``."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import AbstractContextManager, ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from martwright.runtime import run_concurrently
from martwright.sources.extracts import Extracts
from martwright.warehouse.loading import (
    Batch,
    sort_batches,
    initial_batches,
    load_batches,
)
from martwright.warehouse.model import TABLES, Table
from martwright.warehouse.store import Warehouse


def refresh_tables(
    warehouse: Warehouse,
    extracts: Extracts,
    tables: Collection[Table] = TABLES,
    *,
    with_deltas: Collection[Table] = TABLES,
    since: date = date.min,
    before: date = date.max,
) -> None:
    """Run any pending initial loads for ``tables``, and incremental loads for those also in ``with_deltas``.

    Previously loaded batches dated on or after ``since`` are rescanned for late-arriving rows. Deltas dated on or
    after ``before`` are skipped.
    """
    batches = initial_batches(warehouse, extracts, tables)
    initial_tables = {batch.table for batch in batches}
    incremental_tables = [
        table for table in tables if table in with_deltas and table.extract.has_deltas
    ]
    with ExitStack() as stack:

        def get_incremental_batches(table: Table) -> list[Batch]:
            pending = stack.enter_context(
                open_pending_batches(warehouse, extracts, table, since, before)
            )
            return [
                Batch(table, df, day)
                for day, df in pending.items()
                if day or table not in initial_tables
            ]

        for table_batches in run_concurrently(
            warehouse.spark,
            [partial(get_incremental_batches, table) for table in incremental_tables],
        ):
            batches += table_batches
        load_batches(warehouse, sort_batches(batches))


def open_pending_batches(
    warehouse: Warehouse,
    extracts: Extracts,
    table: Table,
    since: date = date.min,
    before: date = date.max,
) -> AbstractContextManager[dict[date | None, DataFrame]]:
    """Return :meth:`Extracts.batches` for the batches that may contain new rows, including the initial extract."""
    warehouse.finish_interrupted()
    days = extracts.pending_days(
        warehouse.ledger.contents(table.name), table.extract, since=since
    )
    return extracts.batches(
        table.extract, [day for day in days if (day or date.min) < before]
    )
