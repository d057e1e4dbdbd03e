"""Load delta files that source systems deliver as ``<folder>/<yyyy-MM-dd>/<table>.csv``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.contents import row_count
from martwright.runtime import (
    run_concurrently,
    create_small_dataframe,
    temporary_folder,
)
from martwright.sources.csv import DEFAULT_FORMAT, CsvFormat, count_records
from martwright.sources.extracts import read_csv_extract
from martwright.sources.files import Location, OwnedFolder
from martwright.warehouse.ledger import LoadReceipt
from martwright.warehouse.loading import Batch, load_batches
from martwright.warehouse.model import CUSTOMER, DATA_ORDER, DATA_REVIEW, TABLES, Table
from martwright.warehouse.store import Warehouse

DELTA_TABLES = (CUSTOMER, DATA_ORDER, DATA_REVIEW)

_REPORT_SCHEMA = (
    "delta_date date, table_name string, skipped boolean, "
    "n_received bigint, n_inserted bigint, n_stubs bigint, n_rows_after bigint"
)


class DeltaFile(NamedTuple):
    """A delta file, or a folder of part files under the same name."""

    day: date
    table: Table
    location: Location


def find_delta_files(
    spark: SparkSession, folder: str, day: date | None = None
) -> list[DeltaFile]:
    """List files named exactly ``<table>.csv``, ordered by day with parent tables first. Other files are ignored.

    If ``day`` is given, ``folder`` contains that day's files directly instead of a subfolder per day.
    """
    entries = {entry.name: entry for entry in Location(spark, folder).children()}
    if day:
        return [
            DeltaFile(day, table, file)
            for table in TABLES
            if (file := entries.get(f"{table.name}.csv"))
        ]
    days = [name for name in entries if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name)]
    return [
        file
        for name in days
        for file in find_delta_files(spark, entries[name].uri, date.fromisoformat(name))
    ]


def apply_deltas(
    warehouse: Warehouse,
    folder: str,
    tables: Sequence[Table] = DELTA_TABLES,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    day: date | None = None,
    since: date = date.min,
) -> dict[DeltaFile, LoadReceipt | None]:
    """Load the unprocessed files for ``tables``. Return each file's receipt, or None if the file was skipped.

    Days before ``since`` are neither read nor reported, which keeps a run's cost from growing with the folder.
    """
    files = [
        file
        for file in find_delta_files(warehouse.spark, folder, day)
        if file.day >= since
    ]
    return dict.fromkeys(files) | load_files(
        warehouse, [file for file in files if file.table in tables], csv_format
    )


def load_files(
    warehouse: Warehouse,
    files: Sequence[DeltaFile],
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> dict[DeltaFile, LoadReceipt]:
    """Load each file as one batch, ordered by day with parent tables first, and return the receipts.

    Files are not moved; a ledger entry written after the data marks each as processed. Files are identified by content,
    not by name or modification time, so only rows not already received for that table and day are loaded.
    """
    files = sorted(
        files, key=lambda file: (file.day, TABLES.index(file.table), file.location.uri)
    )
    with temporary_folder(warehouse.spark, "landing") as landing:

        def read_file(file: DeltaFile) -> DataFrame:
            scratch = OwnedFolder(landing, file.table.name)
            return read_csv_extract(
                warehouse.spark,
                file.location.uri,
                file.table.extract,
                csv_format,
                scratch,
            )

        batches = [
            Batch(file.table, partial(read_file, file), file.day) for file in files
        ]
        return dict(zip(files, load_batches(warehouse, batches), strict=True))


def delta_report(
    warehouse: Warehouse,
    receipts: dict[DeltaFile, LoadReceipt | None],
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Report load counts and the table's end-of-day row count for each non-empty file from :func:`apply_deltas`."""

    def build_report_row(file: DeltaFile, receipt: LoadReceipt | None) -> tuple:
        if receipt is None:
            n_received = count_records(warehouse.spark, file.location.uri, csv_format)
            return file.day, file.table.name, True, n_received, 0, 0, None
        n_received = row_count(receipt.content)
        n_rows_after = warehouse.ledger.row_count(file.table.name, through=file.day)
        n_stubs = sum(receipt.stubs.values())
        return (
            file.day,
            file.table.name,
            False,
            n_received,
            receipt.n_inserted,
            n_stubs,
            n_rows_after,
        )

    rows = run_concurrently(
        warehouse.spark,
        [partial(build_report_row, *entry) for entry in receipts.items()],
    )
    return create_small_dataframe(warehouse.spark, rows, _REPORT_SCHEMA).filter(
        "n_received > 0"
    )
