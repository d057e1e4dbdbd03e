"""Maintenance jobs run after the nightly refresh: release late-arriving facts, compact files, rebuild the sales mart.

Each job refreshes the warehouse first. The ``release``, ``compact`` and ``mart`` commands do the same work without a
refresh.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.rows import union_all
from martwright.runtime import path_or_scratch, create_small_dataframe
from martwright.schemas import EXTRACTS, POSITION
from martwright.sources.extracts import Source, open_extracts
from martwright.warehouse import inspection
from martwright.warehouse.compaction import compact, count_files
from martwright.warehouse.mart import write_sales_mart
from martwright.warehouse.model import ITEM, PAYMENT, TABLES
from martwright.warehouse.refresh import refresh_tables
from martwright.warehouse.releases import read_quarantined_orphans, release
from martwright.warehouse.store import Warehouse

_AMOUNTS = {PAYMENT: "payment_value", ITEM: "price"}


def release_quarantined_facts(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load quarantined payments and items whose order has since arrived, so that totals include their amounts.

    Returns every payment and item ever quarantined as an orphan, with its new ``stored_id`` (null if not yet released).
    """
    warehouse = _get_refreshed_warehouse(spark, source, location)
    for table in _AMOUNTS:
        release(warehouse, table)
    return union_all(
        read_quarantined_orphans(warehouse, table).select(
            F.lit(table.name).alias("table_name"),
            POSITION,
            "order_id",
            F.col(amount_col).alias("amount"),
            "stored_id",
        )
        for table, amount_col in _AMOUNTS.items()
    )


def build_sales_mart(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    mart_location: str | None = None,
) -> DataFrame:
    """Join the warehouse tables into a denormalized table of sold items, write it and read it back.

    ``mart_location`` defaults to the ``sales_mart`` directory under the warehouse root.
    """
    warehouse = _get_refreshed_warehouse(spark, source, location)
    return write_sales_mart(
        warehouse, mart_location or (warehouse.root / "sales_mart").uri
    )


def compact_warehouse(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Compact all ten tables up to the day before the latest delta, load that delta and return per-table statistics.

    The latest day may still receive rows, so it is left for the next compaction.
    """
    extracts = open_extracts(spark, source)
    delta_dates = extracts.delta_days(
        *(extract for extract in EXTRACTS if extract.has_deltas)
    )
    warehouse = _get_refreshed_warehouse(
        spark, extracts, location, before=max(delta_dates, default=date.max)
    )
    n_files_before = {table: count_files(warehouse, table) for table in TABLES}
    compact(warehouse)
    n_rows = dict(
        inspection.table_sizes(warehouse).select("table_name", "n_rows").collect()
    )
    compaction_stats = create_small_dataframe(
        spark,
        [
            (
                table.name,
                n_rows[table.name],
                n_files_before[table],
                count_files(warehouse, table),
            )
            for table in TABLES
        ],
        "table_name string, n_rows_compacted bigint, n_files_before bigint, n_files_after bigint",
    )
    refresh_tables(warehouse, extracts, since=max(delta_dates, default=date.max))
    key_counts = inspection.first_load_status(warehouse).select(
        "table_name", "n_rows", "n_keys"
    )
    null_counts = inspection.table_sizes(warehouse).select("table_name", "n_null_cells")
    return compaction_stats.join(key_counts, "table_name").join(
        null_counts, "table_name"
    )


def _get_refreshed_warehouse(
    spark: SparkSession, source: Source, location: str | None, before: date = date.max
) -> Warehouse:
    warehouse = Warehouse(spark, path_or_scratch(spark, location, "warehouse"))
    refresh_tables(warehouse, open_extracts(spark, source), before=before)
    return warehouse
