"""Replicate the warehouse to a relational database for tools that cannot read Parquet."""

from __future__ import annotations

from martwright.sources.database import Database, publish_table
from martwright.warehouse.model import TABLES
from martwright.warehouse.store import Warehouse


def mirror_warehouse(warehouse: Warehouse, database: Database) -> dict[str, int]:
    """Create the ten tables with their keys and indexes if they do not exist, and insert any missing rows.

    Parents are written first, with one transaction per table, so foreign keys stay valid even if the run fails midway.
    Returns the number of rows inserted into each table.
    """
    insert_counts = {}
    for table in TABLES:
        foreign_keys = {parent.key: parent.name for parent in table.parents}
        insert_counts[table.name] = publish_table(
            warehouse.read(table), database, table.name, table.key, foreign_keys
        )
    return insert_counts
