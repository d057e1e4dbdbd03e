"""Compact the files accumulated over many loads into a layout that suits each table's current size."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.batches import INITIAL
from martwright.operators.joins import HOT_KEY_COL
from martwright.runtime import TABLE_CODEC, run_concurrently
from martwright.sources.bucketed import (
    APART,
    BucketLayout,
    bucket_count,
    hot_key_threshold,
)
from martwright.sources.files import Location, OwnedFolder
from martwright.warehouse.ledger import LoadReceipt
from martwright.warehouse.model import TABLES, Table
from martwright.warehouse.store import LINEAGE, REWRITTEN, Warehouse


def compact(
    warehouse: Warehouse, coming: Mapping[Table, int] | None = None
) -> list[str]:
    """Rewrite tables that were written by multiple loads or need a different bucket count, and return their names.

    The data is unchanged. Each table is written as a new generation, and one ledger entry commits them all atomically,
    so a failure leaves the previous tables in use and tables that share a bucket key always have matching buckets.
    Superseded generations remain available to active readers; cleanup is left to the storage retention policy.
    Bucket sizing includes ``coming``, the number of incoming rows per table. Bucket counts grow by an integer factor,
    so that a single task can split each bucket without a shuffle.
    """
    warehouse.finish_interrupted()
    n_rows = {
        table: warehouse.ledger.row_count(table.name) + (coming or {}).get(table, 0)
        for table in TABLES
    }
    target_counts = {
        table: _target_partition_count(
            warehouse, table, max(map(n_rows.get, _co_bucketed_tables(table)))
        )
        for table in TABLES
    }
    tables = [
        table
        for table, n_parts in target_counts.items()
        if _needs_compaction(warehouse, table, n_parts)
    ]
    names = [table.name for table in tables]
    if tables:
        staging = warehouse.new_staging("compaction")
        try:
            run_concurrently(
                warehouse.spark,
                [
                    partial(_rewrite_table, warehouse, t, target_counts[t], staging)
                    for t in tables
                ],
            )
        except BaseException:
            staging.discard()
            raise
        warehouse.publish(
            staging,
            LoadReceipt(
                "compaction", INITIAL, len(warehouse.ledger.receipts), rewritten=names
            ),
        )
    return names


def count_files(warehouse: Warehouse, table: Table) -> int:
    """Count the data files read by a full table scan."""
    return len(warehouse.read(table).inputFiles())


def _co_bucketed_tables(table: Table) -> list[Table]:
    return (
        [other for other in TABLES if other.bucket_key == table.bucket_key]
        if table.bucket_key
        else [table]
    )


def _target_partition_count(warehouse: Warehouse, table: Table, n_rows: int) -> int:
    """Return the bucket count required for ``n_rows``, rounded up to a multiple of the current count.

    Rounding is skipped if it would at least double the required count or exceed Spark's bucket limit.
    """
    required_count = bucket_count(warehouse.spark, n_rows)
    current_count = max(
        warehouse.n_buckets(other) or 1 for other in _co_bucketed_tables(table)
    )
    rounded_count = current_count * math.ceil(required_count / current_count)
    max_buckets = int(
        warehouse.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return (
        rounded_count
        if rounded_count < 2 * required_count and rounded_count <= max_buckets
        else required_count
    )


def _needs_compaction(warehouse: Warehouse, table: Table, n_parts: int) -> bool:
    n_writes = 0
    for receipt in warehouse.ledger.receipts:
        n_added = (
            receipt.n_inserted
            if receipt.table == table.name
            else receipt.stubs.get(table.name)
        )
        n_writes = 1 if table.name in receipt.rewritten else n_writes + bool(n_added)
    if table.bucket_key:
        return n_writes > 1 or warehouse.n_buckets(table) not in (None, n_parts)
    return n_writes > 1 or count_files(warehouse, table) > n_parts


def _rewrite_table(
    warehouse: Warehouse, table: Table, n_parts: int, staging: Location
) -> None:
    df = warehouse.read(table, *LINEAGE)
    folder = staging / REWRITTEN / table.name
    target = folder / "batch=compacted/load=compaction"
    if not table.bucket_key:
        sorted_df = df.repartitionByRange(n_parts, table.key).sortWithinPartitions(
            table.key
        )
        sorted_df.write.parquet(target.uri, compression=TABLE_CODEC)
        return
    layout = BucketLayout(folder, table.bucket_key, n_parts)
    layout.record()
    if table.is_fact:
        with OwnedFolder(staging, "hot-keys") as scratch:
            layout.write(
                _align_facts_to_buckets(warehouse, table, layout, scratch),
                target,
                APART,
            )
    elif _can_split_buckets(warehouse, table, n_parts):
        # Stored keys are already unique; dropDuplicates only forces Spark to read each bucket in a single task.
        layout.write(
            warehouse.read_by_key(table, *LINEAGE).dropDuplicates([table.key]), target
        )
    else:
        layout.write(layout.align(df), target)


def _can_split_buckets(warehouse: Warehouse, table: Table, n_parts: int) -> bool:
    """Return whether each new bucket comes from a single existing bucket that is small enough for one task."""
    current_layout = warehouse.buckets[table.name]
    is_multiple = bool(current_layout.count) and n_parts % current_layout.count == 0
    return is_multiple and current_layout.can_hold(
        warehouse.ledger.row_count(table.name)
    )


def _align_facts_to_buckets(
    warehouse: Warehouse, table: Table, layout: BucketLayout, scratch: Location
) -> DataFrame:
    """Partition the facts for ``layout``. If the hot keys are unchanged, only separately stored rows are shuffled."""
    n_rows = warehouse.ledger.row_count(table.name)
    if _can_split_buckets(warehouse, table, layout.count):
        facts = warehouse.buckets[table.name].read_facts(table.columns | LINEAGE)
        is_hot = F.col("count") >= hot_key_threshold()
        newly_hot_df = facts.ordinary.groupBy(facts.key).count().filter(is_hot)
        no_longer_hot_df = (
            facts.apart.groupBy(facts.key)
            .count()
            .filter(F.isnotnull(facts.key) & ~is_hot)
        )
        if not newly_hot_df.union(no_longer_hot_df).count():
            # The window flags no rows; it only forces Spark to read each bucket in a single task.
            rows_per_key = F.count("*").over(Window.partitionBy(facts.key))
            non_hot_df = facts.ordinary.withColumn(
                APART, rows_per_key >= hot_key_threshold()
            )
            return non_hot_df.unionByName(
                layout.align_facts(
                    facts.apart.withColumn(HOT_KEY_COL, F.lit(True)), n_rows
                )
            )
    return layout.align_facts(warehouse.read(table, *LINEAGE), n_rows, scratch)
