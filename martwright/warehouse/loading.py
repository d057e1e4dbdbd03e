"""Insert-only loads. A table's initial load and all subsequent deltas follow the same steps:

skip previously processed rows, clean, assign row ids, validate keys, stage, add stub rows to parent tables, publish.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.batches import format_batch_name, up_to_batch
from martwright.operators.cleaning import invalid_times
from martwright.operators.contents import (
    content_of,
    row_count,
    row_fingerprint,
    filter_new_rows,
)
from martwright.operators.integrity import (
    REASON_COL,
    accepted,
    find_invalid_keys,
    find_missing_parent_keys,
    salt_hot_keys,
    screen_foreign_key,
    screen_primary_key,
)
from martwright.operators.rows import add_sequential_ids, union_all
from martwright.runtime import TABLE_CODEC, run_concurrently, materialize
from martwright.schemas import DELTA_DATE, GAZETTEER, POSITION, RAW_STATES, Extract
from martwright.sources.bucketed import hot_key_threshold
from martwright.sources.csv import write_csv
from martwright.sources.extracts import Extracts
from martwright.sources.files import Location, OwnedFolder
from martwright.warehouse import cleaning, model, views
from martwright.warehouse.compaction import compact
from martwright.warehouse.ledger import LoadReceipt
from martwright.warehouse.model import TABLES, TABLES_BY_NAME, Table
from martwright.warehouse.store import (
    ARCHIVE,
    INVALID_TIMES,
    NORMALIZED,
    OFFERED,
    Warehouse,
)

MAX_LOADS_AT_ONCE = 6

RowSource = DataFrame | Callable[[], DataFrame]
"""A DataFrame, or a callable that builds one lazily during a load so that building it overlaps with other work."""

# Each table's cleaning function, followed by the inputs it takes after the raw DataFrame.
_CLEANING = {
    model.CATEGORY_PRODUCT: (cleaning.clean_categories,),
    model.GEOLOCATION: (cleaning.clean_geolocation, RAW_STATES, GAZETTEER),
    model.SELLER: (cleaning.clean_sellers, model.GEOLOCATION),
    model.CLOSED_DEAL: (cleaning.clean_closed_deals,),
    model.CUSTOMER: (cleaning.clean_customers, model.GEOLOCATION),
    model.DATA_ORDER: (cleaning.clean_orders,),
    model.DATA_REVIEW: (cleaning.clean_reviews,),
    model.PRODUCT: (cleaning.clean_products, model.CATEGORY_PRODUCT),
    model.PAYMENT: (cleaning.clean_payments,),
    model.ITEM: (cleaning.clean_items,),
}

_STAND_INS = {
    model.CATEGORY_PRODUCT: views.categories,
    model.GEOLOCATION: views.places,
    model.SELLER: views.sellers,
    model.CUSTOMER: views.customers,
    model.DATA_ORDER: views.order_ids,
    model.PRODUCT: views.products,
}


class KeyViolation(Exception):
    """Staged rows would violate a primary or foreign key constraint and were not published."""


class _RebucketRequired(Exception):
    """A table needs more buckets before loading. The argument maps the table to its incoming row count."""


@dataclass(frozen=True)
class Batch:
    """Raw rows to load into one table.

    ``day`` is None for the initial extract. A row is loaded once per table and day, regardless of its ingestion path
    or the other rows in the batch. ``given`` supplies lookups that are not warehouse tables, and fallback data for
    parents that are not loaded. If ``add_stubs`` is False, the table is standalone and its parents can never be loaded
    into the same warehouse. ``audit`` rechecks all keys before publishing, independently of the regular validation.
    """

    table: Table
    rows: RowSource
    day: date | None = None
    given: dict[Table | Extract, RowSource] = field(default_factory=dict)
    add_stubs: bool = True
    audit: bool = False

    @property
    def backfills(self) -> tuple[Table, ...]:
        return self.table.backfills if self.add_stubs else ()


def _resolve_rows(rows: RowSource | None) -> DataFrame | None:
    return rows() if callable(rows) else rows


def sort_batches(batches: Iterable[Batch]) -> list[Batch]:
    """Sort batches by date, then in dependency order (parents first)."""
    return sorted(
        batches, key=lambda batch: (batch.day or date.min, TABLES.index(batch.table))
    )


def initial_batches(
    warehouse: Warehouse,
    extracts: Extracts,
    tables: Sequence[Table] = TABLES,
    audit: bool = False,
) -> list[Batch]:
    """Return the pending initial batches for ``tables`` in dependency order.

    Any subset of tables can be loaded. If a parent is neither loaded nor in ``tables``, the rows that its own
    initial load would store are used as a fallback.
    """
    warehouse.finish_interrupted()

    def read_validated_extract(table: Table) -> DataFrame:
        extracts.check(table.extract)
        return extracts.initial(table.extract)

    def build_initial_batch(table: Table) -> Batch:
        lookups = {
            source: extracts.read(source)
            for source in _CLEANING[table][1:]
            if isinstance(source, Extract)
        }
        missing = [
            parent
            for parent in table.parents
            if parent not in tables and not warehouse.is_loaded(parent)
        ]
        fallbacks = {
            parent: cache(partial(_STAND_INS[parent], extracts)) for parent in missing
        }
        return Batch(
            table,
            partial(read_validated_extract, table),
            given=lookups | fallbacks,
            audit=audit,
        )

    return [
        build_initial_batch(table)
        for table in TABLES
        if table in tables and not warehouse.is_loaded(table)
    ]


def load_initial(
    warehouse: Warehouse,
    extracts: Extracts,
    tables: Sequence[Table] = TABLES,
    audit: bool = True,
) -> None:
    """Run or resume the initial load, skipping tables that are already loaded."""
    load_batches(warehouse, initial_batches(warehouse, extracts, tables, audit))


def load_batches(warehouse: Warehouse, batches: Iterable[Batch]) -> list[LoadReceipt]:
    """Load the new rows in each batch and return the receipts. A replayed batch returns its original receipt.

    The result is equivalent to loading sequentially, and the first failure aborts the run. Spark jobs still run
    concurrently: a load waits for earlier loads only before reading a table they modify and before publishing. If a
    batch would exceed a table's bucket capacity, the table is first compacted into more buckets.
    """
    batches = list(batches)
    warehouse.finish_interrupted()
    _check_standalone_isolation(warehouse, batches)
    submitted: list[tuple[Batch, Future]] = []
    receipts: list[LoadReceipt] = []
    pool = ThreadPoolExecutor(MAX_LOADS_AT_ONCE)
    table_cache = _StoredTableCache(warehouse)
    try:
        for batch in batches:
            loader = _BatchLoader(
                warehouse, table_cache, batch, earlier=list(submitted)
            )
            submitted.append(
                (
                    batch,
                    pool.submit(inheritable_thread_target(warehouse.spark)(loader.run)),
                )
            )
        for _, future in submitted:
            receipts.append(future.result())
        return receipts
    except _RebucketRequired as exc:
        (incoming_counts,) = exc.args
    finally:
        pool.shutdown(cancel_futures=True)
    compact(warehouse, incoming_counts)
    return receipts + load_batches(warehouse, batches[len(receipts) :])


def _check_standalone_isolation(warehouse: Warehouse, batches: Sequence[Batch]) -> None:
    """Raise if a standalone table would share a warehouse with its parents, as its foreign keys may be orphaned."""
    loads = [
        (TABLES_BY_NAME.get(receipt.table), receipt.standalone)
        for receipt in warehouse.ledger.receipts
    ]
    loads += [(batch.table, not batch.add_stubs) for batch in batches]
    warehouse_tables = {table for table, _ in loads}
    for table in {table for table, standalone in loads if standalone}:
        if warehouse_tables.intersection(table.parents):
            raise ValueError(
                f"{table.name} cannot be kept both alone and with its parents in {warehouse.root.uri}"
            )


class _StoredTableCache:
    """Caches opened tables across a run's loads, since opening one lists all its files and may query the catalog."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._opened: dict[Table, tuple[int, DataFrame]] = {}
        self._locks = {table: threading.Lock() for table in TABLES}

    def read(self, table: Table) -> DataFrame:
        """Return the published rows with their ``delta_date``.

        Loads are insert-only, so the row count is enough to detect a stale cache entry.
        """
        with self._locks[table]:
            n_rows = self.warehouse.ledger.row_count(table.name)
            if table not in self._opened or self._opened[table][0] != n_rows:
                self._opened[table] = n_rows, self.warehouse.read_by_key(
                    table, DELTA_DATE
                )
            return self._opened[table][1]


class _BatchLoader:
    """Stages and publishes a single batch."""

    def __init__(
        self,
        warehouse: Warehouse,
        table_cache: _StoredTableCache,
        batch: Batch,
        earlier: list[tuple[Batch, Future]],
    ):
        self.warehouse = warehouse
        self.stored = table_cache
        self.batch = batch
        self.table = batch.table
        self.earlier = earlier
        self.staging = warehouse.new_staging(batch.table.name)

    def run(self) -> LoadReceipt:
        try:
            with OwnedFolder(self.staging, "scratch") as scratch:
                receipt = self._stage_new_rows(scratch)
            for _, future in self.earlier:
                future.result()
        except BaseException:
            self.staging.discard()
            raise
        return receipt if receipt.run else self.warehouse.publish(self.staging, receipt)

    def _stage_new_rows(self, scratch: Location) -> LoadReceipt:
        """Stage the rows not yet processed for this batch date. For a full replay, return the recorded receipt."""
        table = self.table
        batch = self.batch
        warehouse = self.warehouse
        raw_df = _resolve_rows(batch.rows)
        for earlier_batch, future in self.earlier:
            if (earlier_batch.table, earlier_batch.day) == (table, batch.day):
                future.result()
        deliveries = warehouse.ledger.of_batch(table.name, format_batch_name(batch.day))
        receipt = LoadReceipt(
            table.name,
            format_batch_name(batch.day),
            len(deliveries),
            standalone=not batch.add_stubs,
        )
        if not deliveries:
            return self._stage(raw_df, receipt, scratch)

        receipt = replace(
            receipt, content=content_of(raw_df.select(row_fingerprint(table.extract)))
        )
        if original_receipt := next(
            (earlier for earlier in deliveries if earlier.content == receipt.content),
            None,
        ):
            return original_receipt
        new_df = materialize(
            filter_new_rows(raw_df, table.extract, warehouse.offered(table, batch.day)),
            scratch / "new",
        )
        return receipt if new_df.isEmpty() else self._stage(new_df, receipt, scratch)

    def _stage(
        self, raw_df: DataFrame, receipt: LoadReceipt, scratch: Location
    ) -> LoadReceipt:
        spark = self.warehouse.spark
        table = self.table
        batch = self.batch
        steps = (self._clean, self._note_offer, self._report_invalid_times)
        rows, (fingerprints, content), _ = run_concurrently(
            spark, [partial(step, raw_df) for step in steps]
        )
        n_rows = row_count(content)
        buckets = self.warehouse.buckets.get(table.name)
        if buckets and not buckets.can_hold(
            self.warehouse.ledger.row_count(table.name) + n_rows
        ):
            raise _RebucketRequired({table: n_rows})

        # A delta creates stubs for all missing parent keys it references, so they need not wait for key validation.
        # The initial load creates stubs only for inserted rows.
        delta_stub_actions = (
            self._stub_actions(accepted(rows), n_rows) if batch.day else []
        )
        stage_rows = partial(self._stage_rows, rows, fingerprints, n_rows, scratch)
        staged_df, _, *n_delta_stubs = run_concurrently(
            spark, [stage_rows, self._make_stand_ins, *delta_stub_actions]
        )
        inserted_df = staged_df.filter("accepted").select(*table.columns)
        initial_stub_actions = (
            [] if batch.day else self._stub_actions(inserted_df, n_rows)
        )

        last_id = F.max(table.row_id or F.lit(None)).alias("last_id")
        collect_stats = (
            staged_df.groupBy(REASON_COL).agg(F.count("*").alias("n"), last_id).collect
        )
        archive = partial(self._keep_copy, staged_df, inserted_df)
        audit = partial(self._audit, inserted_df, n_rows)
        stats, _, _, *n_initial_stubs = run_concurrently(
            spark, [collect_stats, archive, audit, *initial_stub_actions]
        )

        counts = {row[REASON_COL]: row.n for row in stats}
        return replace(
            receipt,
            content=receipt.content or content,
            n_inserted=counts.pop(None, 0),
            rejected=counts,
            stubs={
                parent.name: n
                for parent, n in zip(
                    batch.backfills, n_delta_stubs + n_initial_stubs, strict=True
                )
            },
            last_id=next(
                (row.last_id for row in stats if row[REASON_COL] is None), None
            ),
        )

    def _clean(self, raw_df: DataFrame) -> DataFrame:
        """Clean the raw rows, and assign row ids if the table has them and is not a fact table."""
        clean, *inputs = _CLEANING[self.table]
        rows = clean(raw_df, *map(self._input, inputs))
        return (
            add_sequential_ids(rows, self.table.row_id)
            if self.table.row_id and not self.table.is_fact
            else rows
        )

    def _note_offer(self, raw_df: DataFrame) -> tuple[DataFrame, str]:
        fingerprints = raw_df.select(POSITION, row_fingerprint(self.table.extract))
        staged_fingerprints = materialize(
            fingerprints, self.staging / OFFERED, codec=TABLE_CODEC
        )
        return staged_fingerprints, content_of(staged_fingerprints)

    def _stage_rows(
        self, rows: DataFrame, fingerprints: DataFrame, n_rows: int, scratch: Location
    ) -> DataFrame:
        """Assign ids to fact rows, flag key violations and stage the result. Rejected rows leave gaps in the ids."""
        table = self.table
        if table.is_fact:
            # Cleaning neither adds nor drops fact rows, so reuse the fingerprint positions to avoid an extract scan.
            rows = add_sequential_ids(rows, table.row_id, positions=fingerprints)
        validated_df = self._screen(rows, n_rows, scratch).withColumn(
            DELTA_DATE, F.lit(self.batch.day)
        )
        return self.warehouse.stage_rows(self.staging, table, validated_df, n_rows)

    def _screen(self, rows: DataFrame, n_rows: int, scratch: Location) -> DataFrame:
        table, warehouse = self.table, self.warehouse
        for parent in table.requires:
            parent_df = self._input(parent)
            n_buckets = warehouse.fit_buckets(parent, n_rows)
            skew_threshold = (
                hot_key_threshold() if parent.key == table.bucket_key else None
            )
            rows = screen_foreign_key(
                rows,
                parent.key,
                parent_df,
                n_buckets,
                n_rows,
                scratch / parent.name,
                skew_threshold,
            )
        if table.row_id:
            self._wait_for(table)
            rows = rows.withColumn(
                table.row_id, F.col(table.row_id) + warehouse.ledger.next_id(table.name)
            )
        # Row ids are unique by construction, and cleaning deduplicates geolocation rows by zip code.
        if table.key == table.row_id or (
            table is model.GEOLOCATION and self._stored(table) is None
        ):
            return rows
        salted_df = salt_hot_keys(rows, table.key)
        existing_df = self._stored(table)
        n_buckets = warehouse.fit_buckets(table, n_rows) if table.bucket_key else None
        return screen_primary_key(salted_df, table.key, existing_df, n_buckets, n_rows)

    def _make_stand_ins(self) -> None:
        """Build the fallback parent DataFrames early so they are ready for stub generation."""
        for parent in self.batch.backfills:
            _resolve_rows(self.batch.given.get(parent))

    def _stub_actions(
        self, child_df: DataFrame, n_rows: int
    ) -> list[Callable[[], int]]:
        """Return one callable per backfilled parent that stages and counts the stub rows ``child_df`` needs."""

        def stage_stubs(parent: Table) -> int:
            parent_keys = self._known_keys(parent)
            n_stubs = self.warehouse.stage_stubs(
                self.staging, parent, child_df, parent_keys, n_rows, self.batch.day
            )
            if self.batch.audit:
                # Check in two steps, because a union with the stubs would lose the stored keys' bucketing.
                missing_keys = find_missing_parent_keys(
                    child_df,
                    parent.key,
                    parent_keys,
                    self.warehouse.n_buckets(parent),
                    n_rows,
                )
                stubs = self.warehouse.staged_stubs(self.staging, parent)
                self._refuse_defects(
                    self._orphans([missing_keys], {parent: stubs}, n_rows)
                )
            return n_stubs

        return [partial(stage_stubs, parent) for parent in self.batch.backfills]

    def _keep_copy(self, staged_df: DataFrame, inserted_df: DataFrame) -> None:
        if self.batch.day:
            cleaned_df = staged_df.filter(
                F.col("accepted") | ~F.col(REASON_COL).isin(*cleaning.CLEANING_REASONS)
            )
            archive_df = cleaned_df.select(POSITION, *self.table.columns)
            archive_df.write.parquet(
                (self.staging / ARCHIVE).uri, compression=TABLE_CODEC
            )
        else:
            write_csv(inserted_df, (self.staging / NORMALIZED).uri, codec="gzip")

    def _report_invalid_times(self, raw_df: DataFrame) -> None:
        if self.table.extract.times:
            # Rebalance to avoid writing one small file per scan task.
            invalid_df = invalid_times(raw_df, self.table.extract.times).hint(
                "rebalance"
            )
            invalid_df.write.parquet((self.staging / INVALID_TIMES).uri)

    def _audit(self, inserted_df: DataFrame, n_rows: int) -> None:
        """Check for null, duplicate and orphaned keys if auditing is enabled.

        Backfilled parents are checked when their stubs are staged. Staged rows are read as a bucketed table, so
        checking the bucket key requires no shuffle.
        """
        table = self.table
        if self.batch.audit:
            parents = {
                parent: self._input(parent)
                for parent in table.looks_up + table.requires
            }
            primary_key_df = inserted_df
            child_dfs = [inserted_df]
            if table.is_fact:
                facts = self.warehouse.staged_buckets(self.staging, table).read_facts(
                    table.columns
                )
                child_dfs = [facts.ordinary, facts.apart]
            elif table.bucket_key:
                primary_key_df = self.warehouse.staged_buckets(
                    self.staging, table
                ).read(table.columns)
            violations = {
                f"{table.key} is null or repeated": find_invalid_keys(
                    primary_key_df, table.key
                )
            }
            self._refuse_defects(violations | self._orphans(child_dfs, parents, n_rows))

    def _orphans(
        self, child_dfs: list[DataFrame], parents: dict[Table, DataFrame], n_rows: int
    ) -> dict[str, DataFrame]:
        """Return the foreign keys in ``child_dfs`` that are missing from each parent, keyed by violation message."""
        return {
            f"{parent.key} is missing from {parent.name}": union_all(
                find_missing_parent_keys(
                    df, parent.key, parent_df, self.warehouse.n_buckets(parent), n_rows
                )
                for df in child_dfs
            )
            for parent, parent_df in parents.items()
        }

    def _refuse_defects(self, violations: dict[str, DataFrame]) -> None:
        """Raise :class:`KeyViolation` if any of the DataFrames is non-empty, checking them all in a single query."""
        violations_df = union_all(
            keys.select(F.lit(message).alias("defect"))
            for message, keys in violations.items()
        )
        if violation := violations_df.orderBy("defect").first():
            raise KeyViolation(f"{self.table.name}.{violation.defect}")

    def _stored(self, table: Table) -> DataFrame | None:
        """Return the rows in ``table`` once earlier loads are published, or None if it is empty."""
        self._wait_for(table)
        return (
            self.stored.read(table)
            if self.warehouse.ledger.row_count(table.name)
            else None
        )

    def _known_keys(self, parent: Table) -> DataFrame:
        """Return the keys that need no stub row because they exist in the parent table or its fallback data."""
        sources = [
            df
            for df in (
                self._stored(parent),
                _resolve_rows(self.batch.given.get(parent)),
            )
            if df is not None
        ]
        return union_all(
            df.select(parent.key) for df in sources or [self.warehouse.read(parent)]
        )

    def _input(self, source: Table | Extract) -> DataFrame:
        """Return a lookup, or a parent table as of the batch date, even if later batches were loaded first."""
        if source in self.batch.given:
            return _resolve_rows(self.batch.given[source])
        if isinstance(source, Table):
            self._wait_for(source)
            if self.warehouse.is_loaded(source):
                return (
                    self.stored.read(source)
                    .filter(up_to_batch(self.batch.day))
                    .drop(DELTA_DATE)
                )
        raise LookupError(f"{self.table.name} cannot be loaded without {source.name}")

    def _wait_for(self, table: Table) -> None:
        """Block until all earlier loads that insert into ``table`` are published."""
        for batch, future in self.earlier:
            if table is batch.table or table in batch.backfills:
                future.result()
