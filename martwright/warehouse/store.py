"""The warehouse's storage layout and the commit protocol for staged loads.

::

    tables/<table>/generation=<n>/                    Parquet data; each compaction starts a new generation
        batch=<day>/load=<name>/                      rows written by one load
        _buckets                                      the bucket count, if the table is bucketed
    quarantine/<table>/batch=<day>/load=<name>/       rejected rows, with the rejection reason
    released/<table>/batch=<day>/load=<name>/         markers for quarantined rows loaded later, with their stored id
    invalid_times/<table>/batch=<day>/load=<name>/    timestamp strings that could not be parsed
    normalized/<table>/batch=initial/load=<name>/     the cleaned initial rows as gzipped CSV
    archive/<table>/batch=<day>/load=<name>/          each cleaned delta
    offered/<table>/batch=<day>/load=<name>/          a fingerprint of each raw row, to detect redelivery
    staging/                                          loads in progress
    ledger/                                           receipts of completed loads

A load writes all its output to a staging folder and saves its receipt there. The rest of the commit consists only of
renames: stubs, then rows, then the receipt. A run that finds a staged receipt completes those renames, so a load
interrupted at any point is neither lost nor duplicated, and referential integrity holds throughout.

A warehouse supports one writer at a time. A run checks for concurrent writes before publishing, but holds no lock.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.batches import (
    INITIAL,
    format_batch_name,
    parse_batch_date_column,
)
from martwright.operators.cleaning import conform_to_schema
from martwright.operators.contents import FINGERPRINT_COL
from martwright.operators.integrity import REASON_COL, find_missing_parent_keys
from martwright.operators.joins import HOT_KEY_COL
from martwright.runtime import TABLE_CODEC, create_small_dataframe, quote_sql_string
from martwright.schemas import DELTA_DATE, POSITION, Columns, to_ddl
from martwright.sources.bucketed import (
    APART,
    BucketLayout,
    BucketedFacts,
    bucket_count,
    external_table_ddl,
)
from martwright.sources.files import Location, OwnedFolder
from martwright.warehouse.ledger import LoadLedger, LoadReceipt
from martwright.warehouse.model import TABLES, TABLES_BY_NAME, Table

log = logging.getLogger(__name__)

# Subfolders of a staging folder.
ROWS = "rows"
STUBS = "stubs"
REWRITTEN = "rewritten"
# Staging subfolders that are published to the warehouse zone of the same name.
INVALID_TIMES = "invalid_times"
NORMALIZED = "normalized"
ARCHIVE = "archive"
OFFERED = "offered"
RELEASED = "released"

QUARANTINE = "quarantine"

LINEAGE = {POSITION: "bigint", DELTA_DATE: "date", "is_stub": "boolean"}
"""Lineage columns stored with every row."""

# Names of catalog table properties.
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key."
_GENERATION = "generation"


class LoadStep(StrEnum):
    """The steps at which a load reports its progress."""

    STUBS_STORED = "stubs stored"
    ROWS_STORED = "rows stored"
    RECORDED = "recorded"


ProgressCallback = Callable[[LoadReceipt, LoadStep], None]


def log_progress(receipt: LoadReceipt, step: LoadStep) -> None:
    log.info("%s, batch %s: %s", receipt.table, receipt.batch, step)


class RunStopped(Exception):
    """Raised when a run is stopped on request. The next run resumes where it stopped."""


class ConcurrentWriteError(Exception):
    """Raised when another run modified the warehouse during this run's key validation. Retrying is safe."""


def stop_after(table: Table, day: date | None, step: LoadStep) -> ProgressCallback:
    """Return a progress callback that stops the run at the given step of a batch, for example to test recovery."""

    def on_progress(receipt: LoadReceipt, current_step: LoadStep) -> None:
        log_progress(receipt, current_step)
        if (receipt.table, receipt.batch, current_step) == (
            table.name,
            format_batch_name(day),
            step,
        ):
            raise RunStopped(
                f"{table.name}, batch {receipt.batch}: stopped after {step}"
            )

    return on_progress


class Warehouse:
    """A single run's handle to the warehouse at ``location``.

    ``database`` names the catalog database whose tables are refreshed after each load. ``progress`` is called at
    every :class:`LoadStep`; if it raises, the run stops at that step.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        progress: ProgressCallback = log_progress,
    ):
        self.spark = spark
        self.root = Location(spark, location)
        self.database = database
        self.progress = progress
        self.ledger = LoadLedger(self.root / "ledger")
        self._open_buckets()
        self._fitting = threading.Lock()

    def folder_of(self, table_name: str, generations_ahead: int = 0) -> Location:
        generation = self.ledger.generation(table_name) + generations_ahead
        return self.root / "tables" / table_name / f"generation={generation}"

    def n_buckets(self, table: Table) -> int | None:
        """Return the table's bucket count, or None if it is not bucketed or has no count yet."""
        return self.buckets[table.name].count if table.bucket_key else None

    def fit_buckets(self, table: Table, n_rows: int) -> int:
        """Set and return the bucket count shared by tables with this bucket key, sized for ``n_rows`` if unset."""
        cobucketed_layouts = [
            layout for layout in self.buckets.values() if layout.key == table.bucket_key
        ]
        with self._fitting:
            count = max(
                layout.count or 0 for layout in cobucketed_layouts
            ) or bucket_count(self.spark, n_rows)
            for layout in cobucketed_layouts:
                layout.count = count
        return count

    def is_loaded(self, table: Table) -> bool:
        """Return whether the table's initial load has completed."""
        return self.ledger.find(table.name, INITIAL) is not None

    def read(self, table: Table, *lineage_cols: str) -> DataFrame:
        """Read the table. ``lineage_cols`` may add ``delta_date`` (of the insert), ``is_stub`` and ``src_pos``."""
        return self._read(
            self.folder_of(table.name),
            _get_columns_with_lineage(table, lineage_cols),
            recursiveFileLookup=True,
        )

    def read_by_key(self, table: Table, *lineage_cols: str) -> DataFrame:
        """Read the table for a join on its primary key, avoiding a shuffle if it is bucketed by that key."""
        if table.bucket_key == table.key:
            return self.buckets[table.name].read(
                _get_columns_with_lineage(table, lineage_cols)
            )
        return self.read(table, *lineage_cols)

    def read_facts(self, table: Table) -> BucketedFacts:
        """Read a fact table (items, payments or reviews) for a join with the orders from :meth:`read_by_key`."""
        return self.buckets[table.name].read_facts(table.columns)

    def quarantine(self, table: Table) -> DataFrame:
        """Return the rows still in quarantine, with their source position, batch date and rejection reason."""
        return (
            self.ever_quarantined(table)
            .filter("stored_id IS NULL")
            .drop("load", "stored_id")
        )

    def ever_quarantined(self, table: Table) -> DataFrame:
        """Return all rows ever quarantined, with the ``load`` that rejected each. Released rows have a ``stored_id``."""
        quarantined = self._read_zone(
            QUARANTINE,
            table,
            table.columns | {POSITION: "bigint", REASON_COL: "string"},
        )
        releases = self._read_zone(
            RELEASED,
            table,
            {"origin": "string", POSITION: "bigint", "stored_id": "bigint"},
        )
        releases = releases.select(F.col("origin").alias("load"), POSITION, "stored_id")
        joined = quarantined.withColumn("load", F.concat_ws("/", "batch", "load")).join(
            releases, ["load", POSITION], "left"
        )
        return joined.select(
            *table.columns, POSITION, DELTA_DATE, REASON_COL, "load", "stored_id"
        )

    def invalid_times(self, table: Table) -> DataFrame:
        """Return the timestamp values in the table's extracts that could not be parsed."""
        columns = {
            "column_name": "string",
            POSITION: "bigint",
            "raw_value": "string",
            REASON_COL: "string",
        }
        return self._read_zone(INVALID_TIMES, table, columns).select(
            *columns, DELTA_DATE
        )

    def archive(self, table: Table) -> DataFrame:
        """Return the table's cleaned deltas with their ``delta_date``, including rows that failed key validation."""
        columns = {POSITION: "bigint"} | table.columns
        return self._read_zone(ARCHIVE, table, columns).select(*columns, DELTA_DATE)

    def offered(self, table: Table, day: date | None) -> DataFrame:
        """Return the fingerprints of all raw rows received for the table in the given day's batch."""
        return self._read(
            self.root / OFFERED / table.name / f"batch={format_batch_name(day)}",
            {FINGERPRINT_COL: "bigint"},
        )

    def declare(self, table: Table) -> None:
        """Register the table in the catalog database, or point it at the current generation.

        Parquet tables have no constraints, so the keys are recorded as table properties and enforced at load time. A
        bucketed table that is already loaded is registered with its bucket spec, so a single-key lookup reads one bucket.
        """
        qualified_name = f"`{self.database}`.{table.name}"
        folder = self.folder_of(table.name)
        if self.spark.catalog.tableExists(qualified_name):
            if dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
            ).get(_GENERATION) in (None, folder.name):
                return
            # The table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE {qualified_name}")
        folder.make_folder()
        properties = {PRIMARY_KEY: table.key, _GENERATION: folder.name}
        properties |= {
            FOREIGN_KEY + parent.key: parent.name for parent in table.parents
        }
        bucket_clause = self.buckets[table.name].clause() if table.bucket_key else ""
        properties_sql = ", ".join(
            f"{quote_sql_string(key)} = {quote_sql_string(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"{external_table_ddl(qualified_name, table.columns, folder.qualified(), bucket_clause)} TBLPROPERTIES ({properties_sql})"
        )

    def new_staging(self, label: str) -> OwnedFolder:
        return OwnedFolder(self.root / "staging", label)

    def stage_rows(
        self, staging: Location, table: Table, validated: DataFrame, n_rows: int
    ) -> DataFrame:
        """Write about ``n_rows`` validated rows once, partitioned into accepted and rejected, and read them back.

        If the table is bucketed by its primary key, the rows must already be aligned with its buckets. Publishing
        moves the accepted rows into the table and quarantines the rest.
        """
        marker_cols = {REASON_COL: "string"} | (
            {HOT_KEY_COL: "boolean"} if HOT_KEY_COL in validated.columns else {}
        )
        conformed = conform_to_schema(
            validated.withColumn("is_stub", F.lit(False)),
            table.columns | LINEAGE | marker_cols,
        )
        flagged = conformed.withColumn("accepted", F.col(REASON_COL).isNull())
        folder = staging / ROWS
        if table.is_fact:
            self.fit_buckets(table, n_rows)
            with OwnedFolder(staging, "hot-keys") as scratch:
                flagged = self.buckets[table.name].align_facts(flagged, n_rows, scratch)
                self.buckets[table.name].write(flagged, folder, "accepted", APART)
        elif table.bucket_key:
            self.buckets[table.name].write(flagged, folder, "accepted")
        else:
            flagged.write.partitionBy("accepted").parquet(
                folder.uri, compression=TABLE_CODEC
            )
        return self.spark.read.schema(flagged.schema).parquet(folder.uri)

    def staged_buckets(self, staging: Location, table: Table) -> BucketLayout:
        """Return the bucket layout of the accepted rows that :meth:`stage_rows` wrote for a bucketed table."""
        return BucketLayout(
            staging / ROWS / "accepted=true", table.bucket_key, self.n_buckets(table)
        )

    def stage_stubs(
        self,
        staging: Location,
        parent: Table,
        children: DataFrame,
        existing_keys: DataFrame,
        n_rows: int,
        day: date | None,
    ) -> int:
        """Stage a key-only stub row for each foreign key in ``children`` that is missing from ``existing_keys``.

        ``n_rows`` is the row count of ``children``. Return the number of stubs written.
        """
        # If the parent is still empty, the child row count estimates its future size better than the stub count.
        missing_keys = find_missing_parent_keys(
            children,
            parent.key,
            existing_keys,
            self.fit_buckets(parent, n_rows),
            n_rows,
        )
        stubs = conform_to_schema(
            missing_keys.withColumns({DELTA_DATE: F.lit(day), "is_stub": F.lit(True)}),
            parent.columns | LINEAGE,
        )
        layout = self.buckets[parent.name]
        layout.write(layout.align(stubs), staging / STUBS / parent.name)
        return self.staged_stubs(staging, parent).count()

    def staged_stubs(self, staging: Location, parent: Table) -> DataFrame:
        """Read the keys written by :meth:`stage_stubs`."""
        return self._read(
            staging / STUBS / parent.name, {parent.key: parent.columns[parent.key]}
        )

    def publish(self, staging: OwnedFolder, receipt: LoadReceipt) -> LoadReceipt:
        """Commit a fully staged load. If another run has committed in the meantime, discard the load and raise."""
        if self.ledger.is_outdated():
            staging.discard()
            raise ConcurrentWriteError(
                f"another run has loaded into {self.root.uri}; {receipt.table} was not published"
            )
        for name in self.buckets.keys() & {receipt.table, *receipt.stubs}:
            self.buckets[name].record()
        receipt.save(staging)
        return self._move_in(staging, receipt)

    def finish_interrupted(self) -> None:
        """Complete any load that an earlier run left partially published."""
        for staging in (self.root / "staging").children():
            receipt = LoadReceipt.find(staging)
            if receipt and not self.ledger.find(
                receipt.table, receipt.batch, receipt.delivery
            ):
                self._move_in(staging, receipt)

    def _move_in(self, staging: Location, receipt: LoadReceipt) -> LoadReceipt:
        partition = f"batch={receipt.batch}/load={receipt.table}-{receipt.delivery}"
        for parent in receipt.stubs:
            _move_remaining(
                staging / STUBS / parent, self.folder_of(parent) / partition
            )
        self.progress(receipt, LoadStep.STUBS_STORED)

        _move_remaining(
            staging / ROWS / "accepted=true", self.folder_of(receipt.table) / partition
        )
        _move_remaining(
            staging / ROWS / "accepted=false",
            self.root / QUARANTINE / receipt.table / partition,
        )
        for zone in (INVALID_TIMES, NORMALIZED, ARCHIVE, OFFERED, RELEASED):
            _move_remaining(
                staging / zone, self.root / zone / receipt.table / partition
            )
        for name in receipt.rewritten:
            _move_remaining(
                staging / REWRITTEN / name, self.folder_of(name, generations_ahead=1)
            )
        if self.database:
            for name in TABLES_BY_NAME.keys() & {receipt.table, *receipt.stubs}:
                self.spark.catalog.refreshTable(f"{self.database}.{name}")
        self.progress(receipt, LoadStep.ROWS_STORED)

        recorded_receipt = self.ledger.record(receipt, staging)
        if receipt.rewritten:
            self._open_buckets()
            for name in receipt.rewritten if self.database else ():
                self.declare(TABLES_BY_NAME[name])
        self.progress(recorded_receipt, LoadStep.RECORDED)
        return recorded_receipt

    def _open_buckets(self) -> None:
        bucketed_tables = (table for table in TABLES if table.bucket_key)
        self.buckets = {
            table.name: BucketLayout(self.folder_of(table.name), table.bucket_key)
            for table in bucketed_tables
        }

    def _read_zone(self, zone: str, table: Table, columns: Columns) -> DataFrame:
        df = self._read(
            self.root / zone / table.name,
            columns | {"batch": "string", "load": "string"},
        )
        return df.withColumn(DELTA_DATE, parse_batch_date_column("batch"))

    def _read(self, folder: Location, columns: Columns, **options) -> DataFrame:
        if not folder.exists():
            return create_small_dataframe(self.spark, [], to_ddl(columns))
        return self.spark.read.schema(to_ddl(columns)).parquet(folder.uri, **options)


def _get_columns_with_lineage(table: Table, lineage_cols: tuple[str, ...]) -> Columns:
    return table.columns | {name: LINEAGE[name] for name in lineage_cols}


def _move_remaining(source: Location, target: Location) -> None:
    """Move any files still at ``source``. On an object store, an interrupted rename leaves some files behind."""
    if not source.exists():
        return
    if not target.exists():
        source.move_to(target)
        return
    for child in source.children():
        _move_remaining(child, target / child.name)
