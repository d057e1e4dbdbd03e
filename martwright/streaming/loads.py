"""Streaming loads into the warehouse from one drop folder per table."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.batches import (
    parse_batch_date,
    batch_label,
    format_batch_name,
)
from martwright.operators.integrity import find_invalid_keys
from martwright.operators.rows import union_all
from martwright.runtime import materialize
from martwright.schemas import POSITION, to_ddl
from martwright.sources.csv import (
    DEFAULT_FORMAT,
    FILE_STREAM_OPTIONS,
    CsvFormat,
    stream_csv,
)
from martwright.sources.files import Location
from martwright.sources.versions import latest_version, write_version
from martwright.streaming.files import is_trailer, start
from martwright.warehouse.drop_folder import DeltaFile, load_files
from martwright.warehouse.loading import Batch, sort_batches, load_batches
from martwright.warehouse.model import TABLES_BY_NAME, Table
from martwright.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STATE_FILE = "_days.json"


@dataclass
class _DeltaStreamState:
    """Per-day state carried between micro-batches.

    ``marked`` maps each day to the tables that have marked it complete. ``waiting`` maps each day and table to
    the folders of rows that are staged but not yet loaded.
    """

    marked: dict[str, list[str]] = field(default_factory=dict)
    waiting: dict[str, dict[str, list[str]]] = field(default_factory=dict)

    def take_complete(self, tables: set[str]) -> dict[str, dict[str, list[str]]]:
        """Remove and return pending days in date order, stopping at the first not marked complete by all ``tables``."""
        complete_days = {}
        for batch in sorted(
            self.waiting.keys() | self.marked.keys(),
            key=lambda name: parse_batch_date(name) or date.min,
        ):
            if not tables.issubset(self.marked.get(batch, ())):
                log.info(
                    "batch %s is not marked complete in every folder; it and later ones wait",
                    batch,
                )
                break
            complete_days[batch] = self.waiting.pop(batch, {})
        return complete_days


def mark_complete(
    spark: SparkSession, folder: str, table: Table, day: date | None
) -> None:
    """Signal to :func:`stream_deltas` that all files for a table and day, if any, are in the drop folder.

    Writes a trailer record, which is empty except for ``delta_date``. Ending the last data file with one also works.
    """
    column_names = list(table.extract.columns)
    trailer = "," * (len(column_names) - 1) + (day.isoformat() if day else "")
    (Location(spark, folder) / f"{format_batch_name(day)}-complete.csv").write_text(
        f"{','.join(column_names)}\n{trailer}\n"
    )


def stream_deltas(
    warehouse: Warehouse,
    drop_folders: dict[Table, str],
    checkpoint: str,
    interval: str | None = None,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    add_stubs: bool = True,
) -> StreamingQuery:
    """Load incoming rows in ``delta_date`` order, with parent tables first within each day.

    A day can span any number of files and triggers, and cleaning needs all of its rows. Rows are therefore staged in
    the checkpoint folder until every drop folder has marked that day and all earlier ones complete; see
    :func:`mark_complete`. Rows that arrive after the trailer are loaded as an additional batch. Already loaded rows
    are skipped, whether Spark replays them, the source resends them or they were loaded another way.

    All folders feed one query, because separate queries could load a later day's customers ahead of an earlier
    day's orders.
    """
    spark = warehouse.spark
    landing = Location(warehouse.spark, checkpoint) / "landed"
    stream_df = union_all(
        stream_csv(spark, folder, table.extract.columns, csv_format).withColumns(
            {
                "trailer": is_trailer(table.extract),
                "table": F.lit(table.name),
                "batch": batch_label(),
            }
        )
        for table, folder in drop_folders.items()
    )

    def stage_and_load(batch_df: DataFrame, path: str) -> None:
        previous = latest_version(landing)
        state = (
            _DeltaStreamState(**json.loads((previous / _STATE_FILE).read_text()))
            if previous
            else _DeltaStreamState()
        )
        _stage_micro_batch(batch_df, Location(spark, path), state)
        batches = [
            Batch(
                table,
                partial(_read_staged_rows, landing, table, parts[table.name]),
                parse_batch_date(day),
                add_stubs=add_stubs,
            )
            for day, parts in state.take_complete(
                {table.name for table in drop_folders}
            ).items()
            for table in drop_folders
            if table.name in parts
        ]
        load_batches(warehouse, sort_batches(batches))
        (Location(spark, path) / _STATE_FILE).write_text(json.dumps(asdict(state)))

    return start(
        stream_df,
        lambda df, _: write_version(landing, partial(stage_and_load, df)),
        checkpoint,
        interval,
    )


def stream_plain_files(
    warehouse: Warehouse,
    drop_folders: dict[Table, str],
    checkpoint: str,
    interval: str | None = None,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Like :func:`stream_deltas`, for ``.csv`` files that contain only the business fields. Each file is one batch.

    The batch date is the ``yyyy-MM-dd`` in the file name, falling back to the modification date. The stream only
    discovers file paths; the files are then loaded with :func:`load_files`.
    """
    spark = warehouse.spark
    filename_date = F.regexp_substr(
        F.substring_index("path", "/", -1), F.lit(r"\d{4}-\d{2}-\d{2}")
    ).cast("date")
    day = F.coalesce(filename_date, F.to_date("modificationTime")).alias("day")

    def stream_file_paths(table: Table, folder: str) -> DataFrame:
        files_df = spark.readStream.load(
            folder,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            pathGlobFilter="*.csv",
            **FILE_STREAM_OPTIONS,
        )
        return files_df.select(day, F.lit(table.name).alias("table"), "path")

    def load_batch(batch_df: DataFrame, _epoch: str) -> None:
        files = [
            DeltaFile(row.day, TABLES_BY_NAME[row.table], Location(spark, row.path))
            for row in batch_df.collect()
        ]
        load_files(warehouse, files, csv_format)

    return start(
        union_all(
            stream_file_paths(table, folder) for table, folder in drop_folders.items()
        ),
        load_batch,
        checkpoint,
        interval,
    )


def _stage_micro_batch(
    batch_df: DataFrame, folder: Location, state: _DeltaStreamState
) -> None:
    """Stage a micro-batch partitioned by table and day, and record its partitions and trailers in ``state``."""
    partitions_df = materialize(batch_df, folder, ["trailer", "table", "batch"]).select(
        "trailer", "table", "batch"
    )
    for trailer, table, batch in partitions_df.distinct().collect():
        if trailer:
            state.marked.setdefault(batch, []).append(table)
        else:
            partition_path = f"{folder.name}/trailer=false/table={table}/batch={batch}"
            state.waiting.setdefault(batch, {}).setdefault(table, []).append(
                partition_path
            )


def _read_staged_rows(landing: Location, table: Table, parts: list[str]) -> DataFrame:
    """Read and deduplicate the staged rows for one table and day.

    Each row has a unique position, so duplicates only come from resent or replayed data. Checking positions
    first avoids the deduplication shuffle for all other batches.
    """
    df = landing.spark.read.schema(to_ddl(table.extract.columns)).parquet(
        *[(landing / part).uri for part in parts]
    )
    return df if find_invalid_keys(df, POSITION).isEmpty() else df.distinct()
