"""The command line: ``python -m martwright COMMAND --help``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.profiling import profile_table
from martwright.plans import (
    deltas,
    estimates,
    history,
    loads,
    places,
    predictions,
    profiles,
    quality,
    reports,
    serving,
    statistics,
    upkeep,
)
from martwright.runtime import build_session, scratch_scope
from martwright.schemas import EXTRACTS
from martwright.sources.csv import (
    CsvFormat,
    export_csv_once,
    infer_types,
    read_csv_inferred,
    write_csv,
)
from martwright.sources.database import Database
from martwright.sources.extracts import Extracts
from martwright.streaming.early_reviews import EarlyReviewBuffer
from martwright.streaming.loads import stream_deltas, stream_plain_files
from martwright.streaming.monitors import DailyStatusMonitor, QualityMonitor
from martwright.warehouse import inspection
from martwright.warehouse.catalog import create_tables, describe_tables
from martwright.warehouse.compaction import compact
from martwright.warehouse.drop_folder import DELTA_TABLES, apply_deltas, delta_report
from martwright.warehouse.loading import load_initial
from martwright.warehouse.mart import write_sales_mart
from martwright.warehouse.mirror import mirror_warehouse
from martwright.warehouse.model import ITEM, PAYMENT, TABLES, TABLES_BY_NAME, Table
from martwright.warehouse.refresh import refresh_tables
from martwright.warehouse.releases import release
from martwright.warehouse.store import Warehouse

_PLANS = (
    *(loads, deltas, upkeep, history, serving),
    *(profiles, quality, places, statistics, reports, estimates, predictions),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _PLANS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

_EXTRACTS = {extract.name: extract for extract in EXTRACTS}
_INSPECTIONS = {
    "sizes": inspection.table_sizes,
    "batches": inspection.rows_per_batch,
    "status": inspection.first_load_status,
    "foreign-keys": inspection.stored_foreign_keys,
    "quarantine": inspection.quarantine_summary,
}
_MONITORS = {"quality": QualityMonitor, "daily-status": DailyStatusMonitor}
_RECORD_ENDS = {"lf": "\n", "crlf": "\r\n"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show or save its result."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_jobs:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    with scratch_scope():
        result = args.command(spark, args)
        if result is not None:
            _output_result(result, args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if not args.output:
        result.show(args.rows, truncate=60)
    elif args.output.endswith(".csv"):
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _list_jobs() -> None:
    """List the jobs that 'run' accepts."""
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on a folder of extracts."""
    job = JOBS[args.job]
    if args.location and "location" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} takes no --location")
    return job(
        spark,
        _open_extracts(spark, args),
        **({"location": args.location} if args.location else {}),
    )


def _preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first rows of every batch of an extract."""
    return (
        _open_extracts(spark, args)
        .preview(_EXTRACTS[args.extract], args.first)
        .orderBy("batch", "row_no")
    )


def _create(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the catalog database with its ten tables, and describe them."""
    create_tables(spark, args.name, args.location)
    return describe_tables(spark, args.name)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the first load."""
    warehouse = _open_warehouse(spark, args)
    load_initial(warehouse, _open_extracts(spark, args), args.tables)
    return inspection.table_sizes(warehouse)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load whatever is new in the extracts, and count what each batch has added."""
    warehouse = _open_warehouse(spark, args)
    refresh_tables(warehouse, _open_extracts(spark, args), since=args.since)
    return inspection.rows_per_batch(warehouse)


def _release(spark: SparkSession, args: Namespace) -> None:
    """Load the quarantined payments and items whose order has arrived since."""
    warehouse = _open_warehouse(spark, args)
    for table in (PAYMENT, ITEM):
        print(f"{table.name}: {release(warehouse, table)} rows released")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables whose files have piled up, with buckets to suit their size."""
    print(f"compacted: {', '.join(compact(_open_warehouse(spark, args))) or 'nothing'}")


def _mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the wide table of sold items from the stored tables."""
    return write_sales_mart(_open_warehouse(spark, args), args.folder)


def _apply_deltas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the new files of a drop folder, and report what each file did."""
    warehouse = _open_warehouse(spark, args)
    csv_format = _build_csv_format(args)
    receipts = apply_deltas(
        warehouse, args.folder, args.tables, csv_format, args.day, args.since
    )
    return delta_report(warehouse, receipts, csv_format)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current from one drop folder each."""
    folders = {_table(name): folder for name, folder in args.drop}
    start = stream_plain_files if args.plain else stream_deltas
    start(
        _open_warehouse(spark, args),
        folders,
        args.checkpoint,
        args.interval,
        _build_csv_format(args),
    ).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update running counts from a drop folder of orders."""
    monitor = _MONITORS[args.monitor](spark, args.state)
    monitor.start(
        args.orders, args.interval, _build_csv_format(args)
    ).awaitTermination()
    return monitor.read()


def _hold_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    """Release arriving reviews once their orders have arrived."""
    reviews = EarlyReviewBuffer(spark, args.state)
    reviews.start(
        args.reviews, args.orders, args.interval, _build_csv_format(args)
    ).awaitTermination()
    return reviews.read()


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on what a warehouse holds."""
    return _INSPECTIONS[args.report](_open_warehouse(spark, args))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table as CSV, unless the folder holds a finished export."""
    written = export_csv_once(
        _open_warehouse(spark, args).read(args.table), args.folder
    )
    print("exported" if written else "skipped: a finished export exists")


def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse into a relational database, adding the rows that it lacks."""
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    database = Database(args.url, properties, max_key_length=args.max_key_length)
    for table, n_added in mirror_warehouse(
        _open_warehouse(spark, args), database
    ).items():
        print(f"{table}: {n_added} rows added")


def _infer_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the column types of CSV files whose schema is unknown."""
    return infer_types(spark, args.path, _build_csv_format(args))


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile any table: size, types, nulls, repeated rows and outliers."""
    if args.path.rstrip("/").endswith(".csv"):
        return profile_table(
            read_csv_inferred(spark, args.path, _build_csv_format(args))
        )
    return profile_table(spark.read.parquet(args.path))


def _build_parser() -> ArgumentParser:
    session, result, csv, source, warehouse, stream = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    pairs = {"type": _pair, "action": "append", "default": []}
    session.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    session.add_argument(
        "--conf", **pairs, metavar="NAME=VALUE", help="a Spark setting"
    )
    result.add_argument(
        "--output",
        help="save the result in this new folder: as CSV if it ends in .csv, else Parquet",
    )
    result.add_argument(
        "--rows", type=int, default=100, help="rows to show without --output"
    )
    csv.add_argument(
        "--markers-as-null",
        action="store_true",
        help="read NA, NULL and the like as null in CSV text",
    )
    csv.add_argument(
        "--single-line",
        action="store_true",
        help="promise that no CSV field has a line break",
    )
    source.add_argument("--source", required=True, help="folder of raw extracts")
    source.add_argument(
        "--file",
        **pairs,
        metavar="EXTRACT=FILE",
        help="an extract whose file has another name",
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--database", help="catalog database to create or keep current"
    )
    stream.add_argument(
        "--interval", help="keep watching at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--record-end",
        choices=_RECORD_ENDS,
        help="of the files; keeps quoted line breaks as they are",
    )

    parser = ArgumentParser(
        prog="martwright", description="Clean, load and profile marketplace data."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(function: Callable, *options: ArgumentParser) -> ArgumentParser:
        name = function.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, parents=[*options, session], help=function.__doc__
        )
        command.set_defaults(command=function)
        return command

    add(_list_jobs)
    command = add(_run, source, csv, result)
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument(
        "--location",
        help="where a job keeps what it stores; by default a scratch folder",
    )
    command = add(_preview, source, csv, result)
    command.add_argument("extract", choices=_EXTRACTS)
    command.add_argument("--first", type=int, default=5, help="rows of each batch")
    command = add(_create, result)
    command.add_argument("name", help="name of the database")
    command.add_argument("location", help="folder of the warehouse")
    command = add(_load, source, warehouse, csv, result)
    command.add_argument("--tables", type=_table, nargs="+", default=TABLES)
    command = add(_refresh, source, warehouse, csv, result)
    command.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="trust loaded days before this",
    )
    add(_release, warehouse)
    add(_compact, warehouse)
    command = add(_mart, warehouse, result)
    command.add_argument("folder", help="holds the versions of the mart")
    command = add(_apply_deltas, warehouse, csv, result)
    command.add_argument("folder", help="holds <yyyy-MM-dd>/<table>.csv")
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the folder holds this day's files directly",
    )
    command.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="leave out earlier days",
    )
    command.add_argument(
        "--tables",
        type=_table,
        nargs="+",
        default=DELTA_TABLES,
        help="files of others are skipped",
    )
    command = add(_stream, warehouse, stream, csv)
    command.add_argument("--drop", **pairs, required=True, metavar="TABLE=FOLDER")
    command.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    command.add_argument(
        "--plain", action="store_true", help="the files lack src_pos and delta_date"
    )
    command = add(_monitor, stream, csv, result)
    command.add_argument("monitor", choices=_MONITORS)
    command.add_argument("--orders", required=True, help="drop folder of order files")
    command.add_argument(
        "--state", required=True, help="folder for the counts and the stream's progress"
    )
    command = add(_hold_reviews, stream, csv, result)
    command.add_argument("--reviews", required=True, help="drop folder of review files")
    command.add_argument("--orders", required=True, help="drop folder of order files")
    command.add_argument(
        "--state",
        required=True,
        help="folder for the reviews and the stream's progress",
    )
    command = add(_inspect, warehouse, result)
    command.add_argument("report", choices=_INSPECTIONS)
    command = add(_export, warehouse)
    command.add_argument("table", type=_table)
    command.add_argument("folder")
    command = add(_mirror, warehouse)
    command.add_argument("url", help="JDBC URL")
    command.add_argument(
        "--properties", help="JSON file with the login and other JDBC properties"
    )
    command.add_argument(
        "--max-key-length",
        type=int,
        default=Database.max_key_length,
        help="bytes of a text key",
    )
    command = add(_infer_types, csv, result)
    command.add_argument("path")
    command = add(_profile, csv, result)
    command.add_argument("path", help="CSV if it ends in .csv, else Parquet")
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _table(name: str) -> Table:
    if name not in TABLES_BY_NAME:
        raise ArgumentTypeError(
            f"unknown table {name!r}; choose from {', '.join(TABLES_BY_NAME)}"
        )
    return TABLES_BY_NAME[name]


def _build_csv_format(args: Namespace) -> CsvFormat:
    record_end = _RECORD_ENDS.get(getattr(args, "record_end", None))
    return CsvFormat(
        False if args.single_line else None, args.markers_as_null, record_end
    )


def _open_extracts(spark: SparkSession, args: Namespace) -> Extracts:
    return Extracts(spark, args.source, _build_csv_format(args), dict(args.file))


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return (
        create_tables(spark, args.database, args.warehouse)
        if args.database
        else Warehouse(spark, args.warehouse)
    )
