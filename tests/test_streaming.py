"""Test that file streams give the same result regardless of micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from martwright.plans.deltas import merge_order_deltas
from martwright.schemas import RAW_ORDERS, RAW_REVIEWS
from martwright.sources.extracts import Extracts
from martwright.sources.versions import BatchTable
from martwright.streaming.early_reviews import EarlyReviewBuffer
from martwright.streaming.loads import mark_complete, stream_deltas, stream_plain_files
from martwright.streaming.monitors import (
    DailyStatusMonitor,
    QualityMonitor,
    count_order_defects,
)
from martwright.warehouse.drop_folder import DELTA_TABLES
from martwright.warehouse.inspection import customer_activity, reviews_with_customers
from martwright.warehouse.model import DATA_ORDER, DATA_REVIEW
from martwright.warehouse.store import LoadStep, Warehouse, stop_after
from tests.odd_extracts import DAYS, generate_edge_case_rows
from tests.small_shop import MONDAY, TUESDAY, write_batch_csv, make_review
from tests.support import collect_sorted_rows, write_csv_file


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that crashes a stream after it writes to the named table, before the checkpoint commit."""
    original_write = BatchTable.write

    def run(table_name, start_query):
        def write_then_crash(table, *args):
            original_write(table, *args)
            if table.folder.name == table_name:
                raise OSError("machine lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="machine lost"
        ):
            patch.setattr(BatchTable, "write", write_then_crash)
            start_query().awaitTermination()

    return run


def write_daily_batches(root: Path, days, suffix="first"):
    for day in days:
        for table in DELTA_TABLES:
            write_batch_csv(root / table.name / f"{day}-{suffix}.csv", table, day)
    return {table: str(root / table.name) for table in DELTA_TABLES}


def write_complete_daily_batches(spark, root: Path, days):
    folders = write_daily_batches(root, days)
    for day in days:
        for table, folder in folders.items():
            mark_complete(spark, folder, table, day)
    return folders


def assert_all_deltas_applied(warehouse):
    activity_df = customer_activity(warehouse).select(
        "customer_id", "is_stub", "n_orders", "n_reviews"
    )
    assert collect_sorted_rows(activity_df) == [
        ("c1", False, 2, 2),
        ("c2", True, 1, 0),
        ("c3", False, 1, 1),
        ("c4", True, 1, 0),
    ]
    expected_reviews = [
        (0, "o1", 1, "c1", False),
        (1, "o3", 3, "c3", False),
        (2, "o5", 5, "c1", False),
    ]
    assert collect_sorted_rows(reviews_with_customers(warehouse)) == expected_reviews


@pytest.mark.parametrize("waves", [[[MONDAY, TUESDAY]], [[MONDAY], [TUESDAY]]])
def test_daily_batches_load_separately_or_together(spark, loaded, tmp_path, waves):
    for days in waves:
        folders = write_complete_daily_batches(spark, tmp_path, days)
        stream_deltas(
            Warehouse(spark, loaded), folders, str(tmp_path / "progress")
        ).awaitTermination()
    assert_all_deltas_applied(Warehouse(spark, loaded))


def test_replays_are_idempotent_and_late_rows_for_completed_day_are_loaded(
    spark, loaded, tmp_path
):
    folders = write_complete_daily_batches(spark, tmp_path, [MONDAY, TUESDAY])
    write_daily_batches(tmp_path, [TUESDAY], "copy")

    def run_stream(**options):
        stream_deltas(
            Warehouse(spark, loaded, **options), folders, str(tmp_path / "progress")
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(progress=stop_after(DATA_REVIEW, MONDAY, LoadStep.ROWS_STORED))
    run_stream()
    write_daily_batches(tmp_path, [MONDAY], "copy")
    run_stream()
    assert_all_deltas_applied(Warehouse(spark, loaded))

    late_file = tmp_path / "data_review" / "late.csv"
    write_csv_file(
        late_file, RAW_REVIEWS.columns, [make_review("o2", 2, MONDAY) | {"src_pos": 99}]
    )
    os.utime(late_file, (1_000_000, 1_000_000))
    run_stream()
    assert collect_sorted_rows(Warehouse(spark, loaded).read(DATA_REVIEW))[-1] == (
        3,
        "o2",
        2,
        None,
    )
    archived_df = (
        Warehouse(spark, loaded)
        .archive(DATA_REVIEW)
        .select("delta_date", "review_score")
    )
    assert collect_sorted_rows(archived_df) == [
        (MONDAY, 2),
        (MONDAY, 3),
        (MONDAY, 4),
        (TUESDAY, 5),
    ]


def test_plain_files_are_dated_by_filename_or_mtime_and_loaded_once(
    spark, loaded, tmp_path
):
    folders = {
        table: str(tmp_path / "drop zone" / table.name) for table in DELTA_TABLES
    }

    def write_and_ingest(*file_specs):
        for day, prefix in file_specs:
            for table, folder in folders.items():
                write_batch_csv(
                    Path(folder, f"{prefix} {day}.csv"),
                    table,
                    day,
                    with_positions=False,
                )
        stream_plain_files(
            Warehouse(spark, loaded), folders, str(tmp_path / "progress")
        ).awaitTermination()

    write_and_ingest((MONDAY, "first"), (TUESDAY, "first"), (TUESDAY, "copy"))
    write_and_ingest((MONDAY, "copy"))
    assert_all_deltas_applied(Warehouse(spark, loaded))

    undated_file = Path(folders[DATA_REVIEW], "late.csv")
    mtime = datetime(2024, 3, 9, 12, tzinfo=UTC).timestamp()
    write_csv_file(undated_file, RAW_REVIEWS.fields, [make_review("o2", 2)])
    os.utime(undated_file, (mtime, mtime))
    write_and_ingest()
    assert collect_sorted_rows(
        Warehouse(spark, loaded).read(DATA_REVIEW, "delta_date")
    )[-1] == (3, "o2", 2, None, date(2024, 3, 9))


def test_deltas_split_across_triggers_match_batch_merge(spark, odd, tmp_path):
    orders = generate_edge_case_rows(seed=1)["raw_orders"]
    folder = tmp_path / "orders"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for part, completed_days in enumerate([set(), set(DAYS)]):
        assert warehouse.read(DATA_ORDER).isEmpty()
        write_csv_file(folder / f"{part}.csv", RAW_ORDERS.columns, orders[part::2])
        for day in completed_days:
            mark_complete(spark, str(folder), DATA_ORDER, day)
        stream_deltas(
            warehouse, {DATA_ORDER: str(folder)}, str(tmp_path / "progress")
        ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(DATA_ORDER, "delta_date")
    ) == collect_sorted_rows(merge_order_deltas(spark, odd))
    assert warehouse.archive(DATA_ORDER).count() == sum(
        bool(row["delta_date"]) for row in orders
    )


@pytest.mark.parametrize("crash_at", ["orders", "released", "waiting"])
def test_early_review_is_released_exactly_once(
    spark, tmp_path, crash_after_writing, crash_at
):
    def start_query():
        return EarlyReviewBuffer(spark, str(tmp_path / "state")).start(
            folders[DATA_REVIEW], folders[DATA_ORDER]
        )

    def read_outcomes():
        return [
            row[3:]
            for row in collect_sorted_rows(
                EarlyReviewBuffer(spark, str(tmp_path / "state")).read()
            )
        ]

    direct = ("direct", None)
    pending = ("pending", None)
    folders = write_daily_batches(tmp_path, [None, MONDAY])
    start_query().awaitTermination()
    assert read_outcomes() == [direct, pending, direct, pending]

    write_daily_batches(tmp_path, [TUESDAY])
    crash_after_writing(crash_at, start_query)
    start_query().awaitTermination()
    write_batch_csv(tmp_path / "data_order" / "resent.csv", DATA_ORDER, TUESDAY)
    start_query().awaitTermination()
    assert read_outcomes() == [direct, pending, direct, ("waited", TUESDAY), direct]


def test_defects_are_counted_exactly_once_across_micro_batches(
    spark, odd, tmp_path, crash_after_writing
):
    orders = generate_edge_case_rows(seed=1)["raw_orders"]
    monitor = QualityMonitor(spark, str(tmp_path / "state"))
    for part in range(2):
        write_csv_file(
            tmp_path / "orders" / f"{part}.csv", RAW_ORDERS.columns, orders[part::2]
        )
        crash_after_writing("counts", lambda: monitor.start(str(tmp_path / "orders")))
        monitor.start(str(tmp_path / "orders")).awaitTermination()
    assert collect_sorted_rows(monitor.read()) == collect_sorted_rows(
        count_order_defects(Extracts(spark, odd).read(RAW_ORDERS))
    )
    assert monitor.read().count() == len(set(DAYS))


@pytest.mark.parametrize(
    ("days", "crash_at"), [([None, MONDAY], "orders"), ([MONDAY, None], "counts")]
)
def test_only_newer_version_updates_order_status(
    spark, tmp_path, crash_after_writing, days, crash_at
):
    monitor = DailyStatusMonitor(spark, str(tmp_path / "state"))
    for day in days:
        write_batch_csv(tmp_path / "orders" / f"{day}.csv", DATA_ORDER, day)
        crash_after_writing(crash_at, lambda: monitor.start(str(tmp_path / "orders")))
        monitor.start(str(tmp_path / "orders")).awaitTermination()
    assert collect_sorted_rows(monitor.read()) == [
        (date(2024, 3, 1), "delivered", 1),
        (date(2024, 3, 1), "shipped", 2),
    ]


def test_stream_with_trigger_interval_keeps_polling_for_files(spark, tmp_path):
    monitor = QualityMonitor(spark, str(tmp_path / "state"))
    input_folder = tmp_path / "orders"
    input_folder.mkdir()
    query = monitor.start(str(input_folder), interval="1 second")
    try:
        for day in (MONDAY, TUESDAY):
            write_batch_csv(tmp_path / f"{day}.csv", DATA_ORDER, day)
            (input_folder / f"{day}.csv").hardlink_to(tmp_path / f"{day}.csv")
            # Wait twice: the first call may return after a directory listing that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(monitor.read().select("batch", "n_rows")) == [
        (str(MONDAY), 3),
        (str(TUESDAY), 1),
    ]
