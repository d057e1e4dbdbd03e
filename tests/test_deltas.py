"""Tests for delta loads: drop folder ingestion, replays, interruptions and upserts."""

from __future__ import annotations

import os
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.plans import deltas
from martwright.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_REVIEWS
from martwright.sources import bucketed
from martwright.sources.extracts import Extracts
from martwright.warehouse import inspection, upserts
from martwright.warehouse.catalog import create_tables
from martwright.warehouse.compaction import compact
from martwright.warehouse.drop_folder import DELTA_TABLES, apply_deltas, delta_report
from martwright.warehouse.loading import Batch, load_batches
from martwright.warehouse.model import CUSTOMER, DATA_ORDER, DATA_REVIEW, PAYMENT
from martwright.warehouse.store import (
    ConcurrentWriteError,
    RunStopped,
    LoadStep,
    Warehouse,
    stop_after,
)
from tests.small_shop import (
    MONDAY,
    SHOP_EXTRACTS,
    TUESDAY,
    contents,
    write_batch_csv,
    make_order,
    make_review,
)
from tests.support import (
    get_file_mtimes,
    collect_sorted_rows,
    write_csv_file,
    write_extracts,
)


@pytest.fixture(scope="module")
def drops(tmp_path_factory):
    folder = tmp_path_factory.mktemp("drops")
    for day in (MONDAY, TUESDAY):
        for table in (*DELTA_TABLES, PAYMENT):
            write_batch_csv(
                folder / str(day) / f"{table.name}.csv",
                table,
                day,
                with_positions=False,
            )
    for ignored_path in (
        f"{MONDAY}/customers.csv",
        f"{MONDAY}/customer.json",
        "drafts/customer.csv",
        "customer.csv",
    ):
        write_batch_csv(folder / ignored_path, CUSTOMER, TUESDAY)
    return str(folder)


@pytest.fixture(scope="module")
def merged(spark, first_load, drops, tmp_path_factory):
    """Return the warehouse after an uninterrupted delta load from the drop folder."""
    warehouse = Warehouse(
        spark,
        str(
            shutil.copytree(
                first_load.root.uri, tmp_path_factory.mktemp("merged") / "copy"
            )
        ),
    )
    apply_deltas(warehouse, drops)
    return warehouse


def test_replay_is_idempotent_and_reports_original_counts(spark, merged, drops):
    mtimes_before = get_file_mtimes(Path(merged.root.uri))
    reopened = Warehouse(spark, merged.root.uri)
    assert collect_sorted_rows(
        delta_report(reopened, apply_deltas(reopened, drops))
    ) == [
        (MONDAY, "customer", False, 1, 1, 0, 4),
        (MONDAY, "data_order", False, 3, 2, 1, 4),
        (MONDAY, "data_review", False, 2, 1, 0, 2),
        (MONDAY, "payment", True, 1, 0, 0, None),
        (TUESDAY, "customer", False, 1, 0, 0, 4),
        (TUESDAY, "data_order", False, 1, 1, 0, 5),
        (TUESDAY, "data_review", False, 1, 1, 0, 3),
    ]
    assert get_file_mtimes(Path(merged.root.uri)) == mtimes_before


def test_merge_keeps_existing_rows_and_continues_review_id_sequence(merged):
    assert (
        merged.read(DATA_ORDER).filter("order_id = 'o1'").first().order_status
        == "shipped"
    )
    assert merged.read(CUSTOMER, "is_stub").filter("customer_id = 'c4'").first().is_stub
    assert collect_sorted_rows(
        merged.read(DATA_REVIEW).select("review_id", "review_score")
    ) == [(0, 1), (1, 3), (2, 5)]


def test_archive_contains_full_cleaned_batches(merged):
    archive_df = merged.archive(DATA_ORDER)
    expected = [(MONDAY, "o1"), (MONDAY, "o3"), (MONDAY, "o4"), (TUESDAY, "o5")]
    assert collect_sorted_rows(archive_df.select("delta_date", "order_id")) == expected


def test_interruptions_between_writes_do_not_lose_or_duplicate_rows(
    spark, loaded, drops, merged
):
    for stop_point in (
        (CUSTOMER, MONDAY, LoadStep.ROWS_STORED),
        (DATA_ORDER, MONDAY, LoadStep.STUBS_STORED),
        (DATA_ORDER, MONDAY, LoadStep.ROWS_STORED),
        (DATA_REVIEW, MONDAY, LoadStep.STUBS_STORED),
        (DATA_REVIEW, TUESDAY, LoadStep.ROWS_STORED),
    ):
        with pytest.raises(RunStopped):
            apply_deltas(
                Warehouse(spark, loaded, progress=stop_after(*stop_point)), drops
            )
        assert (
            inspection.stored_foreign_keys(Warehouse(spark, loaded))
            .filter("n_violations > 0")
            .isEmpty()
        )
    apply_deltas(Warehouse(spark, loaded), drops)
    assert contents(Warehouse(spark, loaded)) == contents(merged)


def test_file_overwritten_after_ingestion_is_loaded_as_new_delivery(
    spark, loaded, tmp_path
):
    for scores in ([3], [4, 5]):
        write_csv_file(
            tmp_path / "today" / "data_review.csv",
            RAW_REVIEWS.fields,
            [make_review("o1", n) for n in scores],
        )
        apply_deltas(Warehouse(spark, loaded), str(tmp_path / "today"), day=MONDAY)
    reviews_df = Warehouse(spark, loaded).read(DATA_REVIEW)
    assert collect_sorted_rows(reviews_df.select("review_id", "review_score")) == [
        (0, 1),
        (1, 3),
        (2, 4),
        (3, 5),
    ]


def test_delta_file_is_identified_by_content_not_size_or_mtime(spark, loaded, tmp_path):
    file = tmp_path / "today" / "data_review.csv"
    for mtime, score in [(1, 3), (2, 3), (1, 4), (3, 3)]:
        write_csv_file(file, RAW_REVIEWS.fields, [make_review("o1", score)])
        os.utime(file, (mtime, mtime))
        apply_deltas(Warehouse(spark, loaded), str(file.parent), day=MONDAY)
    reviews_df = Warehouse(spark, loaded).read(DATA_REVIEW)
    assert collect_sorted_rows(reviews_df.select("review_id", "review_score")) == [
        (0, 1),
        (1, 3),
        (2, 4),
    ]


def test_bucketing_is_unaffected_by_session_config(
    spark, loaded, drops, merged, configure
):
    compact(Warehouse(spark, loaded), coming={CUSTOMER: 40_000})
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    warehouse = create_tables(spark, "resized", loaded)
    apply_deltas(warehouse, drops)
    assert contents(warehouse) == contents(merged)
    for key in ("c1", "c2", "c3", "c4"):
        result_df = spark.sql(
            "SELECT customer_id FROM resized.customer WHERE customer_id = ?", [key]
        )
        assert collect_sorted_rows(result_df) == [(key,)]


def test_growing_table_is_rebucketed_during_load(
    spark, loaded, drops, merged, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 1)
    apply_deltas(Warehouse(spark, loaded), drops)
    rebucketed = Warehouse(spark, loaded)
    assert rebucketed.n_buckets(DATA_ORDER) == rebucketed.n_buckets(DATA_REVIEW) == 5
    assert contents(rebucketed) == contents(merged)


def test_applies_deltas_to_non_default_tables_when_requested(spark, loaded, drops):
    warehouse = Warehouse(spark, loaded)
    apply_deltas(warehouse, drops, tables=(DATA_ORDER, PAYMENT))
    assert collect_sorted_rows(
        warehouse.read(PAYMENT).select("payment_id", "order_id")
    ) == [(0, "o1"), (1, "o3")]


def test_since_skips_earlier_days(spark, merged, drops):
    assert {
        file.day
        for file in apply_deltas(
            Warehouse(spark, merged.root.uri), drops, since=TUESDAY
        )
    } == {TUESDAY}


def test_concurrent_write_conflict_commits_nothing(spark, shop, loaded):
    batch = Batch(CUSTOMER, Extracts(spark, shop).batch(RAW_CUSTOMERS, MONDAY), MONDAY)
    stale_writer = Warehouse(spark, loaded)
    first_writer = Warehouse(spark, loaded)
    load_batches(first_writer, [batch])
    mtimes_before = get_file_mtimes(Path(loaded))
    with pytest.raises(ConcurrentWriteError):
        load_batches(stale_writer, [batch])
    assert get_file_mtimes(Path(loaded)) == mtimes_before
    assert not get_file_mtimes(Path(loaded, "staging"))


def test_delta_is_rejected_when_lookup_table_is_not_loaded(spark, shop, tmp_path):
    batch = Batch(CUSTOMER, Extracts(spark, shop).batch(RAW_CUSTOMERS, MONDAY), MONDAY)
    with pytest.raises(LookupError, match="geolocation"):
        load_batches(Warehouse(spark, str(tmp_path)), [batch])


@pytest.mark.parametrize(
    "job",
    [
        deltas.merge_customer_deltas,
        deltas.merge_order_deltas,
        deltas.merge_review_deltas,
        deltas.merge_item_deltas,
        deltas.bulk_load_all_or_nothing,
        deltas.upsert_order_deltas,
        deltas.complete_customer_stubs,
    ],
)
def test_incremental_run_applies_only_new_batches(spark, shop, tmp_path, job):
    through_monday = {
        name: [row for row in rows if row.get("delta_date") != TUESDAY]
        for name, rows in SHOP_EXTRACTS.items()
    }
    store = tmp_path / "store"
    job(spark, write_extracts(tmp_path / "source", **through_monday), str(store))
    first_run_mtimes = get_file_mtimes(store)
    assert collect_sorted_rows(job(spark, shop, str(store))) == collect_sorted_rows(
        job(spark, shop)
    )
    second_run_mtimes = get_file_mtimes(store)
    assert first_run_mtimes.items() <= second_run_mtimes.items()
    job(spark, shop, str(store))
    assert get_file_mtimes(store) == second_run_mtimes


def test_refresh_adds_new_rows_and_is_idempotent(spark, shop, loaded):
    monday_report = [
        row
        for row in collect_sorted_rows(deltas.refresh_warehouse(spark, shop, loaded))
        if row[1] == str(MONDAY)
    ]
    expected_counts = {
        "customer": (2, 1),
        "data_order": (2, 0),
        "data_review": (1, 0),
        "payment": (1, 0),
    }
    assert {row[0]: row[2:] for row in monday_report} == expected_counts
    mtimes_before = get_file_mtimes(Path(loaded))
    deltas.refresh_warehouse(spark, shop, loaded)
    assert get_file_mtimes(Path(loaded)) == mtimes_before


def test_rejected_batch_writes_no_rows_and_does_not_block_later_batches(
    spark, tmp_path
):
    days = [date(2024, 3, day) for day in range(1, 5)]
    keys = (["a", "b"], ["c", "d", "d"], ["e", None], ["b", "c"])
    batches = zip(days, keys, strict=True)
    orders = [
        make_order(key, "c1", day=day, purchase="soon")
        for day, batch in batches
        for key in batch
    ]
    source = write_extracts(tmp_path / "source", raw_orders=orders)
    store = tmp_path / "store"
    assert [
        row[1:]
        for row in collect_sorted_rows(
            deltas.bulk_load_all_or_nothing(spark, source, str(store))
        )
    ] == [
        (2, 0, 0, True, 2, 2),
        (3, 0, 1, False, 0, 2),
        (2, 1, 0, False, 0, 2),
        (2, 0, 0, True, 1, 3),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(store)).select("order_id")) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_failed_or_stale_upsert_leaves_table_unchanged(spark, shop, tmp_path):
    extracts = Extracts(spark, shop)
    table = upserts.get_current_orders_table(spark, str(tmp_path))
    upserts.upsert_orders(table, extracts.batch(RAW_ORDERS, MONDAY), MONDAY)
    rows_before = collect_sorted_rows(table.read())
    failing_df = extracts.batch(RAW_ORDERS, TUESDAY).withColumn(
        "order_status", F.raise_error("broken row").cast("string")
    )
    with pytest.raises(Exception, match="broken row"):
        upserts.upsert_orders(table, failing_df, TUESDAY)
    with pytest.raises(ValueError, match="older"):
        upserts.upsert_orders(table, extracts.initial(RAW_ORDERS), None)
    assert collect_sorted_rows(table.read()) == rows_before

    upserts.upsert_orders(table, extracts.batch(RAW_ORDERS, TUESDAY), TUESDAY)
    assert table.read().count() == len(rows_before) + 1
