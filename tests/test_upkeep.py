"""Tests for releasing quarantined facts, compacting tables and rebuilding the mart, including interrupts and reruns."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.plans import reports, upkeep
from martwright.sources import bucketed
from martwright.sources.extracts import Extracts
from martwright.warehouse import compaction, inspection, mart
from martwright.warehouse.catalog import create_tables
from martwright.warehouse.compaction import compact, count_files
from martwright.warehouse.model import DATA_ORDER, ITEM, PAYMENT, TABLES
from martwright.warehouse.refresh import refresh_tables
from martwright.warehouse.releases import release
from martwright.warehouse.store import RunStopped, LoadStep, Warehouse
from tests.small_shop import MONDAY, SHOP_EXTRACTS, contents
from tests.support import (
    get_executed_plan,
    get_file_mtimes,
    collect_sorted_rows,
    write_extracts,
)

EARLY_ARRIVING_FACTS = {
    "raw_items": [
        {"order_id": "o5", "product_id": "p7", "price": 5.0},
        {
            "order_id": "o1",
            "product_id": "p1",
            "seller_id": "s1",
            "price": 10.0,
            "freight_value": 1.0,
        },
        {"order_id": "never", "price": 7.0},
        {"order_id": None, "price": 8.0, "freight_value": 3.0},
        {"order_id": "o5", "seller_id": "s7", "price": 6.0, "delta_date": MONDAY},
    ],
    "raw_payments": [
        {"order_id": "o1", "payment_value": value} for value in (4.5, None, 6.5)
    ],
}


@pytest.fixture(scope="module")
def early(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("early"), **SHOP_EXTRACTS | EARLY_ARRIVING_FACTS
    )


@pytest.fixture(scope="module")
def refreshed(spark, early, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    refresh_tables(warehouse, Extracts(spark, early))
    return warehouse


@pytest.fixture
def location(refreshed, tmp_path):
    return str(shutil.copytree(refreshed.root.uri, tmp_path / "warehouse"))


def make_stop_callback(stop_step: LoadStep):
    def on_progress(_receipt, current_step: LoadStep) -> None:
        if current_step is stop_step:
            raise RunStopped(stop_step)

    return on_progress


@pytest.mark.parametrize("step", list(LoadStep))
def test_interrupted_or_repeated_release_writes_each_row_exactly_once(
    spark, location, step
):
    with pytest.raises(RunStopped):
        release(Warehouse(spark, location, progress=make_stop_callback(step)), ITEM)
    warehouse = Warehouse(spark, location)
    assert (
        inspection.stored_foreign_keys(warehouse).filter("n_violations > 0").isEmpty()
    )
    assert release(warehouse, ITEM) == 0
    assert collect_sorted_rows(
        warehouse.read(ITEM).select("orderitem_id", "price")
    ) == [(1, 10), (3, 8), (4, 5), (5, 6)]
    assert collect_sorted_rows(warehouse.quarantine(ITEM).select("order_id")) == [
        ("never",)
    ]


def test_compaction_preserves_rows_and_allows_subsequent_loads(
    spark, early, refreshed, tmp_path
):
    report = {
        row.table_name: row
        for row in upkeep.compact_warehouse(spark, early, str(tmp_path)).collect()
    }
    assert contents(Warehouse(spark, str(tmp_path))) == contents(refreshed)
    assert tuple(report["data_order"]) == ("data_order", 4, 2, 1, 5, 5, 21)
    assert all(
        report[table.name].n_rows == report[table.name].n_keys for table in TABLES
    )


def test_compaction_increases_bucket_count_after_table_growth(
    spark, location, refreshed, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 2)
    warehouse = create_tables(spark, "compacted", location)
    assert "data_order" in compact(warehouse)
    reopened = Warehouse(spark, location)
    mtimes_before = get_file_mtimes(Path(location))
    assert [reopened.n_buckets(table) for table in (DATA_ORDER, ITEM, PAYMENT)] == [
        3,
        3,
        3,
    ]
    assert contents(reopened) == contents(refreshed)
    assert collect_sorted_rows(mart.sales_mart(reopened)) == collect_sorted_rows(
        mart.sales_mart(refreshed)
    )
    assert all(
        "generation=1" in file
        for file in spark.table("compacted.data_order").inputFiles()
    )
    assert spark.table("compacted.payment").filter("order_id = 'o1'").count() == 3
    assert compact(reopened) == [] and get_file_mtimes(Path(location)) == mtimes_before


def test_compaction_splits_buckets_without_shuffle(
    spark, location, refreshed, monkeypatch
):
    monkeypatch.setattr(compaction, "bucket_count", lambda *_: 2)
    compact(Warehouse(spark, location))
    written_dfs = {}
    original_write = bucketed.BucketLayout.write

    def spy_write(layout, df, *args):
        written_dfs[Path(layout.folder.uri).name] = df
        original_write(layout, df, *args)

    monkeypatch.setattr(bucketed.BucketLayout, "write", spy_write)
    monkeypatch.setattr(compaction, "bucket_count", lambda *_: 3)
    warehouse = Warehouse(spark, location)
    compact(warehouse)
    orders_plan, payments_plan = (
        get_executed_plan(written_dfs[table.name]) for table in (DATA_ORDER, PAYMENT)
    )
    assert "Bucketed: true" in orders_plan and "Exchange" not in orders_plan
    assert (
        "Bucketed: true" in payments_plan
        and "hashpartitioning(order_id" not in payments_plan
    )
    assert warehouse.n_buckets(DATA_ORDER) == 4 and compact(warehouse) == []
    assert contents(warehouse) == contents(refreshed)
    assert collect_sorted_rows(mart.sales_mart(warehouse)) == collect_sorted_rows(
        mart.sales_mart(refreshed)
    )


def test_failed_or_interrupted_compaction_leaves_tables_readable(
    spark, location, refreshed, monkeypatch
):
    mtimes_before = get_file_mtimes(Path(location))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(compaction.BucketLayout, "align_facts", None)
        compact(Warehouse(spark, location))
    assert get_file_mtimes(Path(location)) == mtimes_before

    with pytest.raises(RunStopped):
        compact(
            Warehouse(
                spark, location, progress=make_stop_callback(LoadStep.ROWS_STORED)
            )
        )
    restarted = Warehouse(spark, location)
    assert count_files(restarted, DATA_ORDER) == 3
    assert compact(restarted) == [] and count_files(restarted, DATA_ORDER) == 1
    assert contents(restarted) == contents(refreshed)


def test_mart_overwrite_is_atomic(spark, location, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, location)
    mart_path = str(tmp_path / "mart")
    columns = [
        "orderitem_id",
        "order_status",
        "customer_state",
        "seller_state",
        "category",
        "order_paid",
        "order_score",
    ]
    assert collect_sorted_rows(
        mart.write_sales_mart(warehouse, mart_path).select(columns)
    ) == [
        (1, "shipped", "São Paulo", "São Paulo", "home", 11, 1),
        (3, None, None, None, None, None, None),
    ]
    release(warehouse, ITEM)
    assert mart.write_sales_mart(warehouse, mart_path).count() == 4
    monkeypatch.setattr(
        mart,
        "sales_mart",
        lambda _: spark.range(1).select(F.raise_error("broken row").cast("int")),
    )
    with pytest.raises(Exception, match="broken row"):
        mart.write_sales_mart(warehouse, mart_path)
    assert mart.read_sales_mart(spark, mart_path).count() == 4


def test_report_reads_warehouse_tables_instead_of_extracts(spark, empty, refreshed):
    assert collect_sorted_rows(
        reports.freight_by_distance(spark, empty, refreshed.root.uri)
    ) == [(-1, 2, 2, None)]
