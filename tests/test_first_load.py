"""Tests for the initial load: side outputs, failure handling and recovery."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.plans import loads
from martwright.sources.csv import read_csv
from martwright.sources.extracts import Extracts
from martwright.warehouse import inspection, loading
from martwright.warehouse.catalog import create_tables
from martwright.warehouse.loading import KeyViolation, load_initial
from martwright.warehouse.model import (
    CUSTOMER,
    DATA_ORDER,
    DATA_REVIEW,
    ITEM,
    SELLER,
    TABLES,
)
from martwright.warehouse.store import RunStopped, LoadStep, Warehouse, stop_after
from tests.small_shop import SHOP_EXTRACTS, contents
from tests.support import get_file_mtimes, collect_sorted_rows, write_extracts


def count_orphans(warehouse):
    return sum(
        row.n_violations for row in inspection.stored_foreign_keys(warehouse).collect()
    )


def test_key_referenced_by_multiple_tables_gets_one_stub(first_load):
    expected = [
        ("s1", 1000, "Itu", "São Paulo", False),
        ("s2", None, None, None, True),
        ("s3", None, None, None, True),
    ]
    assert collect_sorted_rows(first_load.read(SELLER, "is_stub")) == expected
    assert count_orphans(first_load) == 0
    assert [receipt.table for receipt in first_load.ledger.receipts] == [
        table.name for table in TABLES
    ]


def test_rejected_rows_are_quarantined_with_reason(first_load):
    quarantine_df = first_load.quarantine(CUSTOMER).select(
        "src_pos", "customer_id", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (10, "c1", "repeated_key"),
        (20, None, "null_key"),
        (30, "c2", "unknown_zip"),
    ]
    assert collect_sorted_rows(
        first_load.quarantine(DATA_REVIEW).select("order_id", "reason")
    ) == [("never", "unknown_order_id")]
    assert collect_sorted_rows(first_load.invalid_times(DATA_ORDER)) == [
        ("order_purchase_timestamp", 10, "soon", "format", None)
    ]


def test_each_cleaned_table_is_also_written_as_csv(spark, first_load):
    for table in TABLES:
        exported_df = read_csv(
            spark, (first_load.root / "normalized" / table.name).uri, table.columns
        )
        stored_df = first_load.read(table, "is_stub").filter("NOT is_stub")
        assert collect_sorted_rows(
            exported_df.select(*table.columns)
        ) == collect_sorted_rows(stored_df.drop("is_stub"))


def test_tables_and_csv_exports_are_compressed(first_load):
    root = Path(first_load.root.uri)
    footers = [
        pq.read_metadata(file)
        for zone in ("tables", "offered")
        for file in (root / zone).rglob("*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert {
        "".join(file.suffixes[-2:]) for file in (root / "normalized").rglob("part-*")
    } == {".csv.gz"}


def test_rerunning_completed_load_writes_nothing(spark, odd, loaded):
    mtimes_before = get_file_mtimes(Path(loaded))
    for job in (
        loads.initial_load,
        loads.load_orders,
        loads.load_items,
        loads.load_closed_deals,
    ):
        job(spark, odd, loaded)
    assert get_file_mtimes(Path(loaded)) == mtimes_before


def test_loading_tables_individually_in_reverse_order_matches_full_load(
    spark, shop, first_load, tmp_path
):
    for table in reversed(TABLES):
        load_initial(Warehouse(spark, str(tmp_path)), Extracts(spark, shop), [table])
    assert contents(Warehouse(spark, str(tmp_path))) == contents(first_load)


@pytest.mark.parametrize("step", list(LoadStep))
def test_interrupted_load_resumes_on_next_run(spark, shop, first_load, tmp_path, step):
    with pytest.raises(RunStopped):
        interrupted = Warehouse(
            spark, str(tmp_path), progress=stop_after(DATA_ORDER, None, step)
        )
        load_initial(interrupted, Extracts(spark, shop))
    restarted = Warehouse(spark, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "tables")
    assert restarted.is_loaded(DATA_ORDER) == (step is LoadStep.RECORDED)
    assert count_orphans(restarted) == 0

    load_initial(restarted, Extracts(spark, shop))
    assert contents(restarted) == contents(first_load)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "tables").items()
    assert not get_file_mtimes(tmp_path / "staging")


def test_recovery_completes_interrupted_rename(spark, shop, first_load, tmp_path):
    interrupted = Warehouse(
        spark, str(tmp_path), progress=stop_after(ITEM, None, LoadStep.STUBS_STORED)
    )
    with pytest.raises(RunStopped):
        load_initial(interrupted, Extracts(spark, shop), [ITEM])
    # Object stores implement rename as copy then delete, so an interruption can leave files in both locations.
    [staged_folder] = tmp_path.glob("staging/*/rows/accepted=true")
    shutil.copytree(
        staged_folder, tmp_path / "tables/item/generation=0/batch=initial/load=item-0"
    )

    restarted = Warehouse(spark, str(tmp_path))
    restarted.finish_interrupted()
    assert collect_sorted_rows(restarted.read(ITEM)) == collect_sorted_rows(
        first_load.read(ITEM)
    )
    assert restarted.quarantine(ITEM).isEmpty()


def test_failed_table_aborts_run_and_is_not_marked_loaded(
    spark, shop, first_load, tmp_path
):
    source = write_extracts(tmp_path / "source", **SHOP_EXTRACTS)
    location = str(tmp_path / "warehouse")
    (tmp_path / "source" / "raw_reviews.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    with pytest.raises(Exception, match="raw_reviews"):
        load_initial(Warehouse(spark, location), Extracts(spark, source))
    restarted = Warehouse(spark, location)
    assert [table for table in TABLES if restarted.is_loaded(table)] == list(
        TABLES[: TABLES.index(DATA_REVIEW)]
    )
    assert not get_file_mtimes(tmp_path / "warehouse" / "staging")

    load_initial(restarted, Extracts(spark, shop))
    assert contents(restarted) == contents(first_load)


def test_renamed_column_fails_load_instead_of_becoming_null(spark, tmp_path):
    source = write_extracts(tmp_path / "source", **SHOP_EXTRACTS)
    file = f"{source}/raw_payments.parquet"
    pq.write_table(
        pq.read_table(file).rename_columns({"payment_value": "amount"}), file
    )
    with pytest.raises(ValueError, match="lacks the columns payment_value"):
        loads.load_payments(spark, source, str(tmp_path / "warehouse"))
    assert not get_file_mtimes(tmp_path / "warehouse")


@pytest.mark.parametrize(
    ("screen", "table"),
    [("screen_primary_key", CUSTOMER), ("screen_foreign_key", DATA_REVIEW)],
)
def test_audit_catches_key_violations_missed_by_validation(
    spark, shop, tmp_path, monkeypatch, screen, table
):
    monkeypatch.setattr(loading, screen, lambda df, *_: df)
    with pytest.raises(KeyViolation, match=table.name):
        load_initial(Warehouse(spark, str(tmp_path)), Extracts(spark, shop), [table])
    assert not get_file_mtimes(tmp_path)


def test_catalog_tables_reflect_loads_and_creation_is_idempotent(spark, shop, tmp_path):
    location = str(tmp_path / "the shop's data")
    warehouse = create_tables(spark, "shop", location)
    assert len(spark.catalog.listTables("shop")) == 10
    assert spark.table("shop.seller").isEmpty()
    load_initial(warehouse, Extracts(spark, shop), [SELLER])
    create_tables(spark, "shop", location)
    assert collect_sorted_rows(spark.sql("SELECT * FROM shop.seller")) == [
        ("s1", 1000, "Itu", "São Paulo")
    ]
    with pytest.raises(ValueError, match="already exists"):
        create_tables(spark, "shop", str(tmp_path / "elsewhere"))


def test_stub_backfill_is_idempotent(spark, shop, tmp_path):
    stubs = [
        ("customer", "c2", 1),
        ("product", "p2", 4),
        ("seller", "s2", 3),
        ("seller", "s3", 2),
    ]
    assert (
        collect_sorted_rows(loads.backfill_parent_stubs(spark, shop, str(tmp_path)))
        == stubs
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_sorted_rows(loads.backfill_parent_stubs(spark, shop, str(tmp_path)))
        == stubs
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_table_is_reread_only_after_it_changes(spark, shop, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    reads = []
    read_by_key = warehouse.read_by_key

    def spy_read_by_key(table, *lineage):
        reads.append((table.name, warehouse.ledger.row_count(table.name)))
        return read_by_key(table, *lineage)

    monkeypatch.setattr(warehouse, "read_by_key", spy_read_by_key)
    load_initial(warehouse, Extracts(spark, shop))
    assert len(reads) == len(set(reads))
    assert [name for name, _ in reads].count("data_order") == 1
