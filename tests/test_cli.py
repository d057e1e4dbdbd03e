"""End-to-end CLI tests, from raw CSV files to a merged warehouse."""

from __future__ import annotations

import json

import pytest

from martwright.cli import main
from martwright.schemas import RAW_ORDERS
from martwright.sources import extracts
from martwright.streaming.loads import mark_complete
from martwright.warehouse.model import CUSTOMER, DATA_ORDER, DATA_REVIEW, TABLES
from martwright.warehouse.store import Warehouse
from tests.small_shop import MONDAY, SHOP_EXTRACTS, TUESDAY, contents, write_batch_csv
from tests.support import collect_sorted_rows, write_csv_file


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_initial_load_from_raw_files(spark, run, first_load, tmp_path):
    source = tmp_path / "source"
    warehouse = tmp_path / "warehouse"
    for table in TABLES:
        filename = "clients.csv" if table is CUSTOMER else f"{table.extract.name}.csv"
        write_batch_csv(source / filename, table, None, with_positions=False)
    (source / "raw_states.json").write_text(json.dumps(SHOP_EXTRACTS["raw_states"]))

    assert "percentagepf" in run("create", "from_files", warehouse)
    target_args = ("--warehouse", warehouse, "--database", "from_files")
    run("load", "--source", source, "--file", "raw_customers=clients.csv", *target_args)
    assert contents(Warehouse(spark, str(warehouse))) == contents(first_load)
    assert spark.table("from_files.item").count() == 4


def test_daily_workflow(spark, run, loaded, tmp_path):
    write_batch_csv(
        tmp_path / "today" / "data_order.csv", DATA_ORDER, MONDAY, with_positions=False
    )
    assert "data_order" in run(
        "apply-deltas", tmp_path / "today", "--day", MONDAY, "--warehouse", loaded
    )

    orders = tmp_path / "orders"
    reviews = tmp_path / "reviews"
    write_batch_csv(orders / "next.csv", DATA_ORDER, TUESDAY)
    write_batch_csv(reviews / "next.csv", DATA_REVIEW, MONDAY)
    mark_complete(spark, str(orders), DATA_ORDER, TUESDAY)
    run(
        "stream",
        "--drop",
        f"data_order={orders}",
        "--warehouse",
        loaded,
        "--checkpoint",
        tmp_path / "progress",
    )
    assert Warehouse(spark, loaded).read(DATA_ORDER).count() == 5
    assert "shipped" in run(
        "monitor", "daily-status", "--orders", orders, "--state", tmp_path / "status"
    )
    assert "waited" in run(
        "hold-reviews",
        "--orders",
        orders,
        "--reviews",
        reviews,
        "--state",
        tmp_path / "held",
    )

    assert "payment: 0 rows released" in run("release", "--warehouse", loaded)
    assert "data_order" in run("compact", "--warehouse", loaded)
    assert "São Paulo" in run("mart", tmp_path / "mart", "--warehouse", loaded)
    assert "already_stored" in run("inspect", "quarantine", "--warehouse", loaded)
    assert "exported" in run(
        "export", "data_order", tmp_path / "export", "--warehouse", loaded
    )
    assert "skipped" in run(
        "export", "data_order", tmp_path / "export", "--warehouse", loaded
    )
    assert "integer" in run("infer-types", reviews)


def test_large_csv_without_multiline_fields_is_split_into_partitions(
    run, configure, monkeypatch, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write_csv_file(
        tmp_path / "raw_orders.csv",
        RAW_ORDERS.fields,
        [{"order_id": str(n)} for n in range(500)],
    )
    read_csv, parsed_dfs = extracts.read_csv, []

    def spy_read_csv(*args, **kwargs):
        parsed_dfs.append(read_csv(*args, **kwargs))
        return parsed_dfs[-1]

    monkeypatch.setattr(extracts, "read_csv", spy_read_csv)
    run("run", "preview_orders", "--source", tmp_path)
    assert parsed_dfs[0].selectExpr("spark_partition_id()").distinct().count() > 5


@pytest.mark.parametrize(
    ("extract", "field", "expected"),
    [
        (
            "raw_customers",
            "customer_id",
            [("2024-03-04", 0, "c3"), ("2024-03-05", 0, "c4"), ("initial", 0, "c1")],
        ),
        ("raw_closed_deals", "mql_id", [("initial", 0, "m1")]),
        ("raw_states", "nome", [("initial", 0, "São Paulo")]),
        ("gazetteer", "place", []),
    ],
)
def test_previews_any_extract(spark, run, shop, tmp_path, extract, field, expected):
    run(
        "preview",
        extract,
        "--first",
        1,
        "--source",
        shop,
        "--output",
        tmp_path / "preview",
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "preview")).select(
                "batch", "row_no", field
            )
        )
        == expected
    )


def test_profiles_any_csv_file(spark, run, tmp_path):
    (tmp_path / "parcels.csv").write_text(
        "net.weight,carrier name\n1,a\n2,a\n3,b\n10,b\nNA,\nNA,\n"
    )
    run("profile", tmp_path / "parcels.csv", "--output", tmp_path / "profile")
    metrics = {
        row[:3]: row.value
        for row in spark.read.parquet(str(tmp_path / "profile")).collect()
    }
    assert metrics == {
        ("rows", "", ""): 6,
        ("columns", "", ""): 2,
        ("duplicate_rows", "", ""): 1,
        ("nulls", "net_weight", ""): 2,
        ("nulls", "carrier name", ""): 2,
        ("filled", "net_weight", "bigint"): 4,
        ("filled", "carrier name", "string"): 4,
        ("outliers", "net_weight", ""): 1,
        ("lower_fence", "net_weight", ""): -2.75,
        ("upper_fence", "net_weight", ""): 9.25,
    }


def test_lists_and_runs_jobs(spark, run, shop, tmp_path):
    assert "on_time_delivery" in run("list-jobs")
    run("run", "preview_orders", "--source", shop, "--output", tmp_path / "preview")
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 5
    with pytest.raises(SystemExit, match="location"):
        run("run", "preview_orders", "--source", shop, "--location", tmp_path)
