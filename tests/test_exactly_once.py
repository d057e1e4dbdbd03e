"""Tests for exactly-once loading, including late-arriving rows and overlapping ingestion paths."""

from __future__ import annotations

import pytest

from martwright.plans import deltas, loads
from martwright.schemas import RAW_REVIEWS
from martwright.streaming.loads import mark_complete, stream_deltas
from martwright.warehouse import inspection
from martwright.warehouse.drop_folder import apply_deltas
from martwright.warehouse.model import DATA_ORDER, DATA_REVIEW
from martwright.warehouse.store import Warehouse
from tests.small_shop import (
    MONDAY,
    SHOP_EXTRACTS,
    TUESDAY,
    customer,
    make_order,
    make_review,
)
from tests.support import collect_sorted_rows, write_csv_file, write_extracts


def write_shop_extracts(folder, **extra_rows) -> str:
    return write_extracts(
        folder,
        **SHOP_EXTRACTS
        | {name: SHOP_EXTRACTS[name] + rows for name, rows in extra_rows.items()},
    )


@pytest.mark.parametrize(
    "routes", ["merge drop stream", "drop stream merge", "stream merge drop"]
)
def test_batch_is_loaded_once_across_ingestion_paths(spark, loaded, tmp_path, routes):
    batch = [
        make_review("o1", 3, MONDAY),
        make_review("o2", 4, MONDAY),
        make_review("o2", 4, MONDAY),
    ]
    source = write_extracts(tmp_path / "source", raw_reviews=batch)
    write_csv_file(
        tmp_path / "drop" / "data_review.csv", RAW_REVIEWS.fields, batch[::-1]
    )
    stream_folder = tmp_path / "watched"
    write_csv_file(
        stream_folder / "all.csv",
        RAW_REVIEWS.columns,
        [row | {"src_pos": n} for n, row in enumerate(batch)],
    )
    mark_complete(spark, str(stream_folder), DATA_REVIEW, MONDAY)
    for route in routes.split():
        warehouse = Warehouse(spark, loaded)
        if route == "merge":
            deltas.merge_review_deltas(spark, source, loaded)
        elif route == "drop":
            apply_deltas(warehouse, str(tmp_path / "drop"), day=MONDAY)
        else:
            stream_deltas(
                warehouse, {DATA_REVIEW: str(stream_folder)}, str(tmp_path / "progress")
            ).awaitTermination()
        assert collect_sorted_rows(
            Warehouse(spark, loaded).read(DATA_REVIEW).select("review_score")
        ) == [(1,), (3,), (4,), (4,)]


def test_modified_file_appends_only_new_rows(spark, loaded, tmp_path):
    for scores in ([3, 4], [4, 3, 3, 5], [5]):
        write_csv_file(
            tmp_path / "today" / "data_review.csv",
            RAW_REVIEWS.fields,
            [make_review("o1", n) for n in scores],
        )
        apply_deltas(Warehouse(spark, loaded), str(tmp_path / "today"), day=MONDAY)
    reviews_df = (
        Warehouse(spark, loaded).read(DATA_REVIEW).select("review_id", "review_score")
    )
    assert collect_sorted_rows(reviews_df) == [(0, 1), (1, 3), (2, 4), (3, 3), (4, 5)]


@pytest.mark.parametrize(
    "job",
    [
        deltas.merge_order_deltas,
        deltas.upsert_order_deltas,
        deltas.complete_customer_stubs,
    ],
)
def test_late_rows_for_latest_day_are_loaded(spark, shop, tmp_path, job):
    late_rows = {
        "raw_orders": [make_order("o6", "c9", day=TUESDAY)],
        "raw_customers": [customer("c8", day=TUESDAY)],
    }
    updated_source = write_shop_extracts(tmp_path / "source", **late_rows)
    store = str(tmp_path / "store")
    n_before = job(spark, shop, store).count()
    rows_after = collect_sorted_rows(job(spark, updated_source, store))
    assert len(rows_after) > n_before and rows_after == collect_sorted_rows(
        job(spark, updated_source)
    )


@pytest.mark.parametrize(
    "job", [deltas.upsert_order_deltas, deltas.bulk_load_all_or_nothing]
)
def test_late_rows_for_closed_day_are_rejected(spark, shop, tmp_path, job):
    job(spark, shop, str(tmp_path / "store"))
    with pytest.raises(ValueError, match=str(MONDAY)):
        job(
            spark,
            write_shop_extracts(
                tmp_path / "source", raw_orders=[make_order("o6", "c1", day=MONDAY)]
            ),
            str(tmp_path / "store"),
        )


def test_fact_merge_also_updates_existing_parent_tables(spark, loaded, tmp_path):
    item = {
        "order_id": "o4",
        "product_id": "p9",
        "seller_id": "s9",
        "delta_date": MONDAY,
    }
    assert (
        deltas.merge_item_deltas(
            spark, write_shop_extracts(tmp_path / "source", raw_items=[item]), loaded
        ).count()
        == 5
    )
    warehouse = Warehouse(spark, loaded)
    assert warehouse.read(DATA_ORDER).count() == 5
    assert (
        inspection.stored_foreign_keys(warehouse).filter("n_violations > 0").isEmpty()
    )
    # Tuesday's order is already loaded, but its Monday review is still rejected because it arrived before the order.
    reviews_df = deltas.merge_review_deltas(spark, str(tmp_path / "source"), loaded)
    assert collect_sorted_rows(reviews_df.select("review_id", "review_score")) == [
        (0, 1),
        (1, 3),
        (2, 5),
    ]


def test_parent_tables_cannot_be_added_to_standalone_fact_table(spark, shop, tmp_path):
    deltas.merge_payment_deltas(spark, shop, str(tmp_path))
    with pytest.raises(ValueError, match="payment cannot be kept both"):
        loads.initial_load(spark, shop, str(tmp_path))
