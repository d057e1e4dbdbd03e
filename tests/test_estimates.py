"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from martwright.plans import estimates
from tests.odd_extracts import generate_edge_case_rows
from tests.small_shop import MONDAY
from tests.support import get_file_mtimes, collect_sorted_rows, run_sql, write_extracts


def column(source, table, name):
    return run_sql(f"SELECT {name} FROM {table}", source).column(0).to_pylist()


def test_quartiles_are_within_rank_error_and_outlier_counts_are_exact(spark, source):
    table_by_column = {
        "price": "raw_items",
        "freight_value": "raw_items",
        "payment_value": "raw_payments",
    }
    actual = estimates.approx_outlier_fences(spark, source).collect()
    assert {row.column_name for row in actual} == set(table_by_column)
    for row in actual:
        values = np.array(
            column(source, table_by_column[row.column_name], row.column_name),
            dtype=float,
        )
        values = values[np.isfinite(values)]
        if not len(values):
            assert row[1:] == (0, None, None, None, None, None, 0)
            continue
        assert row.n_values == len(values)
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert (
            row.n_outliers
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )


def test_cardinalities_are_within_five_percent(spark, source):
    actual = estimates.approx_key_cardinality(spark, source).collect()
    assert len(actual) == 10
    for row in actual:
        values = column(source, row.table_name, row.column_name)
        assert (row.n_rows, row.n_null) == (len(values), values.count(None))
        assert row.approx_distinct == pytest.approx(
            len(set(values) - {None}), rel=0.05, abs=2
        )
        assert row.approx_distinct <= row.n_rows - row.n_null


def test_reports_all_frequent_values_and_no_rare_values(spark, source):
    actual = estimates.approx_frequent_values(spark, source).collect()
    for table, name in (
        ("raw_items", "seller_id"),
        ("raw_items", "product_id"),
        ("raw_customers", "customer_city"),
        ("raw_geolocation", "geolocation_zip_code_prefix"),
    ):
        exact_counts = Counter(
            str(value) for value in column(source, table, name) if value is not None
        )
        reported = {row.value: row for row in actual if row.column_name == name}
        assert {
            value
            for value, n in exact_counts.items()
            if n >= 0.01 * exact_counts.total()
        } <= set(reported)
        for value, row in reported.items():
            assert row.n_values == exact_counts.total()
            assert exact_counts[value] >= 0.005 * exact_counts.total()
            assert (
                abs(row.approx_count - exact_counts[value])
                <= 0.005 * exact_counts.total()
            )


def test_cumulative_buyer_counts_are_within_five_percent(spark, source):
    sql = """
        WITH buyers AS (
            SELECT coalesce(delta_date::VARCHAR, '') AS day, coalesce(customer_state, 'unknown') AS state,
                   customer_unique_id AS buyer
            FROM raw_customers WHERE buyer IS NOT NULL
        )
        SELECT if(day = '', 'initial', day), state, count(*),
               (SELECT count(DISTINCT buyer) FROM buyers WHERE state = b.state AND day <= b.day)
        FROM buyers b GROUP BY day, state
    """
    actual = collect_sorted_rows(estimates.approx_buyers_across_deltas(spark, source))
    expected = collect_sorted_rows(run_sql(sql, source))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_cumulative_buyer_counts_resume_from_stored_sketches(spark, odd, tmp_path):
    customers = generate_edge_case_rows(seed=1)["raw_customers"]
    store = tmp_path / "sketches"
    initial_source = write_extracts(
        tmp_path / "initial",
        raw_customers=[row for row in customers if not row["delta_date"]],
    )
    delta_source = write_extracts(
        tmp_path / "later",
        raw_customers=[row for row in customers if row["delta_date"]],
    )
    estimates.approx_buyers_across_deltas(spark, initial_source, str(store))
    mtimes_before = get_file_mtimes(store)
    incremental_df = estimates.approx_buyers_across_deltas(
        spark, delta_source, str(store)
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        estimates.approx_buyers_across_deltas(spark, odd)
    )
    assert mtimes_before.items() <= get_file_mtimes(store).items()


def test_counts_late_arriving_buyers_for_day_with_existing_sketch(spark, tmp_path):
    buyers = [
        {"customer_unique_id": name, "customer_state": "SP", "delta_date": MONDAY}
        for name in "abc"
    ]
    for n_buyers in (2, 3):
        source = write_extracts(
            tmp_path / str(n_buyers), raw_customers=buyers[:n_buyers]
        )
        result_df = estimates.approx_buyers_across_deltas(
            spark, source, str(tmp_path / "sketches")
        )
        assert collect_sorted_rows(result_df) == [
            (str(MONDAY), "SP", n_buyers, n_buyers)
        ]
