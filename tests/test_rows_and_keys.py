"""Tests for row ordering, joins and key constraints."""

from __future__ import annotations

import math
import random

import pytest

from martwright.operators import cleaning, integrity, joins, profiling, rows
from tests.support import get_executed_plan, collect_sorted_rows

KEYED_SCHEMA = "src_pos bigint, key string"


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_sequential_ids_follow_position_order_regardless_of_distribution(
    frame, n_partitions
):
    rng = random.Random(1)
    clustered = [
        base + offset
        for base in (-(2**63), 0, 2**44, 2**63 - 1000)
        for offset in range(900)
    ]
    positions = list({*clustered, *(rng.getrandbits(62) for _ in range(900))})
    numbered_df = rows.add_sequential_ids(
        frame("src_pos bigint", positions).repartition(n_partitions), "id"
    )
    assert collect_sorted_rows(numbered_df) == [
        (position, index) for index, position in enumerate(sorted(positions))
    ]


@pytest.mark.parametrize("positions", [[], [7]])
def test_sequential_ids_handle_empty_and_single_row_tables(frame, positions):
    assert collect_sorted_rows(
        rows.add_sequential_ids(frame("src_pos bigint", positions), "id")
    ) == [(p, 0) for p in positions]


def test_consecutive_positions_are_numbered_without_shuffle(spark):
    df = spark.range(499, -501, -1, numPartitions=4).toDF("src_pos")
    numbered_df = rows.add_sequential_ids(df, "id", positions=df)
    assert "Exchange" not in get_executed_plan(numbered_df)
    assert collect_sorted_rows(numbered_df) == [
        (index - 500, index) for index in range(1000)
    ]


def test_sequential_ids_are_unique_when_duplicate_positions_mask_gaps(frame):
    df = frame("src_pos bigint", [0, 0, 3, 3])
    numbered_df = rows.add_sequential_ids(df, "id", positions=df)
    assert collect_sorted_rows(numbered_df) == [(0, 0), (0, 1), (3, 2), (3, 3)]


def test_keep_first_and_keep_last_preserve_entire_rows(frame):
    df = frame(
        f"{KEYED_SCHEMA}, value int",
        [(3, "a", 30), (1, "a", None), (2, None, 20), (4, "a", None), (5, None, 50)],
    )
    assert collect_sorted_rows(rows.keep_first(df, "key")) == [
        (1, "a", None),
        (2, None, 20),
    ]
    assert collect_sorted_rows(rows.keep_last_by_id(df, "key")) == [(4, "a", None)]


def test_dedupe_rows_counts_duplicates(frame):
    df = frame(
        "src_pos bigint, x double",
        [(5, 0.0), (2, -0.0), (3, None), (9, None), (4, 1.0)],
    )
    assert collect_sorted_rows(rows.dedupe_rows(df)) == [
        (2, 0.0, 2),
        (3, None, 2),
        (4, 1.0, 1),
    ]


def test_append_row_assigns_next_position(frame):
    assert collect_sorted_rows(
        rows.append_row(frame(KEYED_SCHEMA, [(70, "a")]), {"key": "other"})
    ) == [(70, "a"), (71, "other")]
    assert collect_sorted_rows(
        rows.append_row(frame(KEYED_SCHEMA, []), {"key": "other"})
    ) == [(0, "other")]


def test_conform_reorders_casts_and_adds_columns(frame):
    df = frame("extra int, zip string", [(1, "01037")])
    assert collect_sorted_rows(
        cleaning.conform_to_schema(df, {"absent": "date", "zip": "bigint"})
    ) == [(None, 1037)]


def test_normalize_missing_is_idempotent(frame):
    normalized_df = cleaning.normalize_missing(
        frame("a string, b double", [("NA", math.nan), ("na", math.inf)]), "n"
    )
    assert collect_sorted_rows(normalized_df) == [(None, None, 2), ("na", math.inf, 0)]
    assert collect_sorted_rows(cleaning.normalize_missing(normalized_df, "n")) == [
        (None, None, 0),
        ("na", math.inf, 0),
    ]


def test_lookup_join_matches_int_to_bigint_keys_but_not_nulls(frame):
    fact_df = frame("zip int", [1, 2, None])
    dimension_df = frame("zip bigint, city string", [(1, "a"), (None, "b")])
    assert collect_sorted_rows(joins.lookup_join(fact_df, dimension_df, "zip")) == [
        (None, None),
        (1, "a"),
        (2, None),
    ]


def test_null_key_handling_in_key_checks(frame):
    child_df = frame(KEYED_SCHEMA, [(1, "known"), (2, "new"), (3, None), (4, "new")])
    parent_df = frame("key string", ["known"])
    assert collect_sorted_rows(joins.filter_new_keys(child_df, parent_df, "key")) == [
        (2, "new"),
        (4, "new"),
    ]
    screened_df = integrity.screen_foreign_key(child_df, "key", parent_df)
    assert collect_sorted_rows(integrity.accepted(screened_df)) == [
        (1, "known"),
        (3, None),
    ]
    assert collect_sorted_rows(
        integrity.find_missing_parent_keys(child_df, "key", parent_df)
    ) == [("new",)]
    assert collect_sorted_rows(integrity.count_key_violations(child_df, "key")) == [
        (4, 1, 1)
    ]


def test_primary_key_check_keeps_first_rejection_reason(frame):
    incoming_rows = [
        (1, "a", "unknown_zip"),
        (2, "a", None),
        (3, "a", None),
        (4, None, None),
        (5, "b", None),
        (6, "b", None),
    ]
    existing_df = frame("key string", ["b"])
    screened_df = integrity.screen_primary_key(
        frame(f"{KEYED_SCHEMA}, reason string", incoming_rows), "key", existing_df
    )
    reasons = [reason for _, _, reason in collect_sorted_rows(screened_df)]
    assert reasons == [
        "unknown_zip",
        None,
        "repeated_key",
        "null_key",
        "already_stored",
        "repeated_key",
    ]


def test_exact_duplicates_do_not_conflict(frame):
    exact_duplicates = [(1, "a", math.nan), (2, "a", math.nan)]
    conflicting_rows = [(3, "b", 1.0), (4, "b", None)]
    df = frame(
        f"{KEYED_SCHEMA}, x double",
        [*exact_duplicates, *conflicting_rows, (5, "c", 1.0)],
    )
    violations_df = integrity.primary_key_violations(df, "key")
    assert collect_sorted_rows(violations_df) == [
        ("repeated", "a", 2, 1, False),
        ("repeated", "b", 2, 3, True),
    ]


def test_rows_with_same_value_in_different_columns_are_distinct(frame):
    df = frame(
        f"{KEYED_SCHEMA}, a string, b string",
        [(1, "k", "x", None), (2, "k", None, "x")],
    )
    assert integrity.primary_key_violations(df, "key").first().conflicting
    assert (
        profiling.overview_metrics(df.drop("src_pos"))
        .filter("metric = 'duplicate_rows'")
        .first()
        .value
        == 0
    )
