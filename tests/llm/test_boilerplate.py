"""Tests for cross-site boilerplate removal, using worked examples and exact counts."""

from __future__ import annotations

from collections import Counter

from martwright.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpus import EDGE_CASE_ROWS, assert_clashing_columns_intact


def test_removes_lines_by_distinct_site_count_not_frequency(documents):
    rows = [
        (1, "banner\nhouse\n\nfirst\nbanner", "en", "a"),
        (2, " banner\r\nhouse\npair\n", "en", "a"),
        (3, "banner\npair", "en", "b"),
        (4, "banner", "en", "c"),
        (5, "pair\nbanner\nhouse", "en", None),
        (5, "pair\nbanner\nhouse", "en", None),
        (None, "banner\nlast", "en", "a"),
    ]
    cleaned = (
        remove_boilerplate(documents(rows), min_sites=3)
        .orderBy("doc_id")
        .select("text", "n_lines", "n_removed")
    )
    assert cleaned.collect() == [
        ("last", 2, 1),
        ("house\n\nfirst", 5, 2),
        ("house\npair\n", 4, 1),
        ("pair", 2, 1),
        ("", 1, 1),
        ("pair\nhouse", 3, 1),
        ("pair\nhouse", 3, 1),
    ]


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = spark.range(900, 1100).union(spark.range(5000, 5003))
    lines = site_counts.selectExpr(
        "id AS line_hash", "explode(sequence(id * 10000 + 1, id * 10001)) AS site"
    )
    boilerplate = find_boilerplate_lines(lines, min_sites=1000, sketch_bits=8).collect()
    assert sorted(row.line_hash for row in boilerplate) == [
        *range(1000, 1100),
        5000,
        5001,
        5002,
    ]
    assert all(
        row.n_sites == row.line_hash if row.exact else row.line_hash >= 5000
        for row in boilerplate
    )


def test_edge_case_rows_pass_through_unchanged(odd_documents, documents):
    rows = remove_boilerplate(odd_documents, min_sites=2).collect()
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(
        row.n_lines == (0 if row.text is None else row.text.count("\n") + 1)
        for row in rows
    )
    assert_clashing_columns_intact(rows)
    assert remove_boilerplate(documents([])).isEmpty()
