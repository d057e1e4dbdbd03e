"""Test that sparse joins match regular joins regardless of prefilter saturation."""

from __future__ import annotations

import pytest

from martwright.llm import sieve
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("n_words", "most_passing"), [(2, 2_000), (1 << 22, 110)])
def test_sparse_joins_match_regular_joins(spark, monkeypatch, n_words, most_passing):
    monkeypatch.setattr(sieve, "_MAX_WORDS", n_words)
    df = spark.range(2_000).selectExpr("nullif(id, 1) AS key", "id AS payload")
    lookup_df = spark.range(0, 2_000, 20).selectExpr("id AS key", "-id AS finding")
    assert 100 <= sieve.prefilter_by_key(df, lookup_df, "key").count() <= most_passing
    for how in ("left", "inner", "left_anti"):
        assert collect_sorted_rows(
            sieve.sparse_lookup(df, lookup_df, "key", how)
        ) == collect_sorted_rows(df.join(lookup_df, "key", how))
