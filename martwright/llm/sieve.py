"""Bloom filter joins between a corpus and findings for a few of its documents, without shuffling the whole corpus.

The Bloom filter is built from the findings' join keys and stored as a table of 64-bit words. It has at most
``_MAX_WORDS`` rows regardless of key count, so it can be broadcast. Up to about 50 million keys, it rejects 90% of
non-matching rows. Beyond that the false positive rate rises, but the exact join still guarantees correct results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import make_unique_column_name
from martwright.operators.joins import lookup_join

_MAX_WORDS = 1 << 22


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a 'left', 'inner' or 'left_anti' join, shuffling only the rows that may match.

    ``lookup_df`` is read more than once and should be materialized. ``rows`` is scanned twice, except in an inner join.
    """
    joined = lookup_join(prefilter_by_key(rows, lookup_df, key), lookup_df, key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(
            prefilter_by_key(rows, lookup_df, key, False), allowMissingColumns=True
        )
    )


def prefilter_by_key(
    rows: DataFrame, lookup_df: DataFrame, key: str, may_match: bool = True
) -> DataFrame:
    """Return the rows whose ``key`` may be in ``lookup_df``, or the remaining rows if ``may_match`` is false."""
    word_col = make_unique_column_name(rows, "_word")
    bits_col = make_unique_column_name(rows, "_bits")
    key_hash = F.xxhash64(key)
    word_index = F.shiftright(key_hash, 18).bitwiseAND(_MAX_WORDS - 1)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(_bit_mask, bit_positions)
    )
    bloom_filter = lookup_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    might_contain = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )
    return rows.join(
        F.broadcast(bloom_filter),
        might_contain,
        "left_semi" if may_match else "left_anti",
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)
