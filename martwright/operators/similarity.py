"""Exact edit-distance joins that avoid comparing all pairs.

If two strings are at most ``k`` edits apart and one is split into ``k + 1`` segments, at least one segment appears
unchanged in the other string near its original position. Candidates therefore come from an equi-join on segments,
and no match is missed (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.runtime import materialize


def similar_pairs(
    left: DataFrame,
    right: DataFrame,
    left_text: str,
    right_text: str,
    blocking_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs that match on ``blocking_keys`` and whose strings are at most ``max_edits`` apart.

    An edit inserts, deletes or replaces one code point; the Levenshtein distance is returned as ``distance``. Apart
    from ``blocking_keys``, the two sides must not share a column name.
    """
    n_segments = max_edits + 1
    segments = right.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    )
    indexed = segments.select(
        *right.columns,
        _signature(right_text, F.length(right_text), F.lit(0), n_segments),
    )

    positions = left.select(
        "*",
        F.expr(f"inline(array({', '.join(_candidate_segment_positions(max_edits))}))"),
    )
    right_length = F.length(left_text) - F.col("_longer_by")
    probes = positions.select(
        *left.columns, _signature(left_text, right_length, F.col("_shift"), n_segments)
    )

    candidates = lookup_join(
        probes, indexed, [*blocking_keys, "_signature"], "inner"
    ).drop("_signature")
    scored = candidates.withColumn(
        "distance", F.levenshtein(left_text, right_text, max_edits)
    )
    return scored.filter(F.col("distance") >= 0).distinct()


def build_similarity_edges(
    nodes: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Build edges linking each ``node`` to those with the same ``blocking_keys`` and a ``text`` within ``max_edits``.

    Nodes with identical text are linked to one representative, and only representatives are compared. Duplicates
    therefore add one edge each instead of one per pair.
    """
    keys = [*blocking_keys, "text"]
    representatives = materialize(nodes.groupBy(*keys).agg(F.min("node").alias("node")))
    exact = lookup_join(
        nodes, representatives.withColumnRenamed("node", "other_node"), keys
    )
    others = representatives.withColumnsRenamed(
        {"node": "other_node", "text": "other_text"}
    )
    fuzzy = similar_pairs(
        representatives, others, "text", "other_text", blocking_keys, max_edits
    )
    return (
        exact.select("node", "other_node")
        .union(fuzzy.select("node", "other_node"))
        .filter("node > other_node")
    )


def _candidate_segment_positions(max_edits: int) -> list[str]:
    """Return SQL structs listing the possible shifts of each segment for every length difference.

    At least one unchanged segment, the i-th, has at most i edits before it and at most ``max_edits - i`` after it.
    This bounds its shift from both ends of the string.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        f"named_struct('_longer_by', {length_diff}, '_piece', {segment}, '_shift', {shift})"
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]


def _signature(column: str, length: Column, shift: Column, n_segments: int) -> Column:
    """Hash the substring of ``column`` at segment ``_piece`` of a string of ``length``, offset by ``shift``."""
    segment = F.col("_piece")
    start, end = (
        F.floor(length * index / n_segments).cast("int")
        for index in (segment, segment + 1)
    )
    return F.xxhash64(
        length, segment, F.substring(column, start + shift + 1, end - start)
    ).alias("_signature")
