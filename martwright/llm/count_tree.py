"""An R-tree over the count vectors of sets, held in DataFrames, and its exact Jaccard self-join.

Tokens are hashed into groups, and a set becomes the point of its counts per group. Two sets overlap by at most the
summed minima of their coordinates, and the upper corners of two boxes bound this for all the points in them. See
Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import integer_divide
from martwright.llm.words import counts_to_run_ids
from martwright.operators.joins import lookup_join
from martwright.operators.rows import with_offsets
from martwright.runtime import materialize

POINT_BITS = 4
"""The tree's points have ``2 ** POINT_BITS`` coordinates. Leaves refine them to suit the size of their sets."""

_MAX_LEAF_BITS = 12


class TreeShape(NamedTuple):
    """The children of a node, and how many sets and tokens fill a leaf. This affects the cost, never the result."""

    fanout: int = 32
    leaf_sets: int = 256
    leaf_tokens: int = 1 << 17


def compute_count_vectors(
    tokens: np.ndarray, sizes: np.ndarray, bits: int
) -> np.ndarray:
    """For consecutive sets of hashed tokens, how many of each fall into each of ``2 ** bits`` groups."""
    groups = (tokens.view(np.uint64) >> (64 - bits)).astype(np.int64)
    return np.bincount(
        (counts_to_run_ids(sizes) << bits) + groups, minlength=len(sizes) << bits
    ).reshape(-1, 1 << bits)


def similarity_self_join(
    points: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Find all links within each tree.

    ``points`` has each ``id``'s ``tree``, ``size`` and ``point``, and ``sets`` its ``copies`` and ``tokens``.
    Trees are bulk-loaded by sorting their points, and walked down level by level in pairs of nodes whose boxes allow
    a link. Any task can compare any surviving pair of leaves, so a large tree is spread over the cluster.

    Links never become rows. For each pair of leaves, a linked set gives one row of its ``id``, ``n_links``, the summed
    ``copies`` of its partners there, and a ``root``. Joining each id to its roots connects just what the links do.
    """
    weighed = points.withColumn(
        "weight", F.greatest("size", F.lit(shape.leaf_tokens // shape.leaf_sets))
    )
    placed = with_offsets(weighed, "tree", ["size", "point", "id"], "weight")
    entries = materialize(
        placed.select(
            *points.columns,
            integer_divide(F.col("offset"), shape.leaf_tokens).alias("leaf"),
        )
    )
    pairs = _find_candidate_leaf_pairs(entries, threshold, shape.fanout)

    filled = sets.join(entries.select("id", "tree", "leaf"), "id")
    leaves = filled.groupBy("tree", "leaf").agg(
        F.collect_list(F.struct("id", "copies", "tokens")).alias("sets")
    )
    with_left = lookup_join(
        pairs, leaves.toDF("tree", "left", "left_sets"), ["tree", "left"], "inner"
    )
    between = lookup_join(
        with_left,
        leaves.toDF("tree", "right", "right_sets"),
        ["tree", "right"],
        "inner",
    )
    merged = between.select(
        F.concat("left_sets", "right_sets").alias("sets"),
        F.size("left_sets").alias("n_left"),
    )
    work = merged.unionByName(leaves.select("sets", F.lit(0).alias("n_left")))
    return work.mapInArrow(
        partial(_compare_leaves, threshold=threshold),
        "id long, root long, n_links long",
    )


def _find_candidate_leaf_pairs(
    points: DataFrame, threshold: Fraction, fanout: int
) -> DataFrame:
    """The pairs ``left < right`` of a tree's leaves that may hold a link. Node ``i`` is a child of ``i // fanout``."""
    last_leaf = points.agg(F.max("leaf")).first()[0] or 0
    spans = [1]
    while spans[0] * fanout <= last_leaf:
        spans.insert(0, spans[0] * fanout)
    axes = range(1 << POINT_BITS)
    corner = F.array(*[F.max(F.col("point")[axis]) for axis in axes])
    box = F.struct(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        corner.alias("corner"),
    )
    summed_minima = sum(
        F.least(F.col("left_box.corner")[axis], F.col("right_box.corner")[axis])
        for axis in axes
    )
    overlap = F.least(summed_minima, "left_box.largest", "right_box.largest")
    possible = _meets_threshold(
        overlap, F.col("left_box.smallest") + F.col("right_box.smallest"), threshold
    )

    pairs = (
        points.where("leaf > 0")
        .select("tree", F.lit(0).alias("left"), F.lit(0).alias("right"))
        .distinct()
    )
    for span in spans:
        boxes = points.groupBy("tree", integer_divide(F.col("leaf"), span)).agg(box)
        for side in ("left", "right"):
            first_child = F.col(side).cast("long") * fanout
            children = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + fanout - 1))
            )
            pairs = lookup_join(
                children,
                boxes.toDF("tree", side, f"{side}_box"),
                ["tree", side],
                "inner",
            )
        pairs = pairs.where((F.col("left") <= F.col("right")) & possible).select(
            "tree", "left", "right"
        )
    return pairs.where(F.col("left") < F.col("right"))


def _meets_threshold(overlap, summed_sizes, threshold: Fraction):
    """Whether this overlap reaches the threshold, in whole numbers. Takes arrays as well as columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= summed_sizes * threshold.numerator
    )


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.empty((3, 0), np.int64)]
        for leaves, n_left in zip(
            batch["sets"], batch["n_left"].to_pylist(), strict=True
        ):
            ids, copies, tokens = leaves.values.flatten()
            sizes = tokens.value_lengths().to_numpy().astype(np.int64)
            linked = _build_adjacency_matrix(
                tokens.flatten().to_numpy(), sizes, n_left, threshold
            )
            ids = ids.to_numpy()
            n_links = linked @ copies.to_numpy()
            found.append(
                np.stack([ids, ids[_find_local_roots(linked, ids)], n_links])[
                    :, n_links > 0
                ]
            )
        yield pa.record_batch(
            list(np.concatenate(found, axis=1)), ["id", "root", "n_links"]
        )


def _build_adjacency_matrix(
    tokens: np.ndarray, sizes: np.ndarray, n_left: int, threshold: Fraction
) -> np.ndarray:
    """The symmetric matrix of links between the first ``n_left`` sets and the rest, or among all if that is 0."""
    points = compute_count_vectors(
        tokens, sizes, min(int(sizes.mean()).bit_length(), _MAX_LEAF_BITS)
    ).astype(np.int32)
    near_box = np.minimum(points, points[n_left:].max(axis=0)).sum(axis=1)
    probes = np.flatnonzero(
        _meets_threshold(near_box, sizes + sizes[n_left:].min(), threshold)[
            : n_left or -1
        ]
    )
    members = _build_bitsets(tokens, sizes)
    linked = np.zeros((len(sizes), len(sizes)), bool)
    for probe in probes:
        first = n_left or probe + 1
        bounds = np.minimum(points[first:], points[probe]).sum(axis=1)
        others = first + np.flatnonzero(
            _meets_threshold(bounds, sizes[first:] + sizes[probe], threshold)
        )
        overlaps = np.bitwise_count(members[others] & members[probe]).sum(
            axis=1, dtype=np.int64
        )
        linked[probe, others] = _meets_threshold(
            overlaps, sizes[others] + sizes[probe], threshold
        )
    return linked | linked.T


def _build_bitsets(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of bits per set, over the tokens that occur in more than one."""
    codes, _ = pd.factorize(tokens)
    is_shared = np.bincount(codes) > 1
    kept = is_shared[codes]
    places = (np.cumsum(is_shared) - 1)[codes[kept]]
    bits = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    cells = counts_to_run_ids(sizes)[kept] * bits.shape[1] + places // 64
    np.add.at(bits.ravel(), cells, np.uint64(1) << (places % 64).astype(np.uint64))
    return bits


def _find_local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each set, the position of the smallest id that it reaches through these links."""
    roots = np.full(len(ids), -1)
    for start in np.argsort(ids):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (roots < 0))
    return roots
