"""Tests comparing edit-distance joins and connected components against brute-force implementations."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pytest

from martwright.operators.components import connected_components
from martwright.operators.similarity import similar_pairs
from tests.support import collect_sorted_rows


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for index, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[index] + (left_char != right_char),
                    prev_costs[index + 1] + 1,
                    costs[index] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_finds_all_pairs_within_max_edits(frame, max_edits):
    rng = random.Random(max_edits)
    left, right = (
        {
            (rng.randrange(2), "".join(rng.choices("aã😀", k=rng.randrange(11))))
            for _ in range(300)
        }
        for _ in range(2)
    )
    pair_distances = [
        (g, a, b, edit_distance(a, b))
        for (g, a), (h, b) in product(left, right)
        if g == h
    ]
    result_df = similar_pairs(
        frame("g int, a string", left),
        frame("g int, b string", right),
        "a",
        "b",
        ["g"],
        max_edits,
    )
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in pair_distances if pair[3] <= max_edits
    )


def test_long_strings_are_compared_without_truncation(frame):
    prefix = "long name " * 500
    left_df = frame("g int, a string", [(0, prefix + "abc")])
    right_df = frame("g int, b string", [(0, prefix + "abd"), (0, prefix)])
    assert collect_sorted_rows(
        similar_pairs(left_df, right_df, "a", "b", ["g"], 2).select("b", "distance")
    ) == [(prefix + "abd", 1)]


def test_connected_components_of_path_star_and_random_graphs(frame):
    rng = random.Random(5)
    edges = [
        *pairwise(range(150)),
        *pairwise(rng.sample(range(200, 350), 150)),
        *[(999, leaf) for leaf in range(400, 600)],
        *[(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)],
        (2000, 2000),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(connected_components(frame("a bigint, b bigint", edges)))
        == expected
    )
