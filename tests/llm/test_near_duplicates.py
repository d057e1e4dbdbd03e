"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction

import pytest

from martwright.llm.count_tree import TreeShape
from martwright.llm.near_duplicates import drop_near_duplicates, jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    lower_ascii,
    generate_text,
    replace_random_words,
    words_of,
)


def compare_all_pairs(texts: list, threshold: Fraction, width: int) -> list[tuple]:
    sequences = [words_of(lower_ascii(text)) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))} - {()}
        for w in sequences
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if left and i != j and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    roots = list(range(len(shingle_sets)))
    while roots != (
        new_roots := [
            min([root, *(roots[j] for j in neighbors)])
            for root, neighbors in zip(roots, adjacency, strict=True)
        ]
    ):
        roots = new_roots
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], len(adjacency[doc_id]))
        for doc_id in range(len(shingle_sets))
    ]


def make_edge_case_texts() -> list:
    base = generate_text("base", 120)
    chain = generate_text("chain", 400).split()
    footer = generate_text("footer", 60)
    numbered_words = [f"w{n}" for n in range(12)]
    return [
        *[replace_random_words(base, 1 + n % 4, n) for n in range(90)],
        *[" ".join(chain[start : start + 80]) for start in range(300, 0, -10)],
        *[" ".join(chain[:size]) for size in range(100, 400, 20)],
        *[f"{generate_text(n, 2 + n)} {footer}" for n in range(30)],
        *[base, base.upper(), base.replace(" ", "\n")] * 3,
        *[" ".join(numbered_words[:size]) for size in (12, 10, 9)],
        *["a b", "A  b", "a b c", "É", "é", "x " * 5, "x " * 50],
        *EDGE_CASE_TEXTS[:-1] * 2,
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "shape"),
    [(0.75, 5, TreeShape(3, 8, 2_000)), (0.5, 2, TreeShape())],
)
def test_edges_and_components_match_brute_force(documents, threshold, width, shape):
    texts = make_edge_case_texts()
    components_df = jaccard_components(
        documents(texts).repartition(3), threshold=threshold, width=width, shape=shape
    )
    assert sorted(components_df.collect()) == compare_all_pairs(
        texts, Fraction(threshold), width
    )


def test_keeps_one_row_per_id_and_component(odd_documents):
    long_copy = odd_documents.filter("length(text) > 100000").replace(
        909, 999, "doc_id"
    )
    rows = drop_near_duplicates(
        odd_documents.union(long_copy.withColumn("text", long_copy.text[9 : 10**6]))
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        {row[0] for row in EDGE_CASE_ROWS} - {None}
    )
    assert_clashing_columns_intact(rows)


def test_empty_input_has_no_components(documents):
    assert jaccard_components(documents([])).isEmpty()


def test_documents_without_duplicates_are_not_shuffled(
    spark, documents, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids = [(7 * n) % 40 for n in range(40)]
    rows = [(n, generate_text(n, 30), "en", "s") for n in ids] + [
        (50, generate_text(3, 30), "en", "s")
    ]
    documents(rows).coalesce(1).write.parquet(str(tmp_path / "docs"))
    assert (
        drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs"))).collect()
        == rows[:-1]
    )
