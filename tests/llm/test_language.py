"""Test language identification against brute-force segmentation and held-out documents."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import queries
from martwright.llm.language import identify_language, train_language_model
from martwright.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_clashing_columns_intact,
    generate_text,
)

PIECES = [b" ", b" a", b" ab", b"a", b"ab", b"aba", b"b", b"bab"]
SYLLABLE_PIECES = [
    syllable.encode() for syllables in SYLLABLES.values() for syllable in syllables
]


def segmentations(word: bytes) -> list[list[int]]:
    matches = [
        (piece_id, word[len(piece) :])
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return (
        [
            [piece_id, *tail]
            for piece_id, suffix in matches
            for tail in segmentations(suffix)
        ]
        if word
        else [[]]
    )


def test_lattice_marginalizes_over_all_segmentations():
    words = [b"a", b"ababab", b"bbb", b"baba"]
    counts = np.array([1, 2, 3, 4])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(pa.array(words), PieceTrie.of(PIECES))
    expected_counts = np.zeros(len(PIECES))
    for word, count, marginal in zip(
        words, counts, lattice.log_marginals(np.log(probabilities)), strict=True
    ):
        paths = segmentations(b" " + word)
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        assert np.exp(marginal) == pytest.approx(path_probs.sum(axis=0))
        for path, posterior in zip(
            paths, path_probs[:, 0] / path_probs[:, 0].sum(), strict=True
        ):
            np.add.at(expected_counts, path, count * posterior)
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), counts
    ) == pytest.approx(expected_counts)


def test_long_unspaced_text_needs_same_step_count_as_one_segment():
    # No piece contains "bb", so every segmentation has a boundary between consecutive units.
    unit = b"babab"
    repeats = 20_000
    trie = PieceTrie.of(PIECES)
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    p_first, p_rest = (
        sum(probabilities[path].prod() for path in segmentations(part))
        for part in (b" " + unit, unit)
    )
    lattice = Lattice(pa.array([unit * repeats]), trie)
    expected = math.log(p_first) + (repeats - 1) * math.log(p_rest)
    assert lattice.log_marginals(np.log(probabilities)) == pytest.approx([expected])
    assert len(lattice.step_bounds) == len(Lattice(pa.array([unit]), trie).step_bounds)
    counts = lattice.expected_counts(np.log(probabilities), np.ones(1))
    assert counts @ list(map(len, PIECES)) == pytest.approx(1 + len(unit) * repeats)


def test_predicts_language_of_held_out_documents(spark, sample, sample_documents):
    rows = queries.language_id(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == sample_documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )


def test_edge_case_rows_are_classified_by_text_only(documents, odd_documents):
    train_df = documents(
        [
            (n, generate_text(n, 200, lang), lang, "s")
            for lang in SYLLABLES
            for n in range(5)
        ]
        + EDGE_CASE_ROWS
    )
    model = train_language_model(train_df, SYLLABLE_PIECES, n_iterations=1)
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx([1, 1, 1])
    rows = identify_language(
        odd_documents.selectExpr("*", "'old' AS score"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_clashing_columns_intact(rows)
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            (row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1)
            if has_letter
            else row.lang_pred == "und"
        )
    uppercase_row = identify_language(
        documents([generate_text("new", 20, "fr").upper()]), model
    ).first()
    assert uppercase_row.lang_pred == "fr"
    assert identify_language(documents([]), model).isEmpty()


def test_language_ties_are_broken_alphabetically(documents):
    tied_df = documents([(1, "same words", "b", "s"), (2, "same words", "a", "s")])
    row = identify_language(
        tied_df, train_language_model(tied_df, [], n_iterations=1)
    ).first()
    assert row.lang_pred == "a" and math.isclose(row.score, 0.5)


def test_predicts_undetermined_without_training_labels(documents):
    row = identify_language(
        documents(["some text"]), train_language_model(documents([]), PIECES)
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
