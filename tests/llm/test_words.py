"""Test tokenization, hashing and alignment against Python reference implementations."""

from __future__ import annotations

from difflib import SequenceMatcher

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.alignment import BitParallelPattern
from martwright.llm.words import (
    NON_SPACE_ALPHABET,
    iter_chunk_slices,
    split_words,
    hash_ngrams,
)
from tests.llm.corpus import words_of

TEXTS = st.lists(st.none() | st.text("aab\x00é😀 \n", max_size=60), max_size=6)
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], NON_SPACE_ALPHABET
    )
    expected = [words_of(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in words.spellings().to_pylist()] == sum(
        expected, []
    )
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in expected
        for i in range(len(tokens) - width + 1)
    ]
    hashes = hash_ngrams(words.hashes(), words.bounds, width)[0].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 100))
def test_chunks_cover_every_text_once(texts, max_bytes):
    assert [
        text
        for chunk in iter_chunk_slices(pa.array(texts, pa.string()), max_bytes)
        for text in texts[chunk]
    ] == texts


@HYPOTHESIS_SETTINGS
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[-1])
            )
    pattern = BitParallelPattern(left)
    lcs_length, start, end = pattern.tightest_match(right)
    assert lcs_length == row[-1] == pattern.common_subsequence(right[start:end])
    assert (
        pattern.common_run(right)
        == SequenceMatcher(None, left, right).find_longest_match().size
    )
