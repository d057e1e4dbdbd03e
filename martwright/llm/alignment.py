"""Alignment of short word sequences, used to verify candidate matches."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Iterable, Sequence
from functools import cached_property


class BitParallelPattern:
    """A word sequence preprocessed for bit-parallel comparison against many other sequences."""

    def __init__(self, words: Sequence[Hashable]):
        self.words, self.length = words, len(words)
        self.places: dict[Hashable, int] = {}
        for position, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def common_subsequence(self, words: Iterable[Hashable]) -> int:
        """Return the longest common subsequence (LCS) length (Crochemore et al., 2001)."""
        full_mask = row = (1 << self.length) - 1
        for position_mask in filter(None, map(self.places.get, words)):
            matched = row & position_mask
            row = ((row + matched) | (row - matched)) & full_mask
        return self.length - row.bit_count()

    def tightest_match(self, words: Sequence[Hashable]) -> tuple[int, int, int]:
        """Return the LCS length and the start and end of the first minimal window of ``words`` that achieves it."""
        lcs_length = self.common_subsequence(words)
        sizes = range(len(words) + 1)
        end = bisect_left(
            sizes, lcs_length, key=lambda size: self.common_subsequence(words[:size])
        )
        size = bisect_left(
            sizes,
            lcs_length,
            hi=end,
            key=lambda size: self.common_subsequence(words[end - size : end]),
        )
        return lcs_length, end - size, end

    def common_run(self, words: Iterable[Hashable]) -> int:
        """Return the length of the longest contiguous word sequence shared by the pattern and ``words``."""
        word_to_char, encoded_pattern = self._spelling
        encoded_words = "".join([word_to_char.get(word, "\0") for word in words])
        max_length = 0
        for i in range(len(encoded_words)):
            # A match ending here is at most one word longer than the longest so far.
            max_length += encoded_words[i - max_length : i + 1] in encoded_pattern
        return max_length

    @cached_property
    def _spelling(self) -> tuple[dict[Hashable, str], str]:
        """The word-to-character map and encoded pattern, which reduce contiguous word matching to substring search."""
        word_to_char = {
            word: chr(code_point) for code_point, word in enumerate(self.places, 1)
        }
        return word_to_char, "".join(map(word_to_char.get, self.words))
