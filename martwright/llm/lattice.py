"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from martwright.llm.words import (
    counts_to_offsets,
    positions_in_runs,
    counts_to_run_ids,
    string_bytes,
)

# A finite substitute for log(0) keeps differences defined. Adding exp(_NEGLIGIBLE_LOG_PROB) to 1 is a no-op in float64.
_LOG_ZERO = -1e300
_NEGLIGIBLE_LOG_PROB = -40.0


class PieceTrie(NamedTuple):
    """An array-backed trie. ``links[i]`` encodes the edge into node ``i + 1`` as ``256 * parent + byte``.

    ``pieces[i]`` is the id of the piece ending at that node, or -1 if there is none. The root is node 0.
    """

    links: pd.Index
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        links = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(
            links,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes[1:]], np.int32),
        )

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of each piece in ``data`` within ``max_lengths[start]``, sorted by length."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches_by_length = [(starts[:0], self.pieces[:0])]
        while len(starts):
            length = len(matches_by_length)
            link_indices = self.links.get_indexer(
                256 * nodes + data.take(starts + (length - 1), mode="clip")
            )
            active = np.flatnonzero(
                (link_indices >= 0) & (max_lengths[starts] >= length)
            )
            starts = starts[active]
            link_indices = link_indices[active]
            nodes = link_indices + 1
            pieces = self.pieces[link_indices]
            terminal = np.flatnonzero(pieces >= 0)
            matches_by_length.append((starts[terminal], pieces[terminal]))
        starts, pieces = zip(*matches_by_length, strict=True)
        return (
            np.concatenate(starts),
            counts_to_run_ids(list(map(len, starts))),
            np.concatenate(pieces),
        )


class Lattice:
    """A graph of all segmentations of a batch of space-prefixed words, with one edge per piece occurrence.

    Every segmentation splits at the byte boundaries that no piece spans. These divide a word into independent segments
    whose probabilities multiply, each with a node before every byte and one at the end. Edges with the same start
    offset and length are grouped into one step across all segments. The forward and backward passes are therefore
    vectorized over segments, and scripts written without spaces take about as many steps as any other.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = string_bytes(words, before=b" ", after=b"")
        max_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        starts, lengths, pieces = trie.occurrences(data, max_lengths)

        n_boundaries = len(data) + 1
        n_spanning = np.cumsum(
            np.bincount(starts + 1, None, n_boundaries)
            - np.bincount(starts + lengths, None, n_boundaries)
        )
        split_points = np.flatnonzero(n_spanning == 0)
        segment_sizes = np.diff(split_points)
        node_offsets = counts_to_offsets(segment_sizes + 1)
        self.firsts = node_offsets[:-1]
        self.lasts = node_offsets[1:] - 1
        self.n_nodes = node_offsets[-1]
        self.word_bounds = np.searchsorted(split_points, offsets)

        # Downcast because NumPy sorts small integer dtypes in linear time.
        positions = positions_in_runs(segment_sizes).astype(
            np.min_scalar_type(segment_sizes.max(initial=0))
        )[starts]
        order = np.argsort(positions, kind="stable")
        positions = positions[order]
        lengths = lengths[order]
        self.pieces = pieces[order]
        self.sources = (np.arange(len(data)) + counts_to_run_ids(segment_sizes))[
            starts[order]
        ]
        self.targets = self.sources + lengths
        step_starts = (
            np.flatnonzero(
                (positions[1:] != positions[:-1]) | (lengths[1:] != lengths[:-1])
            )
            + 1
        )
        self.step_bounds = np.concatenate([[0], step_starts, [len(order)]])

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over segmentations, per column of ``log_probabilities``."""
        return np.add.reduceat(
            self._forward(log_probabilities)[self.lasts], self.word_bounds[:-1]
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under the posterior over segmentations, weighted by ``word_counts``."""
        forward = self._forward(log_probabilities)
        weights = log_probabilities[self.pieces]
        backward = np.full(self.n_nodes, _LOG_ZERO)
        backward[self.lasts] = (
            np.repeat(np.log(word_counts), np.diff(self.word_bounds))
            - forward[self.lasts]
        )
        for end, start in pairwise(self.step_bounds[::-1]):
            sources = self.sources[start:end]
            outgoing = weights[start:end] + backward[self.targets[start:end]]
            backward[sources] = _log_add(backward[sources], outgoing)
        edge_counts = np.exp(forward[self.sources] + weights + backward[self.targets])
        return np.bincount(self.pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full((self.n_nodes, *log_probabilities.shape[1:]), _LOG_ZERO)
        forward[self.firsts] = 0
        for step in map(slice, self.step_bounds, self.step_bounds[1:]):
            incoming = forward.take(
                self.sources[step], axis=0
            ) + log_probabilities.take(self.pieces[step], axis=0)
            forward[self.targets[step]] = _log_add(
                forward.take(self.targets[step], axis=0), incoming
            )
        return forward


def _log_add(log_a: np.ndarray, log_b: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using SIMD-vectorized functions, since NumPy's version runs one element at a time."""
    log_ratio = np.maximum(-np.abs(log_a - log_b), _NEGLIGIBLE_LOG_PROB)
    return np.maximum(log_a, log_b) + np.log(1 + np.exp(log_ratio))
