"""Find all passages similar to a set of query vectors in a latent space."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from martwright.llm.latent import PASSAGE_WORDS, Passages, row_lengths

# Added to each lookup table entry. A negative sum would wrap to a large byte value and cause an unnecessary comparison.
_OFFSET = 4
# Largest passage norm, in quantisation steps, whose dot products fit in a byte after per-term rounding up and offsets.
_MAX_QUANTISATION_STEPS = np.iinfo(np.uint8).max - PASSAGE_WORDS * (_OFFSET + 1)
# Measured in quantisation steps; well above the float32 rounding error.
_TOLERANCE = 0.1

# These limits bound memory per task and do not affect results. Each lookup table takes 8 MB.
_QUERIES_PER_TABLE = 1024
_MAX_CACHED_TABLES = 8
_PASSAGES_PER_CHUNK = 512


class PassageSearch:
    """Find all passage-query pairs with cosine similarity of at least ``min_cosine``. ``queries`` must be unit vectors.

    A passage's dot product with a query is the sum of its terms' dot products. These are rounded up to whole
    quantisation steps and stored in a byte lookup table, so summing a few rows gives upper bounds for all queries much
    faster than multiplying. Exact cosines are computed for the unpruned passages, so there are no false negatives.
    """

    def __init__(
        self, term_vectors: np.ndarray, queries: np.ndarray, min_cosine: float
    ):
        self._term_vectors = term_vectors
        self._queries = queries
        self._min_cosine = min_cosine
        # Size the quantisation step so that a passage of orthogonal terms just fits, even if all have the maximum norm.
        self._step = (
            row_lengths(term_vectors).max()
            * math.sqrt(PASSAGE_WORDS)
            / _MAX_QUANTISATION_STEPS
        )
        self._tables: dict[int, np.ndarray] = {}

    def close_pairs(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching pairs as arrays of passage indices and query indices."""
        norms = passages.measure(self._term_vectors, row_lengths) / self._step
        thresholds = np.where(
            norms <= _MAX_QUANTISATION_STEPS,
            self._min_cosine * norms + PASSAGE_WORDS * _OFFSET - _TOLERANCE,
            0,
        )
        for query_start in range(0, len(self._queries), _QUERIES_PER_TABLE):
            queries = self._queries[query_start : query_start + _QUERIES_PER_TABLE]
            upper_bounds = passages.measure(
                self._table(query_start, queries), lambda sums: sums.max(axis=1)
            )
            candidates = np.flatnonzero(upper_bounds >= thresholds)
            for chunk in np.split(
                candidates,
                range(_PASSAGES_PER_CHUNK, len(candidates), _PASSAGES_PER_CHUNK),
            ):
                cosines = passages.embed(self._term_vectors, chunk) @ queries.T
                passage_indices, query_indices = np.divmod(
                    np.flatnonzero(cosines >= self._min_cosine), len(queries)
                )
                yield chunk[passage_indices], query_start + query_indices

    def _table(self, query_start: int, queries: np.ndarray) -> np.ndarray:
        """Return the quantised term-query dot products, modulo 256, for the query batch starting at ``query_start``."""
        if query_start in self._tables:
            return self._tables[query_start]
        scaled_products = self._term_vectors @ (queries / self._step).T
        table = (
            np.ceil(scaled_products, out=scaled_products).astype(np.int8).view(np.uint8)
            + _OFFSET
        )
        if len(self._tables) < _MAX_CACHED_TABLES:
            self._tables[query_start] = table
        return table
