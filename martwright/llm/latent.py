"""Latent semantic analysis (LSA) of short passages, using a distributed randomized SVD of their TF-IDF matrix.

A passage consists of two adjacent blocks of words, so consecutive passages overlap by half. Words are hashed into a
fixed number of terms, which keeps the model size independent of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import (
    ALPHANUMERIC_LOWER_ALPHABET,
    iter_chunk_slices,
    counts_to_offsets,
    pad_runs,
    positions_in_runs,
    counts_to_run_ids,
    split_batches,
    split_words,
    string_bytes,
)
from martwright.runtime import materialize, temporary_folder

BLOCK_WORDS = 8
PASSAGE_WORDS = 2 * BLOCK_WORDS
N_TERMS = 1 << 13

# An extra zero-weight term pads the last block of each text.
_PADDING_TERM = N_TERMS
_TERM_DTYPE = np.dtype(np.uint16)
_OVERSAMPLING = 8

# Task and chunk sizes do not affect the counts. Tasks are large because each one shuffles a full count table.
_PASSAGES_PER_TASK = 2_000_000
_MIN_PASSAGES_PER_TASK = 500_000
_PASSAGES_PER_TABLE = np.iinfo(np.uint32).max // PASSAGE_WORDS**2
_PASSAGES_PER_CHUNK = 1024
_BLOCKS_PER_CHUNK = 256
_TERM_BYTES_PER_CHUNK = 1 << 18
_TERMS_PER_BAND = 128
_PRODUCT_TASKS = 4


class Passages(NamedTuple):
    """Passage ``i`` spans blocks ``firsts[i]`` and ``firsts[i] + 1``, from word ``starts[i]`` of text ``texts[i]``."""

    blocks: np.ndarray
    firsts: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, n_words: np.ndarray) -> Passages:
        """Split texts into passages that cover every word. A text with any words yields at least one passage."""
        n_blocks = np.where(n_words > 0, np.maximum(-(-n_words // BLOCK_WORDS), 2), 0)
        blocks = pad_runs(
            hashes_to_terms(hashes), n_words, n_blocks * BLOCK_WORDS, _PADDING_TERM
        ).reshape(-1, BLOCK_WORDS)
        n_passages = np.maximum(n_blocks - 1, 0)
        text_indices = counts_to_run_ids(n_passages)
        positions = positions_in_runs(n_passages)
        return cls(
            blocks,
            counts_to_offsets(n_blocks)[text_indices] + positions,
            text_indices,
            positions * BLOCK_WORDS,
        )

    def terms(self) -> np.ndarray:
        return np.hstack([self.blocks[self.firsts], self.blocks[self.firsts + 1]])

    def embed(
        self, term_vectors: np.ndarray, selection: slice | np.ndarray
    ) -> np.ndarray:
        """Return L2-normalized embeddings of the selected passages."""
        left_sums, right_sums = (
            sum_vectors(self.blocks[self.firsts[selection] + offset], term_vectors)
            for offset in range(2)
        )
        return normalize_rows(left_sums + right_sums)

    def measure(
        self, term_vectors: np.ndarray, metric_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply ``metric_fn`` to each passage's summed term vectors, reusing block sums across overlapping passages."""
        metrics = np.empty(len(self.blocks))
        for start in range(0, len(self.blocks) - 1, _BLOCKS_PER_CHUNK):
            sums = sum_vectors(
                self.blocks[start : start + _BLOCKS_PER_CHUNK + 1], term_vectors
            )
            metrics[start : start + len(sums) - 1] = metric_fn(sums[:-1] + sums[1:])
        return metrics[self.firsts]


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes % N_TERMS).astype(np.int32)


def sum_vectors(terms: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum the term vectors for each row of ``terms``."""
    sums = term_vectors.take(terms[:, 0], axis=0)
    for term_column in terms.T[1:]:
        sums += term_vectors.take(term_column, axis=0)
    return sums


def row_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, clamped to a small positive minimum to avoid division by zero."""
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return vectors / row_lengths(vectors)[:, None]


def fit_term_vectors(texts: DataFrame, *, rank: int = 128, seed: int = 0) -> np.ndarray:
    """Fit one vector per term on the ``text`` column. A passage is embedded by summing its term vectors.

    Both the inverse document frequencies and the SVD (Halko et al., 2011) are computed over all passages. The SVD
    only needs within-passage term co-occurrence counts, which are computed once, without approximation. Each task
    multiplies its own rows of the count matrix, so only terms-by-rank products are collected to the driver.

    Term vectors are normalized before weighting (Husbands et al., 2005); otherwise the rare words that identify a
    passage would contribute almost nothing. Components common to many passages, such as language, are then damped.
    """
    with temporary_folder(texts.sparkSession, "passages") as temp_dir:
        corpus = materialize(
            texts.select("text").mapInArrow(_encode_term_batches, "terms binary"),
            temp_dir / "terms",
        )
        frequencies = _compute_passage_frequencies(corpus)
        n_passages = frequencies[_PADDING_TERM]
        idf = np.append(np.log1p(n_passages / (frequencies[:_PADDING_TERM] + 1)), 0)[
            :, None
        ]
        cooccurrences = materialize(
            _compute_cooccurrence_counts(corpus, n_passages), temp_dir / "pairs"
        ).coalesce(_PRODUCT_TASKS)
        random_matrix = np.random.default_rng(seed).standard_normal(
            (len(idf), rank + _OVERSAMPLING)
        )
        basis, _ = np.linalg.qr(idf * _gram_product(cooccurrences, idf * random_matrix))
        components = basis @ _compute_damped_axes(cooccurrences, idf * basis)[:, :rank]
        vectors = idf * normalize_rows(components)
        return (vectors @ _compute_damped_axes(cooccurrences, vectors)).astype(
            np.float32
        )


def _encode_term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"], ALPHANUMERIC_LOWER_ALPHABET)
        terms = hashes_to_terms(words.hashes()).astype(_TERM_DTYPE)
        buffers = [
            None,
            pa.py_buffer((words.bounds * terms.itemsize).astype(np.int32)),
            pa.py_buffer(terms),
        ]
        yield pa.record_batch(
            {"terms": pa.Array.from_buffers(pa.binary(), len(batch), buffers)}
        )


def _iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Passages]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["terms"], _TERM_BYTES_PER_CHUNK):
            data, offsets = string_bytes(batch["terms"][chunk], after=b"")
            yield Passages.of(
                data.view(_TERM_DTYPE), np.diff(offsets) // _TERM_DTYPE.itemsize
            )


def _compute_passage_frequencies(corpus: DataFrame) -> np.ndarray:
    """Count the passages containing each term. The last element is the total number of passages."""

    def count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_TERMS + 1, np.int64)
        for passages in _iter_passages(batches):
            terms = np.sort(passages.terms(), axis=1)
            counts[:_PADDING_TERM] += np.bincount(
                terms[np.diff(terms, prepend=-1) > 0], minlength=N_TERMS
            )[:_PADDING_TERM]
            counts[_PADDING_TERM] += len(terms)
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        corpus.mapInArrow(count_passages, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        *(values.to_numpy() for values in totals.columns), minlength=N_TERMS + 1
    )


def _compute_cooccurrence_counts(corpus: DataFrame, n_passages: float) -> DataFrame:
    """Count ordered word pairs within passages as a lower-triangular matrix, one row of ``counts`` per ``term``."""

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for term, counts in _unpack_counts(batches):
            totals[term] = totals.get(term, np.uint64(0)) + counts
        yield from _pack_counts(sorted(totals.items()))

    target_parallelism = min(
        corpus.sparkSession.sparkContext.defaultParallelism,
        n_passages / _MIN_PASSAGES_PER_TASK,
    )
    n_tasks = math.ceil(max(1, target_parallelism, n_passages / _PASSAGES_PER_TASK))
    schema = "band long, term long, counts binary"
    return (
        corpus.coalesce(n_tasks)
        .mapInArrow(_count_pairs, schema)
        .groupBy("band")
        .applyInArrow(merge_counts, schema)
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate pair counts in a triangular table, flushing and resetting it before a count can overflow."""
    row_offsets = counts_to_offsets(np.arange(1, N_TERMS + 2))
    table = np.zeros(row_offsets[-1], np.uint32)
    n_buffered = 0
    for passages in _iter_passages(batches):
        for start in range(0, len(passages.firsts), _PASSAGES_PER_CHUNK):
            start_blocks = passages.firsts[start : start + _PASSAGES_PER_CHUNK]
            if n_buffered + len(start_blocks) > _PASSAGES_PER_TABLE:
                yield from _pack_counts(enumerate(np.split(table, row_offsets[1:-1])))
                table[:], n_buffered = 0, 0
            _add_pairs(
                table,
                passages.blocks[start_blocks[0] : start_blocks[-1] + 2].T.copy(),
                start_blocks - start_blocks[0],
            )
            n_buffered += len(start_blocks)
    yield from _pack_counts(enumerate(np.split(table, row_offsets[1:-1])))


def _add_pairs(table: np.ndarray, terms: np.ndarray, start_blocks: np.ndarray) -> None:
    """Add the pair counts of the passages at ``start_blocks`` to ``table``. ``terms`` has one column per block."""

    def to_flat_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rows = np.maximum(left, right)
        return ((rows * (rows + 1) >> 1) + np.minimum(left, right)).ravel()

    np.add.at(
        table,
        to_flat_indices(
            terms.take(start_blocks, axis=1)[:, None],
            terms.take(start_blocks + 1, axis=1),
        ),
        np.uint32(2),
    )
    # Process within-block pairs once, weighted by the number of passages that contain the block.
    passages_per_block = np.bincount(np.append(start_blocks, start_blocks + 1)).astype(
        np.uint32
    )
    left_positions, right_positions = np.triu_indices(BLOCK_WORDS)
    n_orderings = np.where(left_positions == right_positions, 1, 2).astype(np.uint32)
    np.add.at(
        table,
        to_flat_indices(terms[left_positions], terms[right_positions]),
        np.outer(n_orderings, passages_per_block).ravel(),
    )


def _pack_counts(rows: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Serialize each term's counts using the smallest dtype that fits, skipping all-zero rows."""
    for chunk in batched(
        ((term, counts) for term, counts in rows if counts.any()), _TERMS_PER_BAND
    ):
        terms = np.array([term for term, _ in chunk])
        packed_counts = [
            counts.astype(np.min_scalar_type(counts.max())).tobytes()
            for _, counts in chunk
        ]
        yield pa.record_batch(
            {"band": terms // _TERMS_PER_BAND, "term": terms, "counts": packed_counts}
        )


def _unpack_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for term, counts in zip(
            batch["term"].to_pylist(), batch["counts"], strict=True
        ):
            data = counts.as_buffer()
            yield term, np.frombuffer(data, f"u{len(data) // (term + 1)}")


def _gram_product(cooccurrences: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ matrix`` from ``cooccurrences``, where ``A`` is the passage-term count matrix."""
    broadcast_matrix = cooccurrences.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(matrix)
    )
    shape = matrix.shape

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(shape)
        for chunk in batched(_unpack_counts(batches), _TERMS_PER_BAND):
            terms = [term for term, _ in chunk]
            width = max(terms) + 1
            # The matrix is symmetric, so split each count evenly between the lower and upper triangles.
            half_counts = np.zeros((len(terms), width))
            for row, (term, counts) in zip(half_counts, chunk, strict=True):
                row[: term + 1] = counts / 2
            product[terms] += half_counts @ broadcast_matrix.value[:width]
            product[:width] += half_counts.T @ broadcast_matrix.value[terms]
        yield pa.record_batch(
            {
                "column": np.arange(shape[1]),
                "values": [column.tobytes() for column in product.T],
            }
        )

    def sum_partials(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial.as_buffer()) for partial in partials["values"]
        )
        return pa.table({"column": partials["column"][:1], "values": [total.tobytes()]})

    schema = "column long, values binary"
    columns = (
        cooccurrences.mapInArrow(multiply_partition, schema)
        .groupBy("column")
        .applyInArrow(sum_partials, schema)
        .collect()
    )
    broadcast_matrix.destroy()
    product = np.zeros(shape)
    for column_index, values in columns:
        product[:, column_index] = np.frombuffer(values)
    return product


def _compute_damped_axes(
    cooccurrences: DataFrame, term_vectors: np.ndarray
) -> np.ndarray:
    """Return the embedded corpus's singular vectors, largest first, scaled to cap singular values at the median."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        term_vectors.T @ _gram_product(cooccurrences, term_vectors)
    )
    significant = eigenvalues[eigenvalues > 1e-6 * eigenvalues[-1]]
    return (
        eigenvectors
        / np.sqrt(
            np.maximum(eigenvalues, np.median(significant) if len(significant) else 1)
        )
    )[:, ::-1]
