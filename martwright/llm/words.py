"""Vectorized tokenization and word hashing for Arrow batches of text, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_ASCII = [bytes([code]) for code in range(128)]

# An alphabet is a translation table that keeps each byte, lowercases it, or maps it to a space if it is a delimiter.
NON_SPACE_ALPHABET = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
NON_SPACE_LOWER_ALPHABET = NON_SPACE_ALPHABET.lower()
LETTERS_LOWER_ALPHABET = b"".join(
    char.lower() if char.isalpha() else b" " for char in _ASCII
) + bytes(range(128, 256))
ALPHANUMERIC_LOWER_ALPHABET = b"".join(
    char.lower() if char.isalnum() else b" " for char in _ASCII
) + bytes(range(128, 256))

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_CHUNK_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Word spans for a batch of texts. Text ``i`` contains the words at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        """Return the words as binary strings."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def iter_chunk_slices(
    strings: pa.Array, max_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that split an array into chunks of about ``max_bytes`` to limit memory use. No string is split."""
    end_offsets = np.cumsum(pc.binary_length(strings).fill_null(0).to_numpy() + 1)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist(),
        len(strings),
    ]
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], max_bytes)
    )


def string_bytes(
    strings: pa.Array, before: bytes = b"", after: bytes = b"\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each string in ``before`` and ``after`` and return the joined bytes and offsets. Nulls count as empty."""
    prefix, suffix, empty = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    joined = pc.binary_join_element_wise(
        prefix, strings.cast(pa.large_binary()).fill_null(empty), suffix, empty
    )
    offsets = counts_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def split_words(texts: pa.Array, alphabet: bytes) -> TokenizedTexts:
    """Tokenize each text into words. Null texts produce no words."""
    raw_bytes, offsets = string_bytes(texts)
    data = np.frombuffer(raw_bytes.tobytes().translate(alphabet), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(texts: Iterable[str | None], alphabet: bytes) -> list[np.ndarray]:
    """Return the word hashes of each text in a small collection of Python strings."""
    words = split_words(pa.array(list(texts), pa.large_string()), alphabet)
    return np.split(words.hashes(), words.bounds[1:])[:-1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_span_ids = np.flatnonzero(lengths > 8)
    if len(long_span_ids):
        n_extra_blocks = (lengths[long_span_ids] - 1) // 8
        span_ids = np.repeat(long_span_ids, n_extra_blocks)
        block_indices = positions_in_runs(n_extra_blocks) + 1
        block_starts = starts[span_ids] + 8 * block_indices
        blocks = (
            uint64_view[block_starts]
            & _LOW_BYTE_MASKS[np.minimum(ends[span_ids] - block_starts, 8)]
        ) + block_indices.astype(np.uint64) * _GOLDEN_GAMMA
        hashes[long_span_ids] += np.add.reduceat(
            mix64(blocks), counts_to_offsets(n_extra_blocks)[:-1]
        )
    return mix64(hashes)


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every word n-gram that does not cross a text boundary."""
    n_windows = max(len(hashes) - ngram_size + 1, 0)
    rolling_hashes = hashes[:n_windows].copy()
    is_valid_start = np.ones(len(hashes) + 1, bool)
    for offset in range(1, ngram_size):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += hashes[offset : offset + n_windows]
        is_valid_start[bounds[bounds >= offset] - offset] = False
    start_indices = np.flatnonzero(is_valid_start[:n_windows])
    return mix64(rolling_hashes[start_indices]), start_indices


def pad_runs(
    values: np.ndarray, counts: np.ndarray, new_counts: np.ndarray, fill_value: int
) -> np.ndarray:
    """Right-pad consecutive runs of ``values`` from lengths ``counts`` to ``new_counts`` with ``fill_value``."""
    return np.insert(
        values, np.repeat(np.cumsum(counts), new_counts - counts), fill_value
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_hash_list_array(hashes: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert runs of hashes to a column of type ``array<bigint>``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), hashes.view(np.int64))
