"""Detect documents that contain verbatim or paraphrased items from an evaluation benchmark."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.alignment import BitParallelPattern
from martwright.llm.columns import column, text_key, make_unique_column_name
from martwright.llm.latent import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    Passages,
    fit_term_vectors,
    sum_vectors,
    hashes_to_terms,
    normalize_rows,
)
from martwright.llm.passage_search import PassageSearch
from martwright.llm.sieve import sparse_lookup
from martwright.llm.words import (
    ALPHANUMERIC_LOWER_ALPHABET,
    split_batches,
    split_words,
    hash_words,
)
from martwright.operators.joins import lookup_join
from martwright.operators.rows import union_all
from martwright.runtime import materialize


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage is a candidate if its latent cosine similarity to a passage of the item is at least ``min_cosine``. The
    surrounding text is a leak if its longest common subsequence (LCS) with the item covers ``min_overlap`` of the
    item's words (``min_overlap_with_answer`` if the answer is also present), or if they share ``min_run`` consecutive
    words.

    If an item has no answer, its last ``answer_words`` words are used instead. Items shorter than ``min_words`` are
    skipped because their matches are indistinguishable from chance.
    """

    min_cosine: float = 0.45
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_run: int = 13
    answer_words: int = 4
    min_words: int = 8


class BenchmarkItem(NamedTuple):
    """A benchmark item and its answer, precompiled for matching."""

    text: BitParallelPattern
    answer: BitParallelPattern

    @classmethod
    def of(
        cls, words: np.ndarray, answer: np.ndarray, rules: LeakRules
    ) -> BenchmarkItem:
        return cls(
            BitParallelPattern(words.tolist()),
            BitParallelPattern(
                (answer if len(answer) else words[-rules.answer_words :]).tolist()
            ),
        )

    def check(
        self, words: np.ndarray, start: int, rules: LeakRules
    ) -> tuple[float, int, bool] | None:
        """Return ``(overlap, longest_run, has_answer)`` if the item leaks near word offset ``start``, else None."""
        margin = BLOCK_WORDS + self.text.length // 4
        window_start = max(start - margin, 0)
        window_end = max(start + self.text.length + margin, 0)
        window = words[window_start:window_end].tolist()
        lcs_length = self.text.common_subsequence(window)
        overlap = lcs_length / self.text.length
        if lcs_length < rules.min_run and overlap < min(
            rules.min_overlap, rules.min_overlap_with_answer
        ):
            return None
        longest_run = self.text.common_run(window)
        has_answer = (
            self.answer.common_run(
                words[window_start : window_end + self.answer.length].tolist()
            )
            == self.answer.length
        )
        min_overlap = rules.min_overlap_with_answer if has_answer else rules.min_overlap
        return (
            (overlap, longest_run, has_answer)
            if overlap >= min_overlap or longest_run >= rules.min_run
            else None
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    rank: int = 128,
    block_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best match (``overlap``, ``run``, ``answered``) for each document ``key`` and leaked ``item_id``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer`` columns. Every document passage is embedded in
    a latent space (see :func:`fit_term_vectors`) and compared with the item passages. Items are broadcast in blocks
    of about ``block_bytes`` of text, and candidates are verified in the task that found them, so the corpus is never
    shuffled. Matching ignores case, punctuation and line breaks.

    Null and empty texts are skipped in both inputs. Duplicate rows are reported once, and null ids are preserved.
    Other columns are ignored. The result is empty if either input is empty.
    """
    texts = docs.select(
        text_key(id_col, text_col).alias("key"),
        column(text_col).cast("string").alias("text"),
    )
    term_vectors = fit_term_vectors(texts, rank=rank)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        "item_id", "text", answer.cast("string").alias("answer")
    ).distinct()
    n_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 1)
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    blocks = (
        items.filter(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block_id).toArrow()
        for block_id in range(n_blocks)
    )
    matches = union_all(
        _search_item_block(texts, block, items, term_vectors, rules) for block in blocks
    )
    best_matches = matches.groupBy("key", "item_id").agg(
        F.max(F.struct("overlap", "run", "answered")).alias("best")
    )
    return best_matches.select("key", "item_id", "best.*")


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``contaminated``, ``leaked_item`` and ``leak_overlap`` columns, preserving all rows.

    ``leaks`` is the output of :func:`find_leaks`. The item with the highest overlap is reported, with ties broken by
    the smallest id. Uncontaminated documents get a null item and an overlap of 0.
    """
    key_col = make_unique_column_name(docs, "_key")
    top_leak_col = make_unique_column_name(docs, "_worst")
    top_leaks = leaks.groupBy("key").agg(
        F.min(F.struct((-F.col("overlap")).alias("rank"), "item_id", "overlap"))
    )
    joined = lookup_join(
        docs.withColumn(key_col, text_key(id_col, text_col)),
        top_leaks.toDF(key_col, top_leak_col),
        key_col,
    )
    output_columns = {
        "contaminated": F.col(top_leak_col).isNotNull(),
        "leaked_item": F.col(top_leak_col)["item_id"],
        "leak_overlap": F.coalesce(F.col(top_leak_col)["overlap"], F.lit(0.0)),
    }
    return joined.withColumns(output_columns).drop(key_col, top_leak_col)


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the documents reported by :func:`find_leaks`, leaving all other rows unchanged."""
    key_col = make_unique_column_name(docs, "_key")
    contaminated_keys = leaks.select(F.col("key").alias(key_col))
    return sparse_lookup(
        docs.withColumn(key_col, text_key(id_col, text_col)),
        contaminated_keys,
        key_col,
        "left_anti",
    ).drop(key_col)


def _search_item_block(
    texts: DataFrame,
    block: pa.Table,
    items: DataFrame,
    term_vectors: np.ndarray,
    rules: LeakRules,
) -> DataFrame:
    """Scan the corpus for one block of benchmark items."""
    item_hashes, answer_hashes = (
        hash_words(block[name].to_pylist(), ALPHANUMERIC_LOWER_ALPHABET)
        for name in ("text", "answer")
    )
    item_passages = _embed_item_passages(item_hashes, term_vectors, rules.min_words)
    item_ids = block["item_id"].combine_chunks()
    broadcast_block = texts.sparkSession.sparkContext.broadcast(
        (item_ids, item_hashes, answer_hashes, term_vectors, *item_passages)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (
            ids,
            local_item_hashes,
            local_answer_hashes,
            vectors,
            queries,
            query_locations,
        ) = broadcast_block.value
        search = PassageSearch(vectors, queries, rules.min_cosine)
        item_cache = {}
        for batch in split_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC_LOWER_ALPHABET)
            best_matches = {}
            hashes = words.hashes()
            for row, item, start in _find_candidates(
                Passages.of(hashes, words.counts), search, query_locations
            ):
                if item not in item_cache:
                    item_cache[item] = BenchmarkItem.of(
                        local_item_hashes[item], local_answer_hashes[item], rules
                    )
                if leak := item_cache[item].check(
                    hashes[words.bounds[row] : words.bounds[row + 1]], start, rules
                ):
                    best_matches[row, item] = max(
                        leak, best_matches.get((row, item), leak)
                    )
            if best_matches:
                row_indices, item_indices = zip(*best_matches, strict=True)
                columns = [
                    batch["key"].take(list(row_indices)),
                    ids.take(list(item_indices)),
                    *zip(*best_matches.values(), strict=True),
                ]
                yield pa.record_batch(
                    columns, ["key", "item_id", "overlap", "run", "answered"]
                )

    key_fields = (
        texts.select("key").schema.toDDL(),
        items.select("item_id").schema.toDDL(),
    )
    matches = materialize(
        texts.mapInArrow(
            scan_partition,
            ", ".join([*key_fields, "overlap double, run long, answered boolean"]),
        )
    )
    broadcast_block.destroy()
    return matches


def _embed_item_passages(
    item_hashes: list[np.ndarray], term_vectors: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Embed evenly spaced passages covering each item. Return the vectors and their (item index, word offset) pairs."""
    vectors, locations = [term_vectors[:0]], []
    for item, hashes in enumerate(item_hashes):
        if len(hashes) >= max(min_words, 1):
            windows = np.lib.stride_tricks.sliding_window_view(
                hashes_to_terms(hashes), min(PASSAGE_WORDS, len(hashes))
            )
            starts = np.linspace(
                0, len(windows) - 1, math.ceil(len(hashes) / PASSAGE_WORDS)
            ).astype(int)
            vectors.append(sum_vectors(windows[starts], term_vectors))
            locations += [(item, start) for start in starts]
    return normalize_rows(np.concatenate(vectors)), np.array(
        locations, np.int64
    ).reshape(-1, 2)


def _find_candidates(
    passages: Passages, search: PassageSearch, query_locations: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, item index, estimated word offset of the item in the text) for each similar passage pair."""
    for passage_indices, query_indices in search.close_pairs(passages):
        item_indices, offsets = query_locations[query_indices].T
        text_indices = passages.texts[passage_indices]
        starts = passages.starts[passage_indices] - offsets
        yield from zip(
            text_indices.tolist(), item_indices.tolist(), starts.tolist(), strict=True
        )
