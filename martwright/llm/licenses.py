"""Detect licence text in documents using n-gram diagonal voting.

Each word n-gram shared by a document and a template votes for the diagonal ``text position - template position``. An
exact match puts all votes on one diagonal; each inserted or deleted word shifts later votes to an adjacent diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.alignment import BitParallelPattern
from martwright.llm.columns import column, text_key
from martwright.llm.license_texts import TEMPLATES, Template
from martwright.llm.sieve import sparse_lookup
from martwright.llm.words import (
    ALPHANUMERIC_LOWER_ALPHABET,
    iter_chunk_slices,
    to_hash_list_array,
    hash_spans,
    split_batches,
    split_words,
    hash_ngrams,
    hash_words,
)
from martwright.runtime import materialize, create_small_dataframe

# Templates are broadcast, so their total size is capped. The full texts of all published licences fit within this limit.
MAX_TEMPLATE_WORDS = 2_000_000

_SPAN_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
    }
)
_RESULT_SCHEMA = "n_words long, spans array<struct<template int, label string, start long, end long, similarity double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    width: int = 3,
    max_drift: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_words``, and the ordered ``spans`` that match a template.

    Each span has the ``template`` index, its ``label``, ``start`` and exclusive ``end`` word offsets, and
    ``similarity``: the longest common subsequence length divided by the larger of the span and template lengths.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Voting uses n-grams of
    ``width`` words, or of the template length if shorter. Diagonals up to ``max_drift`` apart are merged only if the
    template allows that many edits, so every occurrence of an exact-match template is reported, including overlaps.

    Null texts have no words or spans. Every input row produces a result, including rows with null or duplicate ids.
    Other columns are ignored. Empty input returns no rows.
    """
    template_hashes = hash_words(
        [template.text for template in templates], ALPHANUMERIC_LOWER_ALPHABET
    )
    if (
        not all(map(len, template_hashes))
        or sum(map(len, template_hashes)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"each template needs a word, and all together at most {MAX_TEMPLATE_WORDS}"
        )
    texts = docs.select(
        text_key(id_col, text_col).alias("key"),
        column(text_col).cast("string").alias("text"),
    )
    template_ngrams = create_small_dataframe(
        docs.sparkSession,
        _iter_template_ngrams(templates, template_hashes, width),
        "gram long, template int, place int, length int, max_edits int, min_votes int",
    )
    widths = sorted({min(width, len(word_hashes)) for word_hashes in template_hashes})
    schema = f"{texts.select('key').schema.toDDL()}, grams array<long>"
    doc_ngrams = texts.mapInArrow(partial(_iter_document_ngrams, widths=widths), schema)
    votes = doc_ngrams.select(
        "key", F.posexplode("grams").alias("position", "gram")
    ).join(F.broadcast(template_ngrams), "gram")
    regions = materialize(_merge_diagonals(votes, max_drift))
    verified = sparse_lookup(texts, regions, "key").select(
        "key", _verify_regions(docs, templates, template_hashes).alias("result")
    )
    return verified.select(F.col("key.id").alias(id_col), "result.*")


def _iter_template_ngrams(
    templates: Sequence[Template], template_hashes: list[np.ndarray], width: int
) -> Iterator[tuple]:
    """Yield one row per template n-gram. An edit breaks at most ``width`` n-grams, which gives the minimum vote count."""
    for template_index, (template, word_hashes) in enumerate(
        zip(templates, template_hashes, strict=True)
    ):
        ngrams, _ = hash_ngrams(
            word_hashes, np.array([0, len(word_hashes)]), min(width, len(word_hashes))
        )
        max_edits = int(len(word_hashes) / template.min_similarity) - len(word_hashes)
        limits = len(word_hashes), max_edits, max(1, len(ngrams) - width * max_edits)
        yield from (
            (ngram, template_index, position, *limits)
            for position, ngram in enumerate(ngrams.view(np.int64).tolist())
        )


def _iter_document_ngrams(
    batches: Iterator[pa.RecordBatch], widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"], ALPHANUMERIC_LOWER_ALPHABET)
        hashes = words.hashes()
        for width in widths:
            ngrams, ngram_starts = hash_ngrams(hashes, words.bounds, width)
            ngrams_per_text = to_hash_list_array(
                ngrams, np.searchsorted(ngram_starts, words.bounds)
            )
            yield pa.record_batch({"key": batch["key"], "grams": ngrams_per_text})


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands and return, per ``key``, the ``regions`` covered by bands with enough votes."""
    template_cols = ["template", "length", "max_edits", "min_votes"]
    diagonals = votes.groupBy(
        "key", *template_cols, (F.col("position") - F.col("place")).alias("diagonal")
    ).count()
    diagonal_window = Window.partitionBy("key").orderBy("template", "diagonal")
    max_gap = F.least("max_edits", F.lit(max_drift))
    with_gaps = diagonals.withColumn(
        "apart", F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > max_gap
    )
    with_bands = with_gaps.withColumn("band", F.count_if("apart").over(diagonal_window))
    region = F.struct(
        "template",
        F.min("diagonal").alias("start"),
        (F.max("diagonal") + F.col("length")).alias("end"),
    )
    bands = with_bands.groupBy("key", *template_cols, "band").agg(
        region.alias("region"), F.sum("count").alias("n_votes")
    )
    return (
        bands.filter("n_votes >= min_votes")
        .groupBy("key")
        .agg(F.collect_list("region").alias("regions"))
    )


def _verify_regions(
    docs: DataFrame, templates: Sequence[Template], template_hashes: list[np.ndarray]
) -> Column:
    """Count the words in ``text`` and verify each of its candidate ``regions`` against the corresponding template."""
    template_specs = [
        (t.label, t.min_similarity, word_hashes)
        for t, word_hashes in zip(templates, template_hashes, strict=True)
    ]
    broadcast_templates = docs.sparkSession.sparkContext.broadcast(template_specs)

    def iter_matching_spans(
        doc_hashes: np.ndarray, regions: list[dict]
    ) -> Iterator[tuple]:
        for region in regions:
            label, min_similarity, pattern_hashes = broadcast_templates.value[
                region["template"]
            ]
            pattern = BitParallelPattern(pattern_hashes.tolist())
            region_start = max(region["start"], 0)
            region_hashes = doc_hashes[region_start : region["end"]].tolist()
            lcs_length, start, end = pattern.tightest_match(region_hashes)
            similarity = lcs_length / max(end - start, len(pattern_hashes))
            if similarity >= min_similarity:
                yield region[
                    "template"
                ], label, region_start + start, region_start + end, similarity

    def verify_chunk(texts: pa.Array, regions: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_LOWER_ALPHABET)
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(regions.is_valid().to_numpy(zero_copy_only=False)):
            starts, ends = (
                offsets[words.bounds[row] : words.bounds[row + 1]]
                for offsets in (words.starts, words.ends)
            )
            doc_hashes = hash_spans(
                words.data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0]
            )
            spans[row] = sorted(
                set(iter_matching_spans(doc_hashes, regions[row].as_py())),
                key=lambda span: (span[2], span),
            )
        return pa.StructArray.from_arrays(
            [words.counts, pa.array(spans, pa.list_(_SPAN_TYPE))], ["n_words", "spans"]
        )

    def verify(texts: pa.Array, regions: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                verify_chunk(texts[chunk], regions[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return F.arrow_udf(verify, _RESULT_SCHEMA)("text", "regions")
