"""Document-level quality rules, and host-level filtering based on each host's document failure rate."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import column
from martwright.llm.words import (
    NON_SPACE_ALPHABET,
    iter_chunk_slices,
    hash_spans,
    counts_to_run_ids,
    split_words,
    string_bytes,
    hash_ngrams,
)
from martwright.operators.joins import lookup_join
from martwright.runtime import materialize

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"

BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
"""Conditions on the metrics that reject a document and count towards its host's failure rate."""

HOST_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}
"""Weaker signals that only count towards the host's failure rate."""


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, with the given ``mean`` and a pseudo-count of ``strength`` documents."""

    mean: float
    strength: float


def evaluate_document_quality(
    docs: DataFrame,
    *,
    max_host_rate: float = 0.5,
    base_rules: Mapping[str, str] = BASE_RULES,
    host_rules: Mapping[str, str] = HOST_RULES,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``host``, metrics, ``failed_rules``, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept unless it fails a base rule or its host's smoothed failure rate exceeds ``max_host_rate``.
    This also rejects passing pages from low-quality hosts, without rejecting a small host for one or two bad pages.

    Null texts are treated as empty and fail as too short. Documents with a null host have a null ``host_rate`` and
    are filtered by the base rules only. Every row counts, regardless of its id. Other columns are ignored. Empty
    input returns no rows.
    """
    metrics = compute_text_metrics(column(text_col)).alias("measures")
    with_metrics = docs.select(
        column(id_col).alias("id"), column(host_col).alias("host"), metrics
    )
    flags = {
        "failed_rules": _failed_rule_names({**base_rules, **host_rules}),
        "base_failed": F.size(_failed_rule_names(base_rules)) > 0,
    }
    rule_results = materialize(
        with_metrics.select("id", "host", "measures.*").withColumns(flags)
    )
    hosts = estimate_host_failure_rates(
        rule_results.select("host", (F.size("failed_rules") > 0).alias("failed"))
    )
    with_host_rates = lookup_join(
        rule_results, hosts.select("host", "host_rate"), "host"
    )
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("host_rate") <= max_host_rate, F.lit(True)
    )
    return with_host_rates.select(
        F.col("id").alias(id_col),
        *rule_results.columns[1:],
        "host_rate",
        is_kept.alias("kept"),
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``failed`` flags by ``host`` into ``n_docs``, ``n_failed`` and the posterior mean ``host_rate``."""
    counts = [F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")]
    hosts = materialize(
        outcomes.where(F.col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    mean, strength = fit_beta_prior(hosts)
    return hosts.withColumn(
        "host_rate",
        (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength),
    )


def fit_beta_prior(
    hosts: DataFrame, min_strength: float = 2.0, max_strength: float = 1000.0
) -> BetaPrior:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. The sampling variance expected for
    these host sizes is subtracted first; the smaller the remaining variance, the stronger the prior. Falls back to
    ``min_strength`` if that variance cannot be estimated.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    if variance is None or mean in (0, 1) or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, min_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of ``METRICS``, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated word trigram.
    """
    return F.arrow_udf(
        _compute_batch_metrics, ", ".join(f"{name} long" for name in METRICS)
    )(text.cast("string"))


def _failed_rule_names(rules: Mapping[str, str]) -> Column:
    names = [F.when(F.expr(condition), name) for name, condition in rules.items()]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_chunk_metrics(texts[chunk])
            for chunk in iter_chunk_slices(texts, 1 << 18)
        ]
    )


def _compute_chunk_metrics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, NON_SPACE_ALPHABET)
    data, offsets = string_bytes(texts)

    def count_per_text(byte_positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(byte_positions, offsets))

    n_spaces = count_per_text(np.flatnonzero(words.data == ord(" "))) - 1
    word_chars = pc.utf8_length(texts).fill_null(0).to_numpy() - n_spaces
    n_symbols = count_per_text(
        np.flatnonzero(np.logical_or.reduce([data == symbol for symbol in SYMBOLS]))
    )

    line_ends = np.flatnonzero(data == ord("\n"))
    has_word = np.diff(np.searchsorted(words.starts, line_ends), prepend=0) > 0
    line_starts = np.append(0, line_ends + 1)[:-1][has_word]
    n_lines = count_per_text(line_starts)
    is_duplicate_line = _flag_repeated_hashes(
        hash_spans(data, line_starts, line_ends[has_word]), n_lines, keep="first"
    )

    trigrams, trigram_starts = hash_ngrams(words.hashes(), words.bounds, 3)
    repeat_starts = trigram_starts[
        _flag_repeated_hashes(trigrams, np.maximum(words.counts - 2, 0), keep=False)
    ]
    is_repeat_word = np.zeros(len(words.starts), bool)
    is_repeat_word[repeat_starts] = is_repeat_word[repeat_starts + 1] = is_repeat_word[
        repeat_starts + 2
    ] = True

    n_dup_lines = count_per_text(line_starts[is_duplicate_line])
    n_repeat_words = count_per_text(words.starts[is_repeat_word])
    columns = [
        words.counts,
        word_chars,
        n_symbols,
        n_lines,
        n_dup_lines,
        n_repeat_words,
    ]
    return pa.StructArray.from_arrays(columns, METRICS)


def _flag_repeated_hashes(
    hashes: np.ndarray, n_per_text: np.ndarray, keep: str | bool
) -> np.ndarray:
    """Return a boolean mask of hashes that are duplicated within the same text."""
    return pd.Index(
        hashes + counts_to_run_ids(n_per_text).astype(np.uint64)
    ).duplicated(keep=keep)
