"""Test text quality metrics against a Python reference, and host filtering on worked examples."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.quality import fit_beta_prior, evaluate_document_quality
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, words_of

COMPARED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeats > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_metrics_match_python_reference(spark, sample, sample_documents):
    actual = {
        row.doc_id: tuple(row[name] for name in COMPARED_COLUMNS)
        for row in queries.host_quality(spark, sample).collect()
    }
    assert actual == {
        doc_id: measures(document["text"])
        for doc_id, document in sample_documents.items()
    }


def test_evaluates_quality_of_edge_case_rows(odd_documents, documents):
    rows = evaluate_document_quality(odd_documents).collect()
    assert sorted(
        tuple(row[name] for name in COMPARED_COLUMNS) for row in rows
    ) == sorted(measures(r[1]) for r in EDGE_CASE_ROWS)
    assert [(row.host_rate, row.kept) for row in rows if row.doc_id == 920] == [
        (None, True)
    ]
    texts = ["a a a a", "a b\n a b\na b\n \n \n<#>", "a b c", "a b c"]
    actual = (
        evaluate_document_quality(documents(texts))
        .orderBy("doc_id")
        .select(*COMPARED_COLUMNS)
        .collect()
    )
    assert actual == [measures(text) for text in texts]
    assert evaluate_document_quality(documents([])).isEmpty()


def test_drops_high_failure_rate_host_unless_sample_is_small(documents):
    hosts = {"junk": (10, 20), "unlucky": (1, 2)} | {
        f"fine{n}": (18, 2) for n in range(12)
    }
    texts = {
        host: [generate_text(0, 60)] * n_passed + ["too short"] * n_failed
        for host, (n_passed, n_failed) in hosts.items()
    }
    rows = [(0, text, "en", host) for host in hosts for text in texts[host]]
    retained_counts = Counter(
        row.host
        for row in evaluate_document_quality(documents(rows)).filter("kept").collect()
    )
    assert retained_counts == {
        host: n_passed for host, (n_passed, _) in hosts.items() if host != "junk"
    }


def test_beta_prior_recovers_failure_rate_distribution(frame):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    prior = fit_beta_prior(
        frame(
            "n_docs long, n_failed long",
            zip(sizes.tolist(), failures.tolist(), strict=True),
        )
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)
