"""Tests for benchmark contamination detection, using injected leaks and a brute-force reference scan."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq

from martwright.llm import latent, queries
from martwright.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from martwright.llm.latent import Passages, fit_term_vectors, hashes_to_terms
from martwright.llm.words import ALPHANUMERIC_LOWER_ALPHABET, hash_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_intact,
    generate_text,
    replace_random_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def make_contaminated_text(seed: int, passage: str) -> str:
    return f"{generate_text(f'before{seed}', seed % 50)} {passage} {generate_text(f'after{seed}', seed % 31)}"


def test_detects_copies_and_paraphrases_without_false_positives(documents, frame):
    items = [generate_text(f"item{n}", 12 + n) for n in range(60)]
    copies = [item.upper().replace(" ", ",\n") for item in items]
    paraphrases = [
        replace_random_words(item, len(item.split()) // 5, n)
        for n, item in enumerate(items)
    ]
    scrambled = [" ".join(sorted(item.split())) for item in items]
    texts = [
        make_contaminated_text(n, passage)
        for n, passage in enumerate(copies + paraphrases + scrambled)
    ]
    docs = documents(texts + [generate_text(n, 300) for n in range(200)])
    leaks = find_leaks(
        docs, frame(BENCHMARK_SCHEMA, enumerate(items)), block_bytes=9_000
    )
    matches = {(row.key.id, row.item_id) for row in leaks.collect()}
    assert all(doc_id < 120 and doc_id % 60 == item_id for doc_id, item_id in matches)
    assert sum(doc_id < 60 for doc_id, _ in matches) == 60
    assert sum(doc_id >= 60 for doc_id, _ in matches) >= 57


def test_partial_match_is_a_leak_only_when_answer_is_present(documents, frame):
    words = generate_text("question", 30).split()
    partial_match = " ".join(
        words[:12]
        + [word if n % 3 == 0 else f"other{n}" for n, word in enumerate(words[12:], 1)]
    )
    docs = documents(
        [
            f"{partial_match} it is forty two",
            f"{partial_match} it is unknown",
            *(generate_text(n, 200) for n in range(30)),
        ]
    )
    leaks = find_leaks(
        docs,
        frame(
            f"{BENCHMARK_SCHEMA}, answer string", [(7, " ".join(words), "Forty-two")]
        ),
    ).collect()
    assert [
        (row.key.id, row.item_id, row.overlap, row.run, row.answered) for row in leaks
    ] == [(0, 7, 0.6, 12, True)]


def test_handles_edge_case_documents_and_benchmark_items(odd_documents, frame):
    tail = " ".join(generate_text("long", 30_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, tail),
        (7, generate_text(921, 70)),
        (8, generate_text("first", 70)),
    ]
    leaks = find_leaks(
        odd_documents,
        frame(
            BENCHMARK_SCHEMA,
            items + [(item_id, generate_text(922, 70)) for item_id in (6, 5, 5)],
        ),
    )
    rows = flag_contaminated(odd_documents, leaks).collect()
    flagged = sorted(
        ((row.doc_id, row.leaked_item) for row in rows if row.contaminated), key=str
    )
    assert flagged == [(909, None), (922, 5), (922, 5), (923, 8), (None, 7)] and len(
        rows
    ) == len(EDGE_CASE_ROWS)
    clean_rows = drop_contaminated(odd_documents, leaks).collect()
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 5
    assert_clashing_columns_intact(rows + clean_rows)


def test_term_vectors_cover_rare_terms_in_large_corpus(documents):
    rare_texts = [" ".join(f"rare{n}x{i}" for i in range(16)) for n in range(40)]
    docs = documents(rare_texts + ["one and the same filler " * 4_000] * 120)
    vectors = fit_term_vectors(docs.selectExpr("doc_id AS key", "text"))
    terms = hashes_to_terms(
        np.concatenate(hash_words(rare_texts, ALPHANUMERIC_LOWER_ALPHABET))
    )
    assert np.linalg.norm(vectors[terms], axis=1).min() > 1e-3


def test_gram_product_from_cooccurrence_counts_matches_direct_computation(documents):
    texts = [
        None,
        "",
        "one",
        "again " * 70_000,
        *(generate_text(n, 7 * n) for n in range(1, 30)),
    ]
    hashes = hash_words(texts, ALPHANUMERIC_LOWER_ALPHABET)
    terms = Passages.of(
        np.concatenate(hashes), np.array(list(map(len, hashes)))
    ).terms()
    matrix = (
        np.random.default_rng(0).integers(-9, 9, (latent.N_TERMS + 1, 3)).astype(float)
    )
    expected = np.zeros_like(matrix)
    np.add.at(expected, terms, matrix[terms].sum(axis=1, keepdims=True))

    corpus = (
        documents(texts)
        .repartition(3)
        .mapInArrow(latent._encode_term_batches, "terms binary")
    )
    assert np.array_equal(
        latent._gram_product(
            latent._compute_cooccurrence_counts(corpus, 10**7), matrix
        ),
        expected,
    )


def test_empty_inputs_produce_no_leaks(documents, frame):
    assert find_leaks(
        documents([]), frame(BENCHMARK_SCHEMA, [(1, generate_text(1, 20))])
    ).isEmpty()
    assert find_leaks(
        documents([generate_text(1, 20)]), frame(BENCHMARK_SCHEMA, [])
    ).isEmpty()


def test_leak_detection_matches_brute_force_scan(spark, sample, sample_documents):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(
        map(
            normalize_text,
            pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {
        doc_id: normalize_text(document["text"])
        for doc_id, document in sample_documents.items()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_leaks(spark, sample).collect()
    assert (
        expected_ids
        and {row.doc_id for row in rows if row.contaminated} == expected_ids
        and len(rows) == len(texts)
    )
