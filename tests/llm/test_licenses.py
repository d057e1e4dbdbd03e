"""Test license span detection against a brute-force search at every word offset."""

from __future__ import annotations

import re

from martwright.llm import queries
from martwright.llm.license_texts import CLAUSE_TEMPLATES, NAME_TEMPLATES
from martwright.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    lower_ascii,
    generate_text,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_license_mentions(text: str | None) -> list[tuple[int, str]]:
    words = tokenize(text)
    names = [(tokenize(name.text), name.label) for name in NAME_TEMPLATES]
    return [
        (i, label)
        for i in range(len(words))
        for name, label in names
        if words[i : i + len(name)] == name
    ]


def test_finds_all_license_name_occurrences(documents):
    texts = [
        "CC-BY cc by,cc_by cc",
        "MIT\nLicense; Apache License",
        "gnu general x public license",
    ]
    texts += ["émit license", "cc", "by"]
    rows = [
        (n, text, None, None)
        for n, text in [
            *enumerate(texts),
            (0, texts[0]),
            (0, texts[1]),
            (None, texts[1]),
        ]
    ]
    rows += [
        (7, generate_text(7, 20_000) + " GNU General Public License", None, None),
        *EDGE_CASE_ROWS,
    ]
    scanned = scan_licenses(
        with_clashing_columns(documents(rows)), NAME_TEMPLATES
    ).collect()
    actual = [
        (row.doc_id, row.n_words, [(span.start, span.label) for span in row.spans])
        for row in scanned
    ]
    assert sorted(actual, key=str) == sorted(
        ((n, len(tokenize(t)), find_license_mentions(t)) for n, t, _, _ in rows),
        key=str,
    )
    assert scan_licenses(documents([])).isEmpty()


def test_matches_edited_clause_as_one_span_and_ignores_scrambled_clause(documents):
    clause = tokenize(CLAUSE_TEMPLATES[0].text)
    edited = (
        clause[:10]
        + ["very", "kindly"]
        + clause[10:20]
        + clause[21:30]
        + ["changed"]
        + clause[31:]
    )
    scrambled = [
        word
        for i in range(0, len(clause), 10)
        for word in clause[i + 5 : i + 10] + clause[i : i + 5]
    ]
    texts = [
        f"{generate_text(0, 7)} {' '.join(words)} {generate_text(1, 9)}"
        for words in (edited, scrambled, clause * 2)
    ]
    edited_spans, scrambled_spans, repeated_spans = (
        row.spans
        for row in scan_licenses(documents(texts), CLAUSE_TEMPLATES)
        .orderBy("doc_id")
        .collect()
    )
    assert edited_spans == [
        (0, "mit", 7, 7 + len(edited), (len(clause) - 2) / len(edited))
    ]
    assert scrambled_spans == []
    assert [(span.start, span.similarity) for span in repeated_spans] == [
        (7, 1),
        (7 + len(clause), 1),
    ]


def test_license_scan_query_matches_python_reference(spark, sample, sample_documents):
    rows = queries.license_scan(spark, sample).collect()
    assert len(rows) == len(sample_documents) and "apache,apache-2.0" in {
        row.labels for row in rows
    }
    for row in rows:
        text = sample_documents[row.doc_id]["text"]
        starts = [start for start, _ in find_license_mentions(text)]
        labels = sorted({label for _, label in find_license_mentions(text)})
        assert row[1:5] == (
            len(tokenize(text)),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
        assert row.score == bool(row.labels)
