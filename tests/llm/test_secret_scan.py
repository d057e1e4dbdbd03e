"""Test secret scanning against Python regular expressions. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.secret_scan import RULES, SecretRule, find_secrets, index_documents
from martwright.llm.trigrams import MATCH_ALL, TrigramQuery, build_trigram_query
from tests.llm.corpus import EDGE_CASE_ROWS, with_clashing_columns

FAKE_SECRET_TEXTS = [
    "😀é PassWord = 'abcdef' and api_key:12345 then APIKEY\":\"" + "0a" * 12,
    "secret:token : abcdefgh",
    "AKIA" + "X" * 15 + " AKIA" + "X" * 16 + " akia" + "X" * 16,
    "f" * 23 + " " + "f" * 24 + "g" + "0" * 50,
    "-----BEGIN MADE UP KEY----- ghp_"
    + "x" * 36
    + " https://nobody:madeup@example.org",
    "token=madeup1 " * 2_000,
]


def secrets_in(text: str | None, rules=RULES) -> list[tuple]:
    matches = [
        (match, rule)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    ]
    spans = [
        (rule.kind, *match.span())
        for match, rule in matches
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def test_trigram_query_extracts_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams == {"aki", "kia"}
    assert build_trigram_query("ab[cd]e").trigrams == {"abc", "bce", "abd", "bde"}
    assert not matches_query("abc bde", build_trigram_query("ab[cd]e"))
    for pattern in [
        "[0-9a-f]{24,}",
        "abc|d",
        "(abc)*",
        "[^a]bc",
        r"\p{L}abc",
        "[a-c&&[^b]]xy",
    ]:
        assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [RULES[0].pattern, "a(bc)+d", "x(ab|c.e)yz{2,}", "ab?c{1,3}d[^e]fgh", "(a|bé)cd+e"],
)
@settings(deadline=None, database=None, max_examples=40)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
        build_trigram_query(pattern),
    )


def test_spans_match_python_reference_on_edge_case_rows(documents):
    texts = [
        *enumerate(FAKE_SECRET_TEXTS),
        (None, FAKE_SECRET_TEXTS[0]),
        (0, FAKE_SECRET_TEXTS[0]),
        (0, FAKE_SECRET_TEXTS[2]),
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in texts]
    actual = find_secrets(
        with_clashing_columns(documents(rows + EDGE_CASE_ROWS))
    ).collect()
    expected = {
        (doc_id, *span)
        for doc_id, text, _, _ in rows + EDGE_CASE_ROWS
        for span in secrets_in(text)
    }
    assert set(map(tuple, actual)) == expected and len(actual) == len(expected)
    assert find_secrets(documents([])).isEmpty()


def test_prebuilt_index_supports_new_rules_and_selects_scan_candidates(documents):
    docs = documents(FAKE_SECRET_TEXTS[:5])
    rules = [SecretRule("site", r"example\.(org|com)")]
    index = index_documents(docs)
    assert find_secrets(docs, rules, index=index).collect() == [
        (4, *secrets_in(FAKE_SECRET_TEXTS[4], rules)[0])
    ]
    assert find_secrets(docs, rules, index=index.filter("trigram != 'xam'")).isEmpty()


def test_secret_spans_query_matches_python_reference(spark, sample, sample_documents):
    rows = queries.secret_spans(spark, sample).collect()
    assert len(rows) == len(sample_documents) and any(row.spans for row in rows)
    for row in rows:
        spans = secrets_in(sample_documents[row.doc_id]["text"])
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
