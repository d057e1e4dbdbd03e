"""Test URL rules on worked examples and the tree-based classifier on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.urls import UrlClassifier, filter_urls, lexical_features
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    generate_text,
    with_clashing_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"

EXAMPLES = [
    (
        "http://WWW.Example.NET/en/a?x=/de/",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("x://net/#://org/fr/", "net", "/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    (
        "http://É.org/fr/\n" + "a" * 20_000,
        "É.org",
        "/fr/\n" + "a" * 20_000,
        "org/fr/",
        "allow",
    ),
    ("http://a.tie/bc", "a.tie", "/bc", "tie/bc", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(frame):
    rules = frame(
        RULES_SCHEMA,
        [
            *queries.URL_RULES,
            ("a.tie", "/", "allow"),
            ("tie", "/bc", "block"),
            (None, "/", "block"),
        ],
    )
    pages = with_clashing_columns(
        frame(
            "url string, host string", [(example[0], "old") for example in EXAMPLES] * 2
        )
    )
    untrained_classifier = UrlClassifier.train(frame(LABELLED_URLS_SCHEMA, []))
    rows = filter_urls(pages, rules, untrained_classifier).collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert sorted(actual, key=str) == sorted(EXAMPLES * 2, key=str)
    assert_clashing_columns_intact(rows)
    assert filter_urls(pages.limit(0), rules, untrained_classifier).isEmpty()


def test_lexical_features_match_expected_values(frame):
    features = (
        frame("url string", ["x://a1-b.a1-b/p/2.php?q=1&r"])
        .select(lexical_features(F.col("url")))
        .first()[0]
    )
    assert features[:7] == pytest.approx([27, 9, 8, 5, 4 / 27, 2 / 9, 1 / 8])
    assert features[8:] == pytest.approx([2.2810361, 2, 1, 2, 2, 0, 3])


def test_classifier_detects_held_out_spam(frame):
    rng = random.Random(0)

    def make_labelled_url(index: int) -> tuple[str, bool]:
        name, page = generate_text(index, 2).split()
        if index % 3:
            return (
                f"https://{name}.{rng.choice(['org', 'com'])}/{page}/{rng.randrange(999)}",
                False,
            )
        return (
            f"http://{name}-{rng.randrange(999)}.{rng.choice(['com', 'test'])}/{page}?id={index}",
            True,
        )

    classifier = UrlClassifier.train(
        frame(
            LABELLED_URLS_SCHEMA, [*map(make_labelled_url, range(600)), (None, True)]
        ),
        max_rows=300,
        n_trees=3,
    )
    held_out = with_clashing_columns(
        frame(
            LABELLED_URLS_SCHEMA,
            [*map(make_labelled_url, range(600, 900)), (None, False), ("", False)],
        )
    )
    rows = classifier.score(
        held_out.selectExpr("*", "0 AS features", "0 AS prediction")
    ).collect()
    assert sum((row.block_score > 0.5) == row.blocked for row in rows) >= 295
    assert_clashing_columns_intact(rows)


def test_url_filter_assigns_verdict_to_every_page(spark, sample):
    rows = queries.url_filter(spark, sample).collect()
    verdicts = {host + path: verdict for host, path, verdict in queries.URL_RULES}
    assert len(rows) == queries.read_table(spark, sample, "pages").count()
    assert {row.rule for row in rows} == {*verdicts, None}
    assert all(
        row.verdict
        == verdicts.get(row.rule, "block" if row.block_score > 0.5 else "allow")
        for row in rows
    )
