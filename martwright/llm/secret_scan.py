"""Scan texts for credentials, using a trigram index to skip most regex evaluations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.columns import bind, column, text_key
from martwright.llm.sieve import sparse_lookup
from martwright.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)
from martwright.operators.rows import union_all
from martwright.runtime import materialize


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that must not match the empty string. A valid match has a ``group`` of at least ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}KEY-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def index_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build the full trigram index of a corpus, which can be persisted and reused for scans with other rules."""
    return build_index(_select_keyed_texts(docs, id_col, text_col))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per secret: document id, rule ``kind``, and ``start`` and exclusive ``end`` in code points.

    Each rule's pattern runs only on the candidates that its trigram query selects from the index. A rule with no
    required trigrams scans every text. If ``index`` is omitted, only the postings the rules need are built on the
    fly. Matches of a single rule are leftmost and non-overlapping; matches of different rules may overlap.

    Null and empty texts produce no matches, and null ids are preserved. Duplicate rows are reported once, while
    different texts with the same id are each scanned. Other columns are ignored; empty input returns no rows.
    """
    texts = _select_keyed_texts(docs, id_col, text_col)
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    index_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    scans = [
        (
            texts,
            [
                _find_rule_matches(rule, rule_id)
                for rule_id, rule in enumerate(rules)
                if rule_id not in index_queries
            ],
        )
    ]
    if index_queries:
        if index is None:
            index = build_index(
                texts,
                set().union(*(query.trigrams for query in index_queries.values())),
            )
        candidates = sparse_lookup(
            texts,
            materialize(search_index(index, list(index_queries.values()))),
            "key",
            "inner",
        )
        is_candidate = {
            rule_id: F.col("satisfied")[position]
            for position, rule_id in enumerate(index_queries)
        }
        scans.append(
            (
                candidates,
                [
                    F.when(
                        is_candidate[rule_id],
                        _find_rule_matches(rules[rule_id], rule_id),
                    )
                    for rule_id in index_queries
                ],
            )
        )
    matches = union_all(
        df.select("key", F.inline(F.flatten(F.array_compact(F.array(*match_cols)))))
        for df, match_cols in scans
        if match_cols
    )

    match_window = Window.partitionBy("key", "rule").orderBy("number")
    spans = matches.distinct().withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(match_window)
    )
    kind = F.lit([rule.kind for rule in rules])[F.col("rule")]
    start = F.col("end") - F.col("length")
    return spans.filter("counts").select(
        F.col("key.id").alias(id_col), kind.alias("kind"), start.alias("start"), "end"
    )


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        text_key(id_col, text_col).alias("key"),
        column(text_col).cast("string").alias("text"),
    )


def _find_rule_matches(rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's matches, each with its length and ``gap`` from the previous match, or null if there are none.

    Spark does not expose match offsets, so the text is split on the pattern to get the gaps. A running sum of gaps
    and match lengths then gives the offsets.
    """

    def build_match_struct(
        match: Column, match_index: Column, gaps: Column, captures: Column
    ) -> Column:
        return F.struct(
            F.lit(rule_id).alias("rule"),
            match_index.alias("number"),
            F.length(gaps[match_index]).alias("gap"),
            F.length(match).alias("length"),
            (F.length(captures[match_index]) >= rule.min_length).alias("counts"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.split("text", rule.pattern)
        captures = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
        match_structs = bind(
            F.array(gaps, captures),
            lambda arrays: F.transform(
                matches, lambda m, i: build_match_struct(m, i, arrays[0], arrays[1])
            ),
        )
        return F.when(F.size(matches) > 0, match_structs)

    return bind(F.regexp_extract_all("text", F.lit(rule.pattern), 0), build_match_array)
