"""Build a trigram index over texts and convert regular expressions into Boolean trigram queries for prefiltering.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three lowercased ASCII
characters, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern that expands to more strings than this is treated as matching anything.
_MAX_EXPANSIONS = 8
# Class intersections, nested classes, Unicode case folding and \v have Java semantics that Python's parser misses.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|(?<!\\)\[(?:\\.|[^\\\]])*\[|\(\?[a-zA-Z]*[uUx]|\\v")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of terms if ``needs_all`` is true, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[str | TrigramQuery]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def holds_for(self, text_trigrams: Column) -> Column:
        """Evaluate the query on an array of the trigrams that a text contains."""
        conditions = [
            (
                F.array_contains(text_trigrams, t)
                if isinstance(t, str)
                else t.holds_for(text_trigrams)
            )
            for t in self.terms
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    try:
        return (
            MATCH_ALL
            if _JAVA_ONLY_SYNTAX.search(pattern)
            else _build_sequence_query(regex_parser.parse(pattern))
        )
    except re.error:
        return MATCH_ALL


def build_index(texts: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build ``(trigram, key)`` postings from ``key`` and ``text``, skipping nulls and texts under three characters.

    The full index can be persisted and reused for any pattern. If ``trigrams`` is given, only their postings are
    built, which is much cheaper when the patterns are known in advance.
    """
    trigram_regex = (
        r"(?=([\x00-\x7F]{3}))" if trigrams is None else _build_trigram_regex(trigrams)
    )
    matches = F.array_distinct(F.regexp_extract_all("text", F.lit(trigram_regex), 1))
    return texts.select(
        F.explode(F.array_distinct(F.transform(matches, lambda t: F.lower(t)))).alias(
            "trigram"
        ),
        "key",
    )


def search_index(postings: DataFrame, queries: list[TrigramQuery]) -> DataFrame:
    """Return the ``key`` of each text that satisfies any query, with a ``satisfied`` array of one flag per query.

    Postings are intersected by grouping on the text key, so a trigram that occurs in every text does not cause skew.
    """
    query_trigrams = sorted(set().union(*(query.trigrams for query in queries)))
    trigrams_by_key = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("found"))
    )
    satisfied = F.array(*[query.holds_for(F.col("found")) for query in queries])
    return trigrams_by_key.select("key", satisfied.alias("satisfied")).filter(
        F.array_contains("satisfied", True)
    )


def _build_trigram_regex(trigrams: Collection[str]) -> str:
    """Build a regex capturing every occurrence of the trigrams. Three character classes reject most positions early."""

    def build_char_class(characters: Iterable[str]) -> str:
        code_points = sorted(
            {
                ord(variant)
                for character in characters
                for variant in (character, character.upper())
            }
        )
        return "[" + "".join(f"\\x{code:02x}" for code in code_points) + "]"

    def build_trie_regex(strings: list[str]) -> str:
        if len(strings[0]) == 1:
            return build_char_class(strings)
        by_prefix = groupby(strings, operator.itemgetter(0))
        return (
            "(?:"
            + "|".join(
                build_char_class(prefix) + build_trie_regex([s[1:] for s in group])
                for prefix, group in by_prefix
            )
            + ")"
        )

    if not trigrams:
        return "((?!))"
    return f"(?={''.join(map(build_char_class, zip(*trigrams, strict=True)))})(?=({build_trie_regex(sorted(trigrams))}))"


def _combine_terms(
    needs_all: bool, terms: Iterable[str | TrigramQuery]
) -> TrigramQuery:
    terms = set(terms)
    if not needs_all and MATCH_ALL in terms:
        return MATCH_ALL
    return TrigramQuery(needs_all, frozenset(terms - {MATCH_ALL}))


def _build_literals_query(literals: set[str]) -> TrigramQuery:
    return _combine_terms(
        False,
        (
            _combine_terms(True, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in literals
        ),
    )


def _build_sequence_query(items) -> TrigramQuery:
    """Expand runs of items that match few strings into literals, then AND the queries for all runs and other items."""
    required_terms, run_literals = [], {""}
    for item in items:
        item_literals = _expand_sequence([item])
        if (
            item_literals is not None
            and len(run_literals) * len(item_literals) <= _MAX_EXPANSIONS
        ):
            run_literals = {
                prefix + suffix for prefix in run_literals for suffix in item_literals
            }
        else:
            required_terms += [
                _build_literals_query(run_literals),
                _build_item_query(*item) if item_literals is None else MATCH_ALL,
            ]
            run_literals = item_literals or {""}
    return _combine_terms(True, [*required_terms, _build_literals_query(run_literals)])


def _build_item_query(opcode, value) -> TrigramQuery:
    match opcode.name:
        case "SUBPATTERN":
            return _build_sequence_query(value[-1])
        case "BRANCH":
            return _combine_terms(False, map(_build_sequence_query, value[1]))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT" if value[0] > 0:
            return _build_sequence_query(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _expand_sequence(items) -> set[str] | None:
    """Return all strings the item sequence can match, lowercased, or None if there are too many or any is non-ASCII."""
    literals = {""}
    for item in items:
        options = _expand_item(*item)
        if None in options:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for option in options
            for suffix in option
        }
        if len(literals) > _MAX_EXPANSIONS:
            return None
    return literals


def _expand_item(opcode, value) -> list[set[str] | None]:
    match opcode.name:
        case "LITERAL" if value < 128:
            return [{chr(value).lower()}]
        case "RANGE" if value[1] < 128:
            return [{chr(code).lower() for code in range(value[0], value[1] + 1)}]
        case "IN":
            return [_expand_sequence([member]) for member in value]
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return [{""}]
        case "SUBPATTERN":
            return [_expand_sequence(value[-1])]
        case "BRANCH":
            return [_expand_sequence(branch) for branch in value[1]]
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT" if (
            value[1] <= _MAX_EXPANSIONS
        ):
            return [
                _expand_sequence(list(value[2]) * n_repeats)
                for n_repeats in range(value[0], value[1] + 1)
            ]
    return [None]
