"""Test passage similarity search against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from martwright.llm.latent import N_TERMS, Passages, normalize_rows
from martwright.llm.passage_search import PassageSearch


def random_vectors(n_rows: int, seed: int) -> np.ndarray:
    return normalize_rows(
        np.random.default_rng(seed).standard_normal((n_rows, 128), np.float32)
    )


def random_texts(n_texts: int) -> list[np.ndarray]:
    return [np.random.default_rng(n).integers(N_TERMS, size=n) for n in range(n_texts)]


def make_passages(texts: list[np.ndarray]) -> Passages:
    return Passages.of(np.concatenate(texts), np.array(list(map(len, texts))))


def close_pairs(search: PassageSearch, passages: Passages) -> list[tuple[int, int]]:
    return sorted(
        pair
        for passage_ids, query_ids in search.close_pairs(passages)
        for pair in zip(passage_ids, query_ids, strict=True)
    )


@pytest.fixture(scope="module")
def term_vectors():
    weights = np.append(np.linspace(0.5, 1, N_TERMS), 0).astype(np.float32)
    return weights[:, None] * random_vectors(N_TERMS + 1, 0)


@pytest.mark.parametrize(
    ("min_cosine", "n_unrelated"),
    [(-0.5, 0), (0, 0), (0.2, 0), (0.45, 9_000), (0.99, 0)],
)
def test_similar_pairs_match_brute_force(term_vectors, min_cosine, n_unrelated):
    repetitive_texts = [N_TERMS - 1 - np.arange(40) % period for period in range(1, 17)]
    passages = make_passages(random_texts(100) + repetitive_texts)
    embeddings = normalize_rows(
        term_vectors.astype(float)[passages.terms()].sum(axis=1)
    )
    queries = np.vstack([random_vectors(n_unrelated, 1), embeddings[::7]]).astype(
        np.float32
    )
    expected = list(map(tuple, np.argwhere(embeddings @ queries.T >= min_cosine)))
    search = PassageSearch(term_vectors, queries, min_cosine)
    assert (
        expected
        and close_pairs(search, passages) == close_pairs(search, passages) == expected
    )


@pytest.mark.parametrize("period", range(1, 17))
def test_passage_with_repeated_words_matches_itself(term_vectors, period):
    passages = make_passages([N_TERMS - 1 - np.arange(16) % period])
    search = PassageSearch(
        term_vectors, passages.embed(term_vectors, slice(None)), 0.45
    )
    assert close_pairs(search, passages) == [(0, 0)]


def test_prunes_most_unrelated_passages_before_cosine_scoring(
    term_vectors, monkeypatch
):
    passages = make_passages(random_texts(300))
    original_embed = Passages.embed
    embedded_starts = []

    def embed_spy(self, vectors, part):
        embedded_starts.extend(self.firsts[part])
        return original_embed(self, vectors, part)

    monkeypatch.setattr(Passages, "embed", embed_spy)
    close_pairs(PassageSearch(term_vectors, random_vectors(500, 1), 0.45), passages)
    assert len(embedded_starts) < len(passages.firsts) / 20


def test_no_matches_for_empty_text_empty_queries_or_zero_weights(term_vectors):
    passages = make_passages(random_texts(20))
    queries = random_vectors(3, 1)
    assert not close_pairs(
        PassageSearch(term_vectors, queries, 0.45), make_passages(random_texts(1))
    )
    assert not close_pairs(PassageSearch(term_vectors, queries[:0], 0.45), passages)
    assert not close_pairs(PassageSearch(0 * term_vectors, queries, 0.45), passages)
