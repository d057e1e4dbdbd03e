"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_clashing_columns


@pytest.fixture
def documents(frame):
    """Build a documents DataFrame from row tuples, or from plain texts that are assigned ids starting at 0."""

    def build(rows):
        return frame(
            DOCUMENT_SCHEMA,
            [
                row if isinstance(row, tuple) else (i, row, "en", "s")
                for i, row in enumerate(rows)
            ],
        )

    return build


@pytest.fixture
def odd_documents(documents):
    return with_clashing_columns(documents(EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def sample_documents(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
