"""Fixtures for the sample corpus and the edge-case texts that every operator must handle."""

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def sample_texts(sample_exports) -> dict[int, str]:
    columns = (
        pq.read_table(sample_exports / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Return the edge-case texts, followed by one text that is longer than a slice."""
    return [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 25_000)]
