"""Fixtures shared by the corpus tests."""

import pytest

from shelfcast.llm.tables import read_corpus


@pytest.fixture(scope="session")
def small_corpus(spark, small_chain):
    """Return ``(doc_id, text)`` tuples from the smallest documents table."""
    return [
        tuple(row)
        for row in read_corpus(spark, small_chain).select("doc_id", "text").collect()
    ]
