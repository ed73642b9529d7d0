"""Shared corpus fixtures."""

import pytest

from tests import brute_force
from tests.llm.support import write_corpus


@pytest.fixture(scope="session")
def documents(medium_dir):
    """Return the rows of the medium corpus, sorted by ``doc_id``."""
    return sorted(
        brute_force.table(medium_dir, "documents"), key=lambda row: row["doc_id"]
    )


@pytest.fixture(scope="session")
def texts(documents):
    return [row["text"] for row in documents]


@pytest.fixture
def corpus_of(tmp_path):
    """Provide a factory that writes texts as a corpus, with ids from 0, and returns its directory."""

    def write(texts, **tables):
        rows = [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)]
        return write_corpus(tmp_path, documents=rows, **tables)

    return write
