import pytest

from tests.llm.corpora import edge_case_documents
from tillframe.llm.tables import CORPUS_TABLES
from tillframe.sources.tables import create_small_table


@pytest.fixture
def documents(spark):
    """Return a factory that builds documents from (id, text) pairs or texts numbered from 0."""

    def build(rows):
        pairs = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return create_small_table(spark, pairs, "doc_id long, text string")

    return build


@pytest.fixture
def corpus_table(spark):
    """Return a factory that builds a DataFrame from a corpus table name and rows."""
    return lambda name, rows: create_small_table(spark, rows, CORPUS_TABLES[name])


@pytest.fixture(scope="session")
def odd_rows():
    """Return (id, text) pairs with nulls, duplicate rows and IDs, and blank or very long texts."""
    return edge_case_documents()
