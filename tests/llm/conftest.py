import pytest

from tests.llm.made_up import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.made_up import table


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents: nulls in every column, empty and long texts, ties, duplicates and conflicting columns."""
    return with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [], DOCUMENT_SCHEMA)
