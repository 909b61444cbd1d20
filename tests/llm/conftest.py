"""Corpus fixtures for the LLM tests."""

import pytest

from tests.helpers import create_df
from tests.llm.corpora import EDGE_CASE_DOCUMENTS

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "id group label draw size row key weight rank count doc shard slot n_words toxicity secrets token_ids `a.b`"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_DOCUMENTS`` as a multi-partition DataFrame with extra columns to test name collisions."""
    docs_df = create_df(
        spark,
        "doc_id long, text string, lang string, source string",
        EDGE_CASE_DOCUMENTS,
    ).repartition(3)
    return docs_df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS.split()),
    )
