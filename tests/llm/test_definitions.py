"""Check the corpus queries that can be expressed in SQL against their reference SQL."""

import pytest

from quotemill.catalog import build_standalone_sql
from quotemill.llm import queries
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.shingle_classes,
        queries.repeated_passages,
        queries.near_duplicate_embeddings,
    ],
)
def test_query_matches_reference_sql(large_spark, sample_dir, query):
    expected = run_sql(sample_dir, build_standalone_sql(query.__name__))
    assert_same_rows(query(large_spark, sample_dir), expected)
