"""Check queries that have a SQL equivalent against DuckDB's results."""

import duckdb
import pytest

from funnelwright.llm import queries, statements
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_classes, statements.JACCARD_CLUSTERS_SQL),
        (queries.most_similar_documents, statements.MOST_SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["jaccard_classes", "most_similar_documents"],
)
def test_query_matches_duckdb_on_sample_corpus(spark, sample_exports, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(str(sample_exports / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, sample_exports), expected)
