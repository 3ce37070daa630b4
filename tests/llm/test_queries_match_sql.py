"""Compare corpus queries that can be expressed in plain SQL with their reference SQL."""

import duckdb
import pytest

from starmart.catalog import load_reference_sql
from starmart.llm import queries
from tests.support import to_multiset


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.nearest_vectors])
def test_query_matches_reference_sql(spark, corpus_dir, query):
    result_df = query(spark, corpus_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_reference_sql(query))
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())
