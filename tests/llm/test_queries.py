"""Test the built-in queries against their reference SQL and through the CLI."""

import pytest

from gaugeboard.llm import queries, queries_sql
from gaugeboard.llm.__main__ import main
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.REMOVE_REPEATED_PASSAGES,
    queries.nearest_vectors: queries_sql.TOP_K_INNER_PRODUCTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, SQL_BY_QUERY[query])


def test_cli_writes_full_result(spark, sample_dir, workspace):
    main(["license_scan", "--data", sample_dir, "--output", workspace.path("licenses")])
    assert (
        spark.read.parquet(workspace.path("licenses")).count()
        == queries.license_scan(spark, sample_dir).count()
    )
