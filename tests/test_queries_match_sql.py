"""Compare each query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from shoptrail.queries.registry import all_queries, get_reference_sql
from tests.compare import assert_query_matches_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
WITHOUT_SQL = {
    name: query for name, query in all_queries().items() if not get_reference_sql(query)
}


@pytest.mark.parametrize("query", WITH_SQL.values(), ids=WITH_SQL)
def test_query_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, query):
    assert_query_matches_sql(
        spark, query, get_reference_sql(query), small_dir, awkward_dir, empty_dir
    )


@pytest.mark.parametrize("query", WITHOUT_SQL.values(), ids=WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
