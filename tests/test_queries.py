"""Tests that compare every query that has an exact result with its reference SQL definition."""

import pytest

from bagwarden.queries import get_all_queries
from bagwarden.queries.definitions import load_sql_definition, has_definition
from tests.support import assert_same_rows, run_sql

QUERIES = get_all_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, load_sql_definition(name))
    )


def test_every_sql_definition_returns_rows_on_edge_case_archive(odd_dir):
    assert [
        name
        for name in filter(has_definition, QUERIES)
        if not run_sql(odd_dir, load_sql_definition(name))
    ] == []
