"""Check each query that has reference SQL against it, using tables with nulls and hot keys."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from cardsieve.queries.catalogue import all_queries
from tests.compare import assert_rows_equal, run_duckdb_query


def _queries_with_sql():
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, awkward_data, query, sql):
    expected = run_duckdb_query(awkward_data, sql)
    assert expected
    assert_rows_equal(query(spark, awkward_data), expected)
