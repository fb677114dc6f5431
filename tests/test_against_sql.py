"""Check that every query with a DuckDB reference implementation returns the same rows as that SQL."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tripgap.plans import sql
from tripgap.plans.registry import get_all_queries


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return data_dir


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name in sql.names()]
)
def test_query_matches_reference_sql(result_of, tables, name):
    assert_same_rows(result_of(name), run_sql(tables, sql.build_statement(name)))
