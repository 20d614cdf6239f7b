"""Compare each exact query with its reference SQL or brute-force implementation, and run all queries on empty tables."""

import pytest

from tests import brute_force
from tests.support import assert_same_rows, run_sql
from tickertide.queries.catalog import all_queries, get_reference_sql

QUERIES = all_queries()


@pytest.mark.parametrize(
    "query", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_query_matches_reference_sql(result, datasets, query, dataset):
    expected = run_sql(datasets[dataset], get_reference_sql(QUERIES[query]))
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "query", [name for name in QUERIES if hasattr(brute_force, name)]
)
@pytest.mark.parametrize("dataset", ["medium", "odd"])
def test_query_matches_brute_force_implementation(result, datasets, query, dataset):
    expected = getattr(brute_force, query)(datasets[dataset])
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_returns_no_rows_for_empty_tables(result, query, dataset):
    assert result == []
