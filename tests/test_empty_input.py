"""Tests that every query handles empty input tables."""

from __future__ import annotations

import pytest

from tests.support import QUERIES, assert_matches_sql, run_ahead, get_reference_sql


@pytest.fixture(scope="module")
def outcomes(request, spark, empty_tables):
    def check_query(query_name):
        result_df = QUERIES[query_name](spark, str(empty_tables))
        if get_reference_sql(query_name):
            assert_matches_sql(result_df, get_reference_sql(query_name), empty_tables)
        else:
            assert result_df.isEmpty()

    with run_ahead(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("case", QUERIES)
def test_query_on_empty_tables(outcomes, case):
    outcomes[case].result()
