"""Tests that every query with reference SQL matches it exactly, on both the sample and edge-case tables."""

from __future__ import annotations

import pytest

from tests.support import QUERIES, assert_matches_sql, run_ahead, get_reference_sql

CASES = [
    (name, dataset)
    for name in QUERIES
    if get_reference_sql(name)
    for dataset in ("sample", "odd")
]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_tables, odd_tables):
    def check_case(case):
        name, dataset = case
        tables = sample_tables if dataset == "sample" else odd_tables
        assert (
            assert_matches_sql(
                QUERIES[name](spark, str(tables)), get_reference_sql(name), tables
            )
            > 0
        )

    with run_ahead(request, check_case) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()
