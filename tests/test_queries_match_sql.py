"""Tests that each query with a reference SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from cellwatch.operators.joins import BROADCAST_LIMIT_SETTING
from cellwatch.queries import statements
from cellwatch.queries.listing import all_queries
from cellwatch.runtime import session_setting
from tests.support import SqlResultCache, assert_same_rows

QUERIES = {
    name: query for name, query in all_queries().items() if name in statements.names()
}
DATASETS = ("odd", "empty", "small")


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir, small_dir):
    return dict(zip(DATASETS, (odd_dir, empty_dir, small_dir)))


@pytest.fixture(scope="module")
def expected(folders):
    return {dataset: SqlResultCache(data_dir) for dataset, data_dir in folders.items()}


@pytest.mark.parametrize(
    ("name", "limit"),
    [
        ("attach_account_risk", 0),
        ("risk_fanout_audit", 0),
        ("normalize_daily_shares", 0),
        ("build_dense_panel", 0),
        ("widen_series_daily_stats", 200_000),
        ("score_risk_agreement", 200_000),
    ],
)
def test_query_matches_sql_when_lookups_exceed_broadcast_limit(
    spark, odd_dir, odd_sql, name, limit
):
    with session_setting(spark, BROADCAST_LIMIT_SETTING, limit):
        assert_same_rows(QUERIES[name](spark, odd_dir), odd_sql[name])
