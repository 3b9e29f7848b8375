"""Tests for shuffle-free bucketed joins of orders and risk, and for salting of hot accounts."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from cellwatch.cli import main
from cellwatch.files import RecordLog
from cellwatch.layout import ACCOUNT_COL, ACCOUNT_SALT_COL
from cellwatch.operators.dimensions import derive_dimensions
from cellwatch.operators.risk import (
    attach_account_summaries,
    attach_risk,
    summarize_accounts,
)
from cellwatch.plans.colocate import AccountBuckets
from cellwatch.plans.generated import GeneratedSeries
from cellwatch.sources.batches import Batch
from tests.support import SimulatedCrash, assert_same_rows, get_physical_plan


def make_minimal_orders(dataset, start_id, end_id, account_expr):
    """Build orders in which every column except the order ID and account is null."""
    columns = {name: f"CAST(NULL AS {dtype})" for name, dtype in dataset.orders.dtypes}
    columns |= {"order_id": "id", ACCOUNT_COL: account_expr}
    return dataset.spark.range(start_id, end_id).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def joined(buckets):
    return attach_account_summaries(buckets.orders, buckets.accounts).drop(
        ACCOUNT_SALT_COL
    )


@pytest.fixture(scope="module")
def loads(odd):
    """Two skewed batches: a third of each has a null account, and a third its own hot account."""
    account_template = (
        "CASE id % 3 WHEN 0 THEN '{}' WHEN 1 THEN concat('A', id % 1000) END"
    )
    return [
        make_minimal_orders(odd, 0, 30_000, account_template.format("HOT")),
        make_minimal_orders(odd, 30_000, 60_000, account_template.format("A3")),
    ]


@pytest.fixture(scope="module")
def path(odd, loads, tmp_path_factory):
    buckets = AccountBuckets(
        odd.spark, path := str(tmp_path_factory.mktemp("buckets")), 12
    )
    buckets.add_orders(loads[0], Batch("loads", 0))
    buckets.replace_risk(odd.risk.union(odd.spark.sql("SELECT 'A3', 5D")))
    for batch_id in (1, 0, 1):
        buckets.add_orders(loads[batch_id], Batch("loads", batch_id))
    return path


def test_bucketed_join_has_no_exchange_and_matches_unbucketed_join(odd, loads, path):
    buckets = AccountBuckets(odd.spark, path)
    facts = derive_dimensions(buckets.orders)
    plan = get_physical_plan(
        attach_account_summaries(facts, buckets.accounts, cluster_by="day")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    accounts = summarize_accounts(odd.risk.union(odd.spark.sql("SELECT 'A3', 5D")))
    expected = loads[0].union(loads[1]).join(accounts, ACCOUNT_COL, "left").toArrow()
    assert_same_rows(joined(buckets), expected)
    assert_same_rows(
        attach_account_summaries(loads[0].union(loads[1]), buckets.accounts), expected
    )
    assert not [
        name for _, name, _ in odd.spark.sql("SHOW TABLES LIKE 'cellwatch_*'").collect()
    ]


def test_joins_every_risk_row_without_exchange(odd, loads, path):
    actual = AccountBuckets(odd.spark, path).orders_with_risk()
    risk = odd.risk.union(odd.spark.sql("SELECT 'A3', 5D"))
    assert "Exchange" not in get_physical_plan(actual)
    assert_same_rows(actual, attach_risk(loads[0].union(loads[1]), risk))


def test_account_with_many_risk_rows_is_excluded_from_risk_buckets(odd, tmp_path):
    orders = odd.orders.where("order_id BETWEEN 100 AND 160")
    risk = odd.risk.union(odd.spark.range(1500).selectExpr("'HOT'", "double(id)"))
    buckets = AccountBuckets(odd.spark, str(tmp_path), 3)
    buckets.replace_risk(risk)
    buckets.add_orders(orders, Batch("loads"))
    assert (
        odd.spark.read.parquet(f"{tmp_path}/risk")
        .where(f"{ACCOUNT_COL} = 'HOT'")
        .isEmpty()
    )
    assert_same_rows(buckets.orders_with_risk(), attach_risk(orders, risk))


def test_hot_and_null_accounts_are_salted_across_buckets(odd, path):
    joined_df = joined(AccountBuckets(odd.spark, path)).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(n for _, n in joined_df.groupBy("task").count().collect()) < 2 * 60_000 / 12
    )
    hot_accounts = joined_df.where(
        f"nvl({ACCOUNT_COL}, 'HOT') IN ('HOT', 'A3')"
    ).groupBy(ACCOUNT_COL)
    assert [
        n >= 10 for _, n in hot_accounts.agg(F.count_distinct("task")).collect()
    ] == [True] * 3


def test_uncommitted_write_is_invisible_and_replace_risk_does_not_rewrite_orders(
    odd, tmp_path
):
    buckets = AccountBuckets(odd.spark, str(tmp_path), 3)
    buckets.replace_risk(odd.risk.limit(5))
    with mock.patch.object(RecordLog, "add", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        buckets.add_orders(odd.orders, Batch("loads"))
    assert joined(buckets).isEmpty()
    buckets.add_orders(odd.orders, Batch("loads"))
    order_files = set(tmp_path.glob("orders/*/*"))
    buckets.replace_risk(odd.risk)
    assert set(tmp_path.glob("orders/*/*")) == order_files
    assert_same_rows(
        joined(buckets), attach_account_summaries(odd.orders, odd.accounts)
    )
    with pytest.raises(ValueError, match="has 3 buckets"):
        AccountBuckets(odd.spark, str(tmp_path), 4)


def test_cli_generate_from_buckets_matches_reference_sql(odd, odd_sql, tmp_path):
    data_args = ["--data", odd.folder]
    buckets_path = f"{tmp_path}/buckets"
    main(["bucket", *data_args, "--target", buckets_path, "--load", "0"])
    main(
        [
            "generate",
            *data_args,
            "--target",
            str(tmp_path),
            "--from-buckets",
            buckets_path,
        ]
    )
    stats = GeneratedSeries.load(odd.spark, str(tmp_path)).table("cell_daily_stats")
    assert_same_rows(stats, odd_sql["build_cell_daily_stats"])
