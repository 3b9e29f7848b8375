from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cellwatch.layout import CELL_KEY, DimensionPair
from cellwatch.operators import lookup
from cellwatch.operators.joins import BROADCAST_LIMIT_SETTING, salted_left_join
from cellwatch.operators.lookup import attach_cell_measures
from cellwatch.operators.pairs import explode_pairs
from cellwatch.runtime import session_setting, stage
from tests.support import assert_same_rows, get_physical_plan

PAIRS = [
    DimensionPair(1, "a", "b"),
    DimensionPair(2, "a", "c"),
    DimensionPair(5, "b", "c"),
]


@pytest.fixture
def shuffling(spark):
    """Disable auto-broadcast joins and partition coalescing to simulate large tables."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", 16),
    ):
        yield spark


def max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(shuffling, hot):
    left = shuffling.range(0, 9000, 1, 32).selectExpr(
        f"IF(id % 2 = 0, {hot}, string(id)) AS key"
    )
    right = shuffling.range(500).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS value"
    )
    joined = salted_left_join(left, right, "key")
    assert_same_rows(joined, left.join(right, "key", "left"))
    assert max_partition_fraction(joined) < 0.25


def test_salted_join_preserves_matches_with_skew_on_either_side(shuffling):
    left_keys = (
        ["left"] * 50 + ["both"] * 40 + ["right", "lonely"] + [None, "unmatched"] * 30
    )
    right_keys = (
        ["right"] * 50 + ["both"] * 40 + ["left", "left", "unused"] + [None] * 30
    )
    left = shuffling.createDataFrame(
        list(zip(left_keys, range(999))), "key string, n long"
    )
    right = shuffling.createDataFrame(
        list(zip(right_keys, range(999))), "key string, m long"
    )
    joined = salted_left_join(left, right, "key", right_is_unique=False)
    assert_same_rows(joined, left.join(right, "key", "left"))


@pytest.fixture(scope="module")
def rows(spark):
    return stage(
        spark.range(3000).selectExpr(
            "id",
            "string(nullif(id % 3, 0)) AS a",
            "string(id % 5) AS b",
            "IF(id % 7 = 0, '', string(id % 7)) AS c",
            "DATE '2021-01-01' + int(IF(id < 1500, 1, nullif(id % 41, 0))) AS day",
        )
    )


@pytest.fixture(scope="module")
def cells(rows):
    return stage(explode_pairs(rows, PAIRS, "day").groupBy(*CELL_KEY, "day").count())


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [
        (10**9, "BroadcastHashJoin"),
        (20_000, "ShuffledHashJoin"),
        (100, "SortMergeJoin"),
    ],
)
def test_lookup_returns_same_cells_for_every_join_strategy(
    shuffling, rows, cells, limit, strategy
):
    counts = {
        tuple(row[:4]): [row[4]] for row in cells.collect() if None not in row[:4]
    }
    with session_setting(shuffling, BROADCAST_LIMIT_SETTING, limit):
        joined = attach_cell_measures(rows, cells, PAIRS, ["count"], daily=True)
    assert strategy in get_physical_plan(joined)
    actual = joined.collect()
    assert sorted(row.id for row in actual) == list(range(3000))
    for row in actual:
        for pair_id, col_1, col_2 in PAIRS:
            assert row[f"cell_{pair_id}"] == counts.get(
                (pair_id, row[col_1], row[col_2], row.day)
            )


def test_broadcast_exchange_is_reused_across_pairs(rows, cells):
    joined = attach_cell_measures(rows, cells, PAIRS, ["count"], daily=True)
    joined.collect()
    assert get_physical_plan(joined).count("ReusedExchange") == len(PAIRS) - 1


def test_daily_lookup_splits_skewed_day_across_partitions(
    shuffling, rows, cells, monkeypatch
):
    monkeypatch.setattr(lookup, "_ROWS_PER_TASK", 100)
    with session_setting(shuffling, BROADCAST_LIMIT_SETTING, 50_000):
        joined = attach_cell_measures(rows, cells, PAIRS, ["count"], daily=True)
    expected = attach_cell_measures(rows, cells, PAIRS, ["count"], daily=True)
    assert_same_rows(joined, expected.select(*joined.columns))
    assert max_partition_fraction(joined) < 0.2


def test_daily_lookup_sorts_rows_by_cell_within_partitions(shuffling, rows, cells):
    with session_setting(shuffling, BROADCAST_LIMIT_SETTING, 50_000):
        joined = attach_cell_measures(
            rows.dropna(), cells, PAIRS[1:], ["count"], daily=True
        )
    actual = joined.select(F.spark_partition_id(), "day", "c", "a", "b").collect()
    assert len(actual) == rows.dropna().count() and actual == sorted(actual)


@pytest.mark.parametrize("limit", [20_000, 100])
def test_large_lookups_avoid_python_udfs_and_per_pair_shuffles(
    shuffling, rows, cells, limit
):
    def count_shuffles(pairs):
        with session_setting(shuffling, BROADCAST_LIMIT_SETTING, limit):
            joined = attach_cell_measures(rows, cells, pairs, ["count"], daily=True)
        joined.collect()
        plan = get_physical_plan(joined).partition("Initial Plan")[0]
        assert not re.search("Python|Arrow|Pandas", plan)
        return plan.count("- Exchange ")

    assert count_shuffles(PAIRS) == count_shuffles(PAIRS[:1]) <= 3
