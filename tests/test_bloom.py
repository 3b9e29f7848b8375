from __future__ import annotations

import pytest

from cellwatch.operators.bloom import false_positive_rate, apply_bloom_filter
from cellwatch.operators.joins import BROADCAST_LIMIT_SETTING
from cellwatch.runtime import session_setting
from tests.support import get_physical_plan


@pytest.mark.parametrize("limit", [2**20, 2**13], ids=["one filter", "several slices"])
def test_no_false_negatives_and_expected_false_positive_rate(spark, limit):
    with session_setting(spark, BROADCAST_LIMIT_SETTING, limit):
        filtered = apply_bloom_filter(
            spark.range(400_000), spark.range(4800), ["id"], 0.01, max_scans=2
        )
    true_positives, false_positives = filtered.selectExpr(
        "count_if(id < 4800)", "count_if(id >= 4800)"
    ).first()
    assert true_positives == 4800
    assert false_positives / 395_200 == pytest.approx(false_positive_rate(48), rel=0.25)


def test_probe_side_is_not_shuffled(spark):
    plan = get_physical_plan(
        apply_bloom_filter(spark.range(1000), spark.range(10), ["id"])
    )
    assert "Exchange" not in plan[: plan.index("BroadcastExchange")]


def test_nulls_match_by_position_and_keys_are_cast_to_probe_types(spark):
    df = spark.sql(
        "VALUES (1L, NULL, 'a'), (NULL, 1L, 'b'), (NULL, NULL, 'c') AS t(x, y, block)"
    )
    keys = spark.sql("VALUES (1, int(NULL)), (1, NULL), (NULL, NULL) AS t(x, y)")
    assert {
        row.block for row in apply_bloom_filter(df, keys, ["x", "y"]).collect()
    } == {"a", "c"}


def test_empty_filter_returns_no_rows(spark):
    assert apply_bloom_filter(spark.range(1000), spark.range(0), ["id"]).isEmpty()


def test_filter_is_skipped_when_keys_exceed_capacity(spark):
    df = spark.range(1000)
    with session_setting(spark, BROADCAST_LIMIT_SETTING, 0):
        assert apply_bloom_filter(df, spark.range(500), ["id"]) is df
