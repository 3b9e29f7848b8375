"""Tests for the physical plan properties that determine how the queries scale."""

from __future__ import annotations

import re

from cellwatch.layout import PANEL_PAIRS, SERIES_KEY
from cellwatch.operators.cardinality import compute_pair_cardinalities
from cellwatch.operators.cells import compute_cell_daily_stats, compute_cell_stats
from cellwatch.operators.dimensions import derive_dimensions
from cellwatch.operators.series import distinct_series, attach_coverage_and_stats
from cellwatch.queries import alerts, cells, scores, signals
from cellwatch.runtime import session_setting, stage
from tests.support import get_physical_plan


def test_scoring_reuses_series_partitioning_with_one_sort_and_one_udf(spark, odd_dir):
    plan = get_physical_plan(scores.score_all_series(spark, odd_dir))
    plan_after_join = plan[: plan.index("ShuffledHashJoin")]
    assert "Exchange" not in plan_after_join
    assert plan.count("Sort [") == plan.count("ArrowEvalPython") == 1


def test_preprocessing_uses_no_python_udfs(spark, odd_dir):
    assert "Python" not in get_physical_plan(signals.training_windows(spark, odd_dir))


def test_series_days_are_deduplicated_with_partial_aggregation(spark, odd_dir):
    plan = get_physical_plan(signals.load_all_series(spark, odd_dir))
    assert re.search(
        r"HashAggregate\(keys=\[series#\d+, day#\d+\], functions=\[partial_max", plan
    )


def test_date_filter_is_pushed_down_to_scan(spark, odd_dir):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = get_physical_plan(signals.load_top_series(spark, odd_dir))
    assert "GreaterThanOrEqual(recorded_date,2021-06-01)" in plan
    assert "TakeOrderedAndProject(limit=200" in plan


def test_scan_prunes_unused_columns(spark, odd_dir):
    plan = get_physical_plan(cells.daily_totals(spark, odd_dir))
    assert "struct<recorded_date:timestamp_ntz,total_price_ttc:decimal(18,2)>" in plan


def test_all_pairs_share_one_orders_scan(odd):
    cardinalities = compute_pair_cardinalities(
        derive_dimensions(odd.orders), odd.dimensions
    )
    assert get_physical_plan(cardinalities).count("FileScan") == 1
    stats = compute_cell_daily_stats(odd.facts, odd.accounts, PANEL_PAIRS)
    assert get_physical_plan(stats).count("FileScan") == 2


def test_cell_moment_aggregation_uses_codegen_fast_hash_map(odd, capsys):
    with session_setting(odd.spark, "spark.sql.adaptive.enabled", False):
        compute_cell_daily_stats(odd.facts, odd.accounts, PANEL_PAIRS).explain(
            "codegen"
        )
    assert "FastHashMap" in capsys.readouterr().out


def test_twelve_pair_lookups_stay_within_jit_method_size_limit(odd, capsys):
    series_df = stage(distinct_series(odd.facts, SERIES_KEY))
    stats = compute_cell_stats(odd.facts, odd.accounts, PANEL_PAIRS)
    stats = stage(stats.selectExpr("*", "int(count_tot) AS active_days"))
    with session_setting(odd.spark, "spark.sql.adaptive.enabled", False):
        attach_coverage_and_stats(series_df, stats, PANEL_PAIRS).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_daily_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(alerts.top_anomalies(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
