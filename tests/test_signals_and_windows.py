from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellwatch.operators import signals, windows
from tests.support import make_daily_panel, day, values


def test_zscore_uses_sample_stddev_and_returns_null_for_constant_series(spark):
    panel = make_daily_panel(
        spark, "v", {"a": [1, 2, None, 3], "b": [0.1] * 3, None: [5]}
    )
    assert values(signals.zscore(panel, ["v"]), "v_n") == [
        None,
        -1,
        0,
        None,
        1,
        None,
        None,
        None,
    ]


def test_rolling_mean_is_partitioned_by_series(spark):
    panel = make_daily_panel(spark, "v_n", {"a": [1, 3, 5], "b": [10]})
    assert values(signals.rolling_mean(panel, ["v"], window=2), "v_ma") == [1, 2, 4, 10]
    assert values(signals.rolling_mean(panel, ["v"], min_periods=2), "v_ma") == [
        None,
        2,
        3,
        None,
    ]


def test_global_trend_is_daily_mean_of_non_null_signals(spark):
    panel = make_daily_panel(spark, "v_n", {"a": [1, 7], "b": [3], "c": [None]})
    assert values(signals.adjust_global_trend(panel, ["v"]), "v_t") == [-1, 0, 1, None]


@pytest.mark.parametrize(
    ("signal", "shifted"), [([-2, 0, 3], [1, 3, 6]), ([2, 3], [5, 6])]
)
def test_shift_positive_adds_absolute_value_of_minimum_plus_one(spark, signal, shifted):
    panel = make_daily_panel(spark, "v_n", {"a": signal})
    assert values(signals.shift_positive(panel, ["v"]), "v_s") == shifted


def test_seasonal_residuals_of_single_spike(spark):
    panel = make_daily_panel(spark, "v_n", {"a": [7 * (n == 7) for n in range(14)]})
    residuals = values(signals.compute_seasonal_residuals(panel, ["v"]), "v_r * 14")
    assert residuals == pytest.approx(
        [*[None] * 3, 8, 1, 1, 1, 1, 1, 1, -6, *[None] * 3]
    )


@pytest.mark.parametrize("signal", [range(13), [*range(20), None]])
def test_short_or_incomplete_series_are_not_decomposed(spark, signal):
    components = signals.compute_seasonal_residuals(
        make_daily_panel(spark, "v_n", {"a": signal}), ["v"]
    )
    assert set(values(components, "v_trend", "v_seasonal", "v_r")) == {
        (None, None, None)
    }


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    pattern=st.lists(st.integers(-50, 50), min_size=2, max_size=8),
    slope=st.integers(-5, 5),
    extra=st.integers(0, 9),
)
def test_linear_trend_plus_seasonality_has_zero_residuals(spark, pattern, slope, extra):
    period = len(pattern)
    null_padding = [None] * (len(pattern) // 2)
    signal = [slope * n + pattern[n % period] for n in range(2 * period + extra)]
    components = signals.compute_seasonal_residuals(
        make_daily_panel(spark, "v_n", {"a": signal}), ["v"], period
    )
    seasonal, residuals = zip(*values(components, "v_seasonal", "v_r"))
    zeros = [0] * (len(signal) - 2 * len(null_padding))
    assert list(residuals) == pytest.approx(
        null_padding + zeros + null_padding, abs=1e-9
    )
    assert seasonal[:period] == pytest.approx(
        np.array(pattern) - np.mean(pattern), abs=1e-9
    )


def test_zero_fill_flags_rows_that_had_no_nulls(spark):
    panel = make_daily_panel(spark, "a b", {"s": [(1, 2), (None, 2)]})
    filled_df = signals.zero_fill(panel, ["a", "b"])
    assert values(filled_df, "a", "is_defined") == [(1, True), (0, False)]
    assert signals.complete_residuals(panel, ["a", "b"]).count() == 1


def test_sequence_window_requires_following_row(spark):
    panel = make_daily_panel(
        spark, "v", {f"{n:03}": range(n) for n in (5, 6, 10, 12, 30, 367)}
    )
    counts = windows.build_sequence_windows(panel, ["v"]).groupBy("series").count()
    expected = [("006", 1), ("010", 1), ("012", 2), ("030", 5), ("367", 73)]
    assert values(counts, "series.name", "count", order="series") == expected


def test_overlapping_windows_with_multi_step_horizon(spark):
    panel = make_daily_panel(spark, "v", {None: range(8)})
    windows_df = windows.build_sequence_windows(
        panel, ["v"], length=3, stride=2, horizon=2
    )
    targets = windows.with_forecast_targets(windows_df, ["v"], horizon=2)
    assert values(
        targets, "flatten(x)", "flatten(y)", "target_day", order="window_id"
    ) == [
        ([0, 1, 2], [3, 4], day(3)),
        ([2, 3, 4], [5, 6], day(5)),
    ]


def test_predictions_align_by_day_and_uncovered_days_are_zero_filled(spark):
    blocks = windows.pack_series_blocks(
        make_daily_panel(spark, "v", {"a": range(1, 13)}), ["v"]
    )
    aligned_df = windows.align_predictions(
        blocks.withColumn("echo", F.col("x")), {"echo": ["p"]}
    )
    expected = [*((n, n, True) for n in range(1, 11)), (11, 0, False), (12, 0, False)]
    assert values(aligned_df, "v", "p", "is_covered") == expected


def test_trailing_windows_end_at_current_row(spark):
    windows_df = windows.with_trailing_windows(
        make_daily_panel(spark, "v", {"a": range(3)}), ["v"], length=2
    )
    assert values(windows_df, "flatten(x)") == [None, [0, 1], [1, 2]]
