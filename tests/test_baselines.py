"""Test the per-series baseline models against plain Python reference implementations."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from cellwatch.layout import RESIDUAL_COLUMNS
from cellwatch.operators.baselines import (
    fit_exponential_smoothing,
    fit_vector_autoregression,
)
from cellwatch.queries import forecasts, signals
from tests.support import make_daily_panel, group_by_series, values


@pytest.fixture(scope="module")
def residuals(odd_sql):
    return group_by_series(odd_sql["complete_residuals"])


def reference_exponential_smoothing(sequence, alpha):
    levels = [sequence[0]]
    for value in sequence[1:-1]:
        levels.append(alpha * value + (1 - alpha) * levels[-1])
    return (
        round(sum((a - b) ** 2 for a, b in zip(sequence[1:], levels)), 9),
        alpha,
        levels,
    )


def test_smoothing_factor_is_fitted_per_signal(spark):
    panel = make_daily_panel(
        spark,
        " ".join(RESIDUAL_COLUMNS),
        {"a": [(n, 0) for n in range(9)], "b": [(1, 1)]},
    )
    assert (
        values(fit_exponential_smoothing(panel), "count_alpha", "price_alpha")
        == [(0.9, 0.1)] * 8
    )


def least_squares_fit(matrix):
    design = np.column_stack([np.ones(len(matrix) - 1), matrix[:-1]])
    return design @ np.linalg.lstsq(design, matrix[1:])[0]


@pytest.mark.parametrize("mix", [(1, 0.3), (0, 1), (1, 0), (0, 0)])
def test_autoregression_handles_collinear_signals(spark, mix):
    observed = np.outer(np.random.default_rng(0).normal(size=30), mix) + 0.1
    fitted = fit_vector_autoregression(
        make_daily_panel(spark, " ".join(RESIDUAL_COLUMNS), {"a": observed})
    )
    predicted = values(fitted, "mean_count_f_var", "mean_price_f_var")
    np.testing.assert_allclose(predicted, least_squares_fit(observed), atol=1e-9)
