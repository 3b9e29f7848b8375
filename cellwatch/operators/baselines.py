"""Lightweight baseline models, fitted independently on each series.

A loaded series has at most one row per day, so it can be collected into an array. NumPy is used
only for recurrences that window functions cannot express, vectorized over thousands of arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import mse
from cellwatch.layout import CHANNELS, FORECAST_COLUMNS, RESIDUAL_COLUMNS, add_suffix
from cellwatch.operators.panel import SERIES_WINDOW_SPEC, FULL_SERIES_WINDOW_SPEC

SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 10))

# Variation below this threshold is treated as floating-point rounding error.
_NUMERIC_TOLERANCE = 1e-12

_BASELINE_SCHEMA = (
    "n_values int, n_kept int, n_rounds int, baseline_mean double, baseline_std double"
)


def fit_exponential_smoothing(
    residuals: DataFrame, factors: Sequence[float] = SMOOTHING_FACTORS
) -> DataFrame:
    """Compute one-step-ahead forecasts of complete residuals by simple exponential smoothing.

    Each series and signal uses the factor with the lowest squared error, the first on a tie. The
    first row of a series only initializes the level and is not returned.
    """

    @F.arrow_udf("alpha double, forecasts array<double>")
    def smooth_udf(lists: pa.Array) -> pa.Array:
        return _smooth_lists(lists, np.array(factors))

    forecast_cols = add_suffix(FORECAST_COLUMNS, "expsm")
    signal_cols = dict(zip(("count", "price"), RESIDUAL_COLUMNS))
    return (
        residuals.groupBy("series")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", *RESIDUAL_COLUMNS))).alias(
                "rows"
            )
        )
        .withColumns(
            {
                f"{signal}_fit": smooth_udf(f"rows.{column}")
                for signal, column in signal_cols.items()
            }
        )
        .selectExpr("*", "posexplode(rows) AS (pos, panel_row)")
        .where("pos > 0")
        .selectExpr(
            "series",
            "panel_row.*",
            *(f"{signal}_fit.alpha AS {signal}_alpha" for signal in signal_cols),
            *(
                f"{signal}_fit.forecasts[pos] AS {name}"
                for signal, name in zip(signal_cols, forecast_cols)
            ),
        )
        .withColumn("mse_expsm", mse(RESIDUAL_COLUMNS, forecast_cols))
    )


def _smooth_lists(lists: pa.ListArray, factors: np.ndarray) -> pa.StructArray:
    """Return the best smoothing factor and one-step-ahead forecasts for each non-empty list."""
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()])
    starts = offsets[:-1]

    def forecast(alphas: np.ndarray) -> np.ndarray:
        levels = values.copy()
        for step in range(1, lengths.max()):
            prev_idx = starts[lengths > step] + step - 1
            alpha = alphas[lengths > step]
            levels[prev_idx + 1] = (
                alpha * values[prev_idx] + (1 - alpha) * levels[prev_idx]
            )
        return levels

    candidates = (forecast(np.full(len(lists), factor)) for factor in factors)
    errors = [
        np.add.reduceat(np.square(values - candidate), starts)
        for candidate in candidates
    ]
    best_alphas = factors[np.round(errors, 9).argmin(axis=0)]
    return pa.StructArray.from_arrays(
        [best_alphas, pa.ListArray.from_arrays(offsets, forecast(best_alphas))],
        ["alpha", "forecasts"],
    )


def fit_vector_autoregression(residuals: DataFrame, min_rows: int = 21) -> DataFrame:
    """Fit a VAR(1) model with an intercept to complete residuals by least squares.

    The regressors are orthogonalized within each series and redundant ones are dropped, so constant
    and collinear series also get their unique fitted values.
    """

    def over_series(aggregate: str) -> str:
        return f"{aggregate} OVER ({FULL_SERIES_WINDOW_SPEC})"

    def project_onto(basis: str, column: str) -> str:
        squared_norm = over_series(f"avg({basis} * {basis})")
        inner_product = over_series(f"avg({basis} * {column})")
        return f"IF({squared_norm} > {_NUMERIC_TOLERANCE**2}D, {basis} * {inner_product} / {squared_norm}, 0D)"

    forecast_cols = add_suffix(FORECAST_COLUMNS, "var")
    lagged = residuals.selectExpr(
        "*",
        *(
            f"lag({name}) OVER ({SERIES_WINDOW_SPEC}) AS lag_{i}"
            for i, name in enumerate(RESIDUAL_COLUMNS)
        ),
        f"{over_series('count(*)')} AS n_rows",
    ).where(f"n_rows >= {min_rows} AND lag_0 IS NOT NULL")
    orthogonalized = lagged.selectExpr(
        "*",
        f"lag_0 - {over_series('avg(lag_0)')} AS u",
        f"lag_1 - {over_series('avg(lag_1)')} AS w",
    ).selectExpr("*", f"w - {project_onto('u', 'w')} AS v")
    fitted_exprs = (
        f"{over_series(f'avg({name})')} + {project_onto('u', name)} + {project_onto('v', name)} AS {forecast}"
        for name, forecast in zip(RESIDUAL_COLUMNS, forecast_cols)
    )
    return orthogonalized.selectExpr(*residuals.columns, *fitted_exprs).withColumn(
        "mse_var", mse(RESIDUAL_COLUMNS, forecast_cols)
    )


def compute_clipped_baselines(
    panel: DataFrame, channels: Sequence[str] = CHANNELS, sigmas: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean and sample standard deviation per series and channel.

    Values more than ``sigmas`` standard deviations from the mean of the remaining values are
    removed until convergence. ``n_rounds`` counts the iterations that removed at least one value.
    """

    @F.arrow_udf(_BASELINE_SCHEMA)
    def clip_udf(lists: pa.Array) -> pa.Array:
        return _sigma_clip(lists, sigmas)

    map_entries = ", ".join(
        f"'{channel}', collect_list({channel})" for channel in channels
    )
    return (
        panel.groupBy("series")
        .agg(F.expr(f"map({map_entries}) AS lists"))
        .selectExpr("series", "explode(lists) AS (channel_name, channel_values)")
        .select("series", "channel_name", clip_udf("channel_values").alias("baseline"))
        .select("series", "channel_name", "baseline.*")
    )


def _sigma_clip(lists: pa.ListArray, sigmas: float) -> pa.StructArray:
    """Sigma-clip every list until no outliers remain, and return its baseline statistics."""
    values, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    n_values, n_rounds = sizes, np.zeros_like(sizes)
    while True:
        mean = _reduce_segments(np.add, values, sizes) / np.where(
            sizes > 0, sizes, np.nan
        )
        distances = np.abs(values - np.repeat(mean, sizes))
        has_variance = _reduce_segments(np.minimum, values, sizes) < _reduce_segments(
            np.maximum, values, sizes
        )
        sum_squares = _reduce_segments(np.add, np.square(distances), sizes)
        std = np.sqrt(sum_squares / np.where(has_variance, sizes - 1, np.nan))
        is_outlier = distances > np.repeat(sigmas * std + _NUMERIC_TOLERANCE, sizes)
        if not is_outlier.any():
            break
        n_removed = _reduce_segments(np.add, is_outlier.astype(sizes.dtype), sizes)
        values, sizes, n_rounds = (
            values[~is_outlier],
            sizes - n_removed,
            n_rounds + (n_removed > 0),
        )
    return pa.StructArray.from_arrays(
        [
            pa.array(stat, from_pandas=True)
            for stat in (n_values, sizes, n_rounds, mean, std)
        ],
        ["n_values", "n_kept", "n_rounds", "baseline_mean", "baseline_std"],
    )


def _reduce_segments(
    operation: np.ufunc, values: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Reduce consecutive segments of ``values`` of the given sizes; an empty segment yields 0."""
    results = np.zeros(len(sizes), values.dtype)
    non_empty = sizes > 0
    results[non_empty] = operation.reduceat(values, (sizes.cumsum() - sizes)[non_empty])
    return results
