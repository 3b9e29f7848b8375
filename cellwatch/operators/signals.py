"""Transform share channels into the residual signals used as model input.

Column suffixes identify each variant of a signal: ``_n`` standardized, ``_ma`` smoothed, ``_t``
relative to all series, ``_s`` shifted positive, and ``_trend``, ``_seasonal`` and ``_r`` for its
decomposition. All per-series steps are window expressions that share a single shuffle and sort.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import channel_mean
from cellwatch.layout import (
    RESIDUAL_COLUMNS,
    ROLLING_WINDOW,
    SEASONAL_PERIOD,
    SIGNAL_COLUMNS,
    SignalSettings,
    add_suffix,
)
from cellwatch.operators.panel import SERIES_WINDOW_SPEC, FULL_SERIES_WINDOW_SPEC
from cellwatch.operators.windows import build_sequence_windows
from cellwatch.runtime import stage


def get_signal_channels(panel: DataFrame) -> dict[str, list[str]]:
    """Map each signal to its channel columns: ``fs_<n>`` for counts and ``fp_<n>`` for prices."""
    return {
        signal: [
            column for column in panel.columns if re.fullmatch(rf"{prefix}_\d+", column)
        ]
        for signal, prefix in zip(SIGNAL_COLUMNS, ("fs", "fp"))
    }


def zscore(
    panel: DataFrame, columns: Sequence[str] | None = None, baseline: str = "true"
) -> DataFrame:
    """Add ``_n``, the z-score of each column within its series.

    The mean and sample standard deviation are computed over rows matching the SQL predicate
    ``baseline``. A constant column has a standard deviation of exactly 0, so it yields nulls
    rather than amplified rounding noise. By default, all channels are standardized.
    """
    if columns is None:
        columns = list(chain(*get_signal_channels(panel).values()))

    def zscore_expr(column: str) -> str:
        mean, stddev = (
            f"{agg_func}(IF({baseline}, {column}, NULL)) OVER ({FULL_SERIES_WINDOW_SPEC})"
            for agg_func in ("avg", "stddev_samp")
        )
        return f"try_divide({column} - {mean}, {stddev}) AS {column}_n"

    return panel.selectExpr("*", *map(zscore_expr, columns))


def compute_channel_signals(
    panel: DataFrame, signals: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Average each group of channels, raw and standardized, over the series' active cells."""
    signals = get_signal_channels(panel) if signals is None else signals
    raw = {
        signal: channel_mean(channels, "somme_bool")
        for signal, channels in signals.items()
    }
    standardized = {
        f"{signal}_n": channel_mean(add_suffix(channels, "n"), "somme_bool")
        for signal, channels in signals.items()
    }
    return panel.withColumns({**raw, **standardized})


def rolling_mean(
    panel: DataFrame,
    signals: Sequence[str] = SIGNAL_COLUMNS,
    window: int = ROLLING_WINDOW,
    min_periods: int = 1,
) -> DataFrame:
    """Add ``_ma``, the trailing mean of ``_n`` over ``window`` rows within each series."""
    trailing_spec = f"{SERIES_WINDOW_SPEC} ROWS {window - 1} PRECEDING"
    mean_exprs = (
        f"IF(count({signal}_n) OVER ({trailing_spec}) >= {min_periods}, "
        f"avg({signal}_n) OVER ({trailing_spec}), NULL) AS {signal}_ma"
        for signal in signals
    )
    return panel.selectExpr("*", *mean_exprs)


def compute_daily_means(
    panel: DataFrame, signals: Sequence[str] = SIGNAL_COLUMNS
) -> DataFrame:
    """Return one row per day with the mean of ``_n`` across all series, as ``_of_day``."""
    mean_exprs = (F.expr(f"avg({signal}_n) AS {signal}_of_day") for signal in signals)
    return panel.groupBy("day").agg(*mean_exprs)


def adjust_global_trend(
    panel: DataFrame,
    signals: Sequence[str] = SIGNAL_COLUMNS,
    means: DataFrame | None = None,
) -> DataFrame:
    """Add ``_t``, which is ``_n`` minus its daily mean across all series.

    Scans ``panel`` twice, unless the output of ``compute_daily_means`` is passed as ``means``.
    """
    # Safe to broadcast: one row per calendar day, regardless of the number of series.
    daily_means = F.broadcast(
        compute_daily_means(panel, signals) if means is None else means
    )
    adjusted_exprs = (
        f"{signal}_n - {signal}_of_day AS {signal}_t" for signal in signals
    )
    return panel.join(daily_means, "day").selectExpr(*panel.columns, *adjusted_exprs)


def shift_positive(
    panel: DataFrame, signals: Sequence[str] = SIGNAL_COLUMNS
) -> DataFrame:
    """Add ``_s``, which is ``_n + abs(global minimum) + 1``. Scans ``panel`` twice."""
    min_exprs = ", ".join(f"min({signal}_n) AS {signal}" for signal in signals)
    shifted_exprs = (
        f"{signal}_n + abs(minima.{signal}) + 1 AS {signal}_s" for signal in signals
    )
    return panel.withColumn(
        "minima", panel.selectExpr(f"struct({min_exprs})").scalar()
    ).selectExpr(*panel.columns, *shifted_exprs)


def compute_seasonal_residuals(
    panel: DataFrame,
    signals: Sequence[str] = SIGNAL_COLUMNS,
    period: int = SEASONAL_PERIOD,
) -> DataFrame:
    """Split ``_n`` into ``_trend``, ``_seasonal`` and ``_r`` by classical additive decomposition.

    The trend is a centred moving average over one period, so it and the residual are null on the
    first and last ``period // 2`` rows. Phases are based on row position, not calendar days. All
    three components are null for a series that contains a null or is shorter than two periods.
    """
    with_trend = panel.selectExpr(
        "*",
        f"(row_number() OVER ({SERIES_WINDOW_SPEC}) - 1) % {period} AS phase",
        *(
            f"{_centred_mean_expr(f'{signal}_n', period)} AS {signal}_trend"
            for signal in signals
        ),
    )

    def profile_expr(signal: str) -> str:
        phase_means = (
            f"avg(IF(phase = {phase}, {signal}_n - {signal}_trend, NULL)) OVER ({FULL_SERIES_WINDOW_SPEC})"
            for phase in range(period)
        )
        return f"array({', '.join(phase_means)}) AS {signal}_profile"

    def component_exprs(signal: str) -> tuple[str, ...]:
        total = " + ".join(f"{signal}_profile[{phase}]" for phase in range(period))
        seasonal = f"({signal}_profile[phase] - ({total}) / {period})"
        return (
            f"{signal}_trend",
            f"{seasonal} AS {signal}_seasonal",
            f"{signal}_n - {signal}_trend - {seasonal} AS {signal}_r",
        )

    return with_trend.selectExpr("*", *map(profile_expr, signals)).selectExpr(
        *panel.columns,
        *(expr for signal in signals for expr in component_exprs(signal)),
    )


def _centred_mean_expr(column: str, period: int) -> str:
    half_width = period // 2
    centred_spec = f"{SERIES_WINDOW_SPEC} ROWS BETWEEN {half_width} PRECEDING AND {half_width} FOLLOWING"
    total = f"sum({column}) OVER ({centred_spec})"
    endpoint_sum = " + ".join(
        f"{func}({column}, {half_width}) OVER ({SERIES_WINDOW_SPEC})"
        for func in ("lag", "lead")
    )
    if period % 2 == 0:
        # With an even period the frame has period + 1 rows, so each endpoint gets half weight.
        total = f"({total} - ({endpoint_sum}) / 2)"
    n_values, n_rows = (
        f"count({arg}) OVER ({FULL_SERIES_WINDOW_SPEC})" for arg in (column, "*")
    )
    is_defined = f"{n_values} = {n_rows} AND {n_rows} >= {2 * period} AND isnotnull({endpoint_sum})"
    return f"IF({is_defined}, {total} / {period}, NULL)"


def compute_residual_signals(
    panel: DataFrame, period: int = SEASONAL_PERIOD
) -> DataFrame:
    """Compute the model inputs: z-scores, the two signals and their seasonal decomposition."""
    return compute_seasonal_residuals(
        compute_channel_signals(zscore(panel)), period=period
    )


class PreprocessedSignals(NamedTuple):
    """All variants of both signals for every row, and the residuals of rows where none is null."""

    signals: DataFrame
    residuals: DataFrame


def preprocess(
    panel: DataFrame, settings: SignalSettings = SignalSettings()
) -> PreprocessedSignals:
    """Run all preprocessing steps on a loaded panel."""
    per_series_cols = [
        *SIGNAL_COLUMNS,
        *add_suffix(SIGNAL_COLUMNS, "n"),
        *add_suffix(SIGNAL_COLUMNS, "ma"),
    ]
    smoothed = rolling_mean(
        compute_residual_signals(panel, settings.period), window=settings.rolling_window
    )
    staged = stage(
        smoothed.selectExpr("series", "day", *per_series_cols, *RESIDUAL_COLUMNS)
    )
    signals = adjust_global_trend(shift_positive(staged)).selectExpr(
        "series",
        "day",
        *per_series_cols,
        *add_suffix(SIGNAL_COLUMNS, "t"),
        *add_suffix(SIGNAL_COLUMNS, "s"),
        *RESIDUAL_COLUMNS,
    )
    return PreprocessedSignals(signals, complete_residuals(staged))


def complete_residuals(
    panel: DataFrame, columns: Sequence[str] = RESIDUAL_COLUMNS
) -> DataFrame:
    """Select series, day and residuals, dropping rows with any missing residual."""
    return panel.selectExpr("series", "day", *columns).dropna(subset=list(columns))


def zero_fill(panel: DataFrame, columns: Sequence[str] = RESIDUAL_COLUMNS) -> DataFrame:
    """Fill missing values with 0 and add ``is_defined``, true if none of ``columns`` was null."""
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return panel.selectExpr("*", f"{all_not_null} AS is_defined").fillna(
        0.0, list(columns)
    )


def build_residual_windows(
    panel: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Build sequence windows from a loaded panel's residuals, filling missing residuals with 0."""
    residuals = compute_residual_signals(panel, settings.period).select(
        "series", "day", *RESIDUAL_COLUMNS
    )
    return build_sequence_windows(zero_fill(residuals), length=settings.window_length)
