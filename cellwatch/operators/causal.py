"""Causal scoring with no look-ahead, so a new day can be scored as soon as it arrives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import mse
from cellwatch.layout import RECONSTRUCTION_COLUMNS, RESIDUAL_COLUMNS, SIGNAL_COLUMNS
from cellwatch.models.autoencoder import SequenceAutoencoderModel
from cellwatch.operators.panel import SERIES_WINDOW_SPEC, FULL_SERIES_WINDOW_SPEC
from cellwatch.operators.signals import compute_channel_signals, zscore
from cellwatch.operators.windows import with_trailing_windows

_WEEKDAYS = range(7)


def compute_causal_residuals(panel: DataFrame, history_end: dt.date) -> DataFrame:
    """Compute residuals from a trailing weekly mean, fitting all baselines up to ``history_end``.

    Series with null signals, or whose history is missing a weekday, have no baseline and are
    dropped.
    """
    in_history = f"day <= DATE '{history_end}'"
    trailing_week_spec = f"{SERIES_WINDOW_SPEC} ROWS {len(_WEEKDAYS) - 1} PRECEDING"

    def weekday_profile_expr(signal: str) -> str:
        weekday_means = (
            f"avg(IF({in_history} AND weekday(day) = {weekday}, {signal}, NULL)) "
            f"OVER ({FULL_SERIES_WINDOW_SPEC})"
            for weekday in _WEEKDAYS
        )
        return f"array_compact(array({', '.join(weekday_means)})) AS {signal}_profile"

    detrended_exprs = (
        f"{name}_n - avg({name}_n) OVER ({trailing_week_spec}) AS {name}"
        for name in SIGNAL_COLUMNS
    )
    residual_exprs = (
        f"{name} - {name}_profile[weekday(day)] AS {name}_r" for name in SIGNAL_COLUMNS
    )
    return (
        compute_channel_signals(zscore(panel, baseline=in_history))
        .selectExpr("series", "day", *detrended_exprs)
        .selectExpr("*", *map(weekday_profile_expr, SIGNAL_COLUMNS))
        .where(
            " AND ".join(
                f"size({name}_profile) = {len(_WEEKDAYS)}" for name in SIGNAL_COLUMNS
            )
        )
        .selectExpr("series", "day", *residual_exprs)
    )


def causal_scores(
    panel: DataFrame,
    model: SequenceAutoencoderModel,
    history_end: dt.date,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Score each day after ``history_end`` using the last step of its trailing window.

    If ``changes`` is given, only its ``series`` are scored, each from its ``changed_from`` onward.
    """
    residuals = compute_causal_residuals(panel, history_end)
    windows = with_trailing_windows(residuals, length=model.signals.window_length)
    windows_to_score = windows.where(F.col("day") > history_end)
    if changes is not None:
        windows_to_score = windows_to_score.join(changes, "series").where(
            "day >= changed_from"
        )
    return score_last_steps(windows_to_score, model)


def score_last_steps(windows: DataFrame, model: SequenceAutoencoderModel) -> DataFrame:
    """Compute the MSE between each row's residuals and its reconstructed window's last step."""
    last_step_exprs = (
        f"element_at(output, -1)[{i}] AS {name}"
        for i, name in enumerate(RECONSTRUCTION_COLUMNS)
    )
    return (
        model.predict(windows, "output")
        .selectExpr("series", "day", *RESIDUAL_COLUMNS, *last_step_exprs)
        .withColumn("mse_auto", mse(RESIDUAL_COLUMNS, RECONSTRUCTION_COLUMNS))
    )
