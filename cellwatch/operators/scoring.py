"""Compute anomaly scores as the error between a model's output and the daily residuals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import ensemble_mean, mae, mape, median_ae, mse, r2
from cellwatch.layout import (
    METRICS,
    RECONSTRUCTION_COLUMNS,
    RESIDUAL_COLUMNS,
    SCORE_COLUMNS,
    SIGNAL_COLUMNS,
    add_suffix,
)
from cellwatch.models.autoencoder import SequenceAutoencoderModel
from cellwatch.operators.signals import compute_residual_signals, zero_fill
from cellwatch.operators.windows import align_predictions, pack_series_blocks

# Scores within this tolerance are treated as equal.
SCORE_TOLERANCE = 1e-9

METRIC_FUNCTIONS = dict(zip(METRICS, (mse, median_ae, mae, r2, mape)))


def with_error_metrics(
    df: DataFrame,
    prediction_columns: Mapping[str, Sequence[str]],
    actual_columns: Sequence[str] = RESIDUAL_COLUMNS,
) -> DataFrame:
    """Add ``<metric>_<model>`` for each model, given the names of its prediction columns.

    ``<metric>_mean`` is the average over the models that have a prediction for the row.
    """
    errors = {
        f"{metric}_{model}": metric_fn(actual_columns, columns)
        for model, columns in prediction_columns.items()
        for metric, metric_fn in METRIC_FUNCTIONS.items()
    }
    means = {
        f"{metric}_mean": ensemble_mean(metric, list(prediction_columns))
        for metric in METRICS
    }
    return df.withColumns(errors).withColumns(means)


def score_residuals(
    residuals: DataFrame,
    model: SequenceAutoencoderModel,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Reconstruct and score every row, passing ``keep_columns`` through unchanged.

    Undefined residuals and predictions for trailing rows not covered by a window are zero-filled.
    These rows still get error metrics, but ``is_scored`` is false and reports exclude them.
    """
    rows = zero_fill(
        residuals.selectExpr("series", "day", *keep_columns, *RESIDUAL_COLUMNS)
    )
    blocks = model.predict(
        pack_series_blocks(rows, length=model.signals.window_length), "reconstruction"
    )
    aligned = align_predictions(blocks, {"reconstruction": RECONSTRUCTION_COLUMNS})
    return (
        with_error_metrics(aligned, {"auto": RECONSTRUCTION_COLUMNS})
        .withColumn("is_scored", F.expr("is_defined AND is_covered"))
        .selectExpr("series", "day", *keep_columns, *SCORE_COLUMNS)
    )


def score_panel(
    panel: DataFrame, model: SequenceAutoencoderModel, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Score a loaded panel: compute residual signals, windows, reconstructions and error metrics."""
    return score_residuals(
        compute_residual_signals(panel, model.signals.period), model, keep_columns
    )


def compare_models(
    panel: DataFrame,
    production: SequenceAutoencoderModel,
    candidate: SequenceAutoencoderModel,
) -> DataFrame:
    """Compute both models' mean errors and the candidate's win count per series, on scored rows."""
    if (signal_config := production.signals) != candidate.signals:
        raise ValueError("the models were made for differently prepared signals")
    models = {"production": production, "candidate": candidate}
    prediction_columns = {name: add_suffix(SIGNAL_COLUMNS, name) for name in models}
    rows = zero_fill(
        compute_residual_signals(panel, signal_config.period).select(
            "series", "day", *RESIDUAL_COLUMNS
        )
    )
    blocks = pack_series_blocks(rows, length=signal_config.window_length)
    for name, model in models.items():
        blocks = model.predict(blocks, name)
    scored_rows = align_predictions(blocks, prediction_columns).where(
        "is_defined AND is_covered"
    )
    win_count_expr = f"count_if(mse_production - mse_candidate > {SCORE_TOLERANCE}D)"
    return (
        with_error_metrics(scored_rows, prediction_columns)
        .groupBy("series")
        .agg(
            F.expr("count(*) AS n_scored"),
            *(
                F.expr(f"avg({m}_{name}) AS {name}_{m}")
                for m in ("mse", "mae")
                for name in models
            ),
            F.expr(f"{win_count_expr} AS n_candidate_better"),
        )
    )


def compute_score_revisions(
    previous_scores: DataFrame, current_scores: DataFrame
) -> DataFrame:
    """Compute the MSE change for each row of the previous run that the current run has scored."""
    before = previous_scores.selectExpr(
        "series", "day", "IF(is_scored, mse_auto, NULL) AS mse_before"
    )
    after = current_scores.where("is_scored").selectExpr(
        "series", "day", "mse_auto AS mse_after"
    )
    return before.join(after.hint("merge"), ["series", "day"]).selectExpr(
        "*",
        "mse_after - mse_before AS mse_change",
        "mse_before IS NULL AS newly_scored",
    )
