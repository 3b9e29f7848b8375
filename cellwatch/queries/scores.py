"""Queries that score series with a saved model and publish the scores."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cellwatch.layout import (
    AUTOENCODER_ERROR_COLUMNS,
    COUNT_CHANNELS,
    FORECAST_COLUMNS,
    METRICS,
    PEER_MODELS,
    PRICE_CHANNELS,
    RECONSTRUCTION_COLUMNS,
    SIGNAL_COLUMNS,
    add_suffix,
)
from cellwatch.models.base import save_model_atomically
from cellwatch.models.stages import WindowError
from cellwatch.operators import scoring
from cellwatch.operators.keys import unpack_series
from cellwatch.operators.panel import filter_dates
from cellwatch.operators.results import RESULT_KEY
from cellwatch.operators.signals import build_residual_windows
from cellwatch.operators.windows import align_predictions
from cellwatch.plans import detect
from cellwatch.plans.train import staged_windows
from cellwatch.queries.common import Dataset
from cellwatch.runtime import new_shared_path, stage
from cellwatch.sources.exports import export_csv

# Last input day (inclusive) for the earlier of the two runs compared in score_revisions.
EARLIER_RUN_END = dt.date(2021, 7, 31)


def _array_expr(name: str, columns: tuple[str, ...]) -> str:
    return f"array({', '.join(columns)}) AS {name}"


# Leading columns of a results table, with each channel group packed into an array.
_RESULT_LEADING_COLUMNS = (
    *RESULT_KEY,
    _array_expr("fs", COUNT_CHANNELS),
    _array_expr("fp", PRICE_CHANNELS),
    *SIGNAL_COLUMNS,
    _array_expr("fp_n", add_suffix(PRICE_CHANNELS, "n")),
    _array_expr("fs_n", add_suffix(COUNT_CHANNELS, "n")),
    *(
        column
        for suffix in ("n", "t", "r")
        for column in add_suffix(SIGNAL_COLUMNS, suffix)
    ),
)


def reconstruct_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each window with the production model, returning one row per time step."""
    data = Dataset(spark, data_dir)
    windows = data.model().transform(build_residual_windows(data.series))
    aligned_df = align_predictions(windows, {"prediction": RECONSTRUCTION_COLUMNS})
    return unpack_series(
        aligned_df, "series", "day", "window_id", "step", *RECONSTRUCTION_COLUMNS
    )


def reload_native_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model in turn in a Spark ML pipeline, then reload it and score the windows."""
    data = Dataset(spark, data_dir)
    path = new_shared_path(spark, "pipeline")
    windows = staged_windows(data.series)

    def round_trip_and_score(name: str) -> DataFrame:
        save_model_atomically(PipelineModel([data.model(name), WindowError()]), path)
        pipeline = PipelineModel.load(path)
        model = pipeline.stages[0]
        return unpack_series(
            pipeline.transform(windows),
            *(f"'{name}' AS model_name", "series", "window_id"),
            *(
                f"{model.latent_dim} AS latent_dim",
                f"{model.n_parameters}L AS n_weights",
            ),
            *("prediction AS reconstruction", "mae"),
        )

    return round_trip_and_score("production").union(round_trip_and_score("candidate"))


def encode_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each window as a latent vector for use as features in other models."""
    data = Dataset(spark, data_dir)
    windows = data.model().encode(build_residual_windows(data.series))
    return unpack_series(windows, "series", "window_id", "start_day", "latent")


def score_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each series and day by the production model's reconstruction error."""
    return unpack_series(Dataset(spark, data_dir).scores)


def export_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all scores as semicolon-delimited CSV and read the export back."""
    return export_csv(
        score_all_series(spark, data_dir), new_shared_path(spark, "export")
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full detection job and return its stored results."""
    data = Dataset(spark, data_dir)
    results = detect.detect(
        data.panel, data.catalog, data.model(), new_shared_path(spark, "detection")
    )
    return results.selectExpr(
        *_RESULT_LEADING_COLUMNS,
        *RECONSTRUCTION_COLUMNS,
        *AUTOENCODER_ERROR_COLUMNS,
        "is_scored",
    )


def write_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 117-column results table for all series, including peer forecasts and errors."""
    data = Dataset(spark, data_dir)
    results = detect.write_full_results(
        data.panel,
        data.catalog,
        data.model(),
        data.accepted_forecasts,
        data.new_run("results"),
    )
    peer_exprs = (
        _array_expr(f"model_{name}", add_suffix(FORECAST_COLUMNS + METRICS, name))
        for name in PEER_MODELS
    )
    return results.selectExpr(
        *_RESULT_LEADING_COLUMNS, *peer_exprs, *AUTOENCODER_ERROR_COLUMNS
    )


def orders_to_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw orders to stored anomaly scores."""
    data = Dataset(spark, data_dir)
    return detect.score_orders(
        data.spread_orders, data.model(), new_shared_path(spark, "order-scores")
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per series, whether the candidate model outperforms the production model."""
    data = Dataset(spark, data_dir)
    return unpack_series(
        scoring.compare_models(data.series, data.model(), data.model("candidate"))
    )


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how scores through July 2021 change when later data is included."""
    data = Dataset(spark, data_dir)
    model, panel = data.model(), stage(data.series)
    earlier_scores = scoring.score_panel(
        filter_dates(panel, end=EARLIER_RUN_END), model
    )
    return unpack_series(
        scoring.compute_score_revisions(
            earlier_scores, scoring.score_panel(panel, model)
        )
    )
