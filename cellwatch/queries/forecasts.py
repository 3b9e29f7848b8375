"""Queries for the peer models in the results table, fitted locally or delivered externally."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cellwatch.layout import FORECAST_COLUMNS, RESIDUAL_COLUMNS
from cellwatch.models.forecaster import ARCHITECTURES, RecurrentForecaster
from cellwatch.operators import baselines, peers
from cellwatch.operators.keys import unpack_series
from cellwatch.operators.signals import complete_residuals, compute_residual_signals
from cellwatch.plans.forecast import train_forecasters
from cellwatch.queries.common import Dataset
from cellwatch.runtime import new_shared_path

# First day of the holdout period. Peer model deliveries start on the same day.
HOLDOUT_START = dt.date(2021, 8, 2)


def load_peer_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted deliveries, quarantine invalid ones, and return each delivery's status."""
    data = Dataset(spark, data_dir)
    run = data.new_run("forecasts")
    validated_df = peers.validate_deliveries(data.forecasts)
    invalid_df = peers.get_invalid_deliveries(validated_df)
    run.store("quarantine", "Faulty deliveries, unchanged", lambda: invalid_df)
    accepted_df = run.store(
        "accepted",
        "The latest valid forecast per series, day and model",
        lambda: unpack_series(peers.accepted_forecasts(validated_df)),
    )
    return unpack_series(peers.with_delivery_status(validated_df, accepted_df))


def score_peer_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the accepted peer forecasts with the same five metrics as the autoencoder."""
    data = Dataset(spark, data_dir)
    residuals = compute_residual_signals(data.series)
    return unpack_series(peers.score_forecasts(data.accepted_forecasts, residuals))


def ensemble_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each error metric over the autoencoder and all peer models that predicted the row."""
    data = Dataset(spark, data_dir)
    return unpack_series(
        peers.compute_ensemble_errors(data.scores, data.accepted_forecasts)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each peer model with the autoencoder on the days scored by both."""
    data = Dataset(spark, data_dir)
    error_columns = ("mean_mse", "median_mse", "mean_mae", "auto_mean_mse")
    leaderboard = peers.build_leaderboard(data.accepted_forecasts, data.scored)
    return leaderboard.select(
        "model_name", "model_rank", "n_rows", *error_columns, "n_wins"
    )


def forecast_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' residuals one step ahead using exponential smoothing."""
    forecasts_df = baselines.fit_exponential_smoothing(_load_residuals(spark, data_dir))
    return unpack_series(forecasts_df.drop(*RESIDUAL_COLUMNS))


def forecast_vector_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lag-1 vector autoregression to the two residuals of each series."""
    forecasts_df = baselines.fit_vector_autoregression(_load_residuals(spark, data_dir))
    return unpack_series(forecasts_df.drop(*RESIDUAL_COLUMNS))


def forecast_next_day_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an LSTM that predicts the row after each window, and return its forecasts."""
    forecasts_df = _train_architectures(spark, data_dir, ["lstm"])
    forecast_exprs = (
        f"{column} AS {column}_lstm" for column in (*FORECAST_COLUMNS, "mse")
    )
    return unpack_series(
        forecasts_df, "series", "day", "is_holdout", *RESIDUAL_COLUMNS, *forecast_exprs
    )


def forecast_recurrent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the simple RNN, GRU and two stacked models, and return their forecasts."""
    variants = [name for name in ARCHITECTURES if name != "lstm"]
    return unpack_series(_train_architectures(spark, data_dir, variants))


def _load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_residuals(compute_residual_signals(Dataset(spark, data_dir).series))


def _train_architectures(
    spark: SparkSession, data_dir: str, architectures: list[str]
) -> DataFrame:
    forecasters = [RecurrentForecaster(architecture) for architecture in architectures]
    output_path = new_shared_path(spark, "forecasters")
    return train_forecasters(
        Dataset(spark, data_dir).series, forecasters, HOLDOUT_START, output_path
    )
