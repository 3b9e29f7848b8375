"""Validate, score and compare forecasts delivered by peer models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions import finite, mae, mse, parse_day
from cellwatch.layout import (
    FORECAST_COLUMNS,
    PEER_MODELS,
    RECONSTRUCTION_COLUMNS,
    RESIDUAL_COLUMNS,
    add_suffix,
)
from cellwatch.operators.keys import normalize_keys, pack_series
from cellwatch.operators.ranking import exact_medians
from cellwatch.operators.scoring import (
    METRIC_FUNCTIONS,
    SCORE_TOLERANCE,
    with_error_metrics,
)
from cellwatch.operators.signals import zero_fill
from cellwatch.runtime import stage

FORECAST_KEY = ("series", "day", "model_name")


def validate_deliveries(
    deliveries: DataFrame, models: Sequence[str] = PEER_MODELS
) -> DataFrame:
    """Normalize delivered rows and set ``fault`` to the first validation error, or null if valid.

    The original row is preserved in the ``delivered`` struct.
    """
    validation_error = (
        F.when(F.isnull("day"), "bad_date")
        .when(~F.col("model_name").isin(*models) | F.isnull("model_name"), "bad_model")
        .when(
            F.expr(" OR ".join(f"{column} IS NULL" for column in FORECAST_COLUMNS)),
            "bad_value",
        )
    )
    return (
        pack_series(
            normalize_keys(deliveries.selectExpr("*", "struct(*) AS delivered"))
        )
        .select(
            "forecast_id",
            "series",
            parse_day("recorded_date").alias("day"),
            F.lower(F.trim("model_name")).alias("model_name"),
            *(finite(column).alias(column) for column in FORECAST_COLUMNS),
            "delivered",
        )
        .withColumn("fault", validation_error)
    )


def get_invalid_deliveries(validated: DataFrame) -> DataFrame:
    """Return the invalid rows in their original form, with the validation error as ``status``."""
    return validated.where("fault IS NOT NULL").selectExpr(
        "delivered.*", "fault AS status"
    )


def accepted_forecasts(validated: DataFrame) -> DataFrame:
    """Return the latest valid delivery per series, day and model."""
    return get_latest_forecasts(validated.where("fault IS NULL"))


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate by series, day and model, keeping the row with the highest ``forecast_id``."""
    return forecasts.groupBy(*FORECAST_KEY).agg(
        F.max("forecast_id").alias("forecast_id"),
        *(F.max_by(column, "forecast_id").alias(column) for column in FORECAST_COLUMNS),
    )


def with_delivery_status(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add each delivery's ``status``: its validation error, ``accepted`` or ``superseded``."""
    accepted_ids = accepted.selectExpr("forecast_id", "'accepted' AS verdict")
    return validated.join(accepted_ids, "forecast_id", "left").selectExpr(
        "forecast_id",
        *FORECAST_KEY,
        *FORECAST_COLUMNS,
        "coalesce(fault, verdict, 'superseded') AS status",
    )


def score_forecasts(forecasts: DataFrame, residuals: DataFrame) -> DataFrame:
    """Compute the five error metrics for accepted forecasts that match a panel series and day."""
    actuals = zero_fill(residuals.select("series", "day", *RESIDUAL_COLUMNS))
    scores = forecasts.join(actuals.hint("merge"), ["series", "day"]).select(
        *FORECAST_KEY,
        *RESIDUAL_COLUMNS,
        *FORECAST_COLUMNS,
        *(
            metric_fn(RESIDUAL_COLUMNS, FORECAST_COLUMNS).alias(name)
            for name, metric_fn in METRIC_FUNCTIONS.items()
        ),
        "is_defined",
    )
    return scores.withColumnsRenamed({"map": "mape", "is_defined": "is_scored"})


def daily_errors(scores: DataFrame) -> DataFrame:
    """Compute the mean and maximum errors of scored forecasts per model and day."""
    return (
        scores.where("is_scored")
        .groupBy("model_name", "day")
        .agg(
            F.expr("count(*) AS n_series"),
            F.expr("avg(mse) AS mean_mse"),
            F.expr("avg(mae) AS mean_mae"),
            F.expr("max(mse) AS max_mse"),
        )
    )


def attach_peer_scores(
    scores: DataFrame, forecasts: DataFrame, models: Sequence[str] = PEER_MODELS
) -> DataFrame:
    """Add ``<signal>_f_<model>`` and ``<metric>_<model>`` per model, null if it has no forecast."""
    return score_attached_forecasts(attach_forecasts(scores, forecasts, models), models)


def attach_forecasts(
    df: DataFrame, forecasts: DataFrame, models: Sequence[str] = PEER_MODELS
) -> DataFrame:
    """Pivot the forecasts by model and left join them on series and day.

    This is the join step of ``attach_peer_scores``. It is cheaper while the rows are still narrow.
    """
    pivot_columns = (
        F.expr(f"max(IF(model_name = '{model}', {column}, NULL)) AS {column}_{model}")
        for model in models
        for column in FORECAST_COLUMNS
    )
    return df.join(
        forecasts.groupBy("series", "day").agg(*pivot_columns),
        ["series", "day"],
        "left",
    )


def score_attached_forecasts(
    wide_scores: DataFrame, models: Sequence[str] = PEER_MODELS
) -> DataFrame:
    """Add the metrics of ``attach_peer_scores`` to scores already joined with their forecasts."""
    prediction_columns = {
        model: add_suffix(FORECAST_COLUMNS, model) for model in models
    }
    return with_error_metrics(
        wide_scores, {"auto": RECONSTRUCTION_COLUMNS, **prediction_columns}
    )


def compute_ensemble_errors(scores: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Average each error metric over the autoencoder and the peer models that predicted the row.

    Returns the same means as ``attach_peer_scores``, plus ``n_models``, without pivoting by model.
    """
    n_models = F.count("model_name") + 1
    totals = {
        name: F.max(f"{name}_auto")
        + F.zeroifnull(F.sum(metric_fn(RESIDUAL_COLUMNS, FORECAST_COLUMNS)))
        for name, metric_fn in METRIC_FUNCTIONS.items()
    }
    return (
        scores.join(forecasts.hint("merge"), ["series", "day"], "left")
        .groupBy("series", "day")
        .agg(
            n_models.cast("int").alias("n_models"),
            *(
                (total / n_models).alias(f"{name}_mean")
                for name, total in totals.items()
            ),
            F.max("is_scored").alias("is_scored"),
        )
    )


def build_leaderboard(forecasts: DataFrame, scored_rows: DataFrame) -> DataFrame:
    """Rank the peer models by mean MSE on the rows scored by the autoencoder."""
    forecast_errors = stage(
        forecasts.join(scored_rows.hint("merge"), ["series", "day"]).select(
            "model_name",
            "forecast_id",
            "mse_auto",
            mse(RESIDUAL_COLUMNS, FORECAST_COLUMNS).alias("mse"),
            mae(RESIDUAL_COLUMNS, FORECAST_COLUMNS).alias("mae"),
        )
    )
    means = forecast_errors.groupBy("model_name").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(mse) AS mean_mse"),
        F.expr("avg(mae) AS mean_mae"),
        F.expr("avg(mse_auto) AS auto_mean_mse"),
        F.expr(f"count_if(mse_auto - mse > {SCORE_TOLERANCE}D) AS n_wins"),
    )
    medians = exact_medians(forecast_errors, "mse", ["forecast_id"], ["model_name"])
    # There is only one row per known model, so an unpartitioned window is safe.
    rank_window = Window.orderBy(F.round("mean_mse", 9), "model_name")
    return means.join(medians, "model_name").withColumn(
        "model_rank", F.row_number().over(rank_window)
    )
