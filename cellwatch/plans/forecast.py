"""Train the recurrent forecasters that populate the remaining model columns of the results table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import mse
from cellwatch.layout import FORECAST_COLUMNS, RESIDUAL_COLUMNS
from cellwatch.models.forecaster import RecurrentForecaster
from cellwatch.operators.signals import build_residual_windows
from cellwatch.operators.windows import with_forecast_targets
from cellwatch.runtime import run_concurrently, stage


def train_forecasters(
    panel: DataFrame,
    forecasters: Sequence[RecurrentForecaster],
    holdout_start: dt.date,
    output_dir: str,
) -> DataFrame:
    """Fit each forecaster on the days before ``holdout_start`` and save it by architecture name.

    Only windows whose target row has non-null residuals are used as examples. Returns one row per
    example and ``model_name``, with the residuals, their forecasts and the error ``mse``.
    """
    examples = stage(
        with_forecast_targets(build_residual_windows(panel))
        .where("next_rows[0].is_defined")
        .selectExpr("series", "window_id", "target_day AS day", "x", "y")
        .withColumn("is_holdout", F.col("day") >= holdout_start)
    )
    predictions, trainers = examples, {}
    for forecaster in forecasters:
        if forecaster.settings not in trainers:
            trainers[forecaster.settings] = forecaster.trainer(
                examples.where("NOT is_holdout")
            )
    # Train concurrently so that one model can use the cores while another's weights are averaged.
    fit_tasks = (partial(f.fit_with, trainers[f.settings]) for f in forecasters)
    for forecaster, model in zip(
        forecasters, run_concurrently(panel.sparkSession, *fit_tasks)
    ):
        model.save(f"{output_dir}/{forecaster.architecture}")
        predictions = model.predict(predictions, forecaster.architecture)
    map_entries = ", ".join(
        f"'{f.architecture}', {f.architecture}" for f in forecasters
    )
    return (
        predictions.selectExpr(
            "*", f"explode(map({map_entries})) AS (model_name, forecast)"
        )
        .selectExpr(
            "series",
            "day",
            "model_name",
            "is_holdout",
            *(f"y[0][{n}] AS {column}" for n, column in enumerate(RESIDUAL_COLUMNS)),
            *(
                f"forecast[0][{n}] AS {column}"
                for n, column in enumerate(FORECAST_COLUMNS)
            ),
        )
        .withColumn("mse", mse(RESIDUAL_COLUMNS, FORECAST_COLUMNS))
    )
