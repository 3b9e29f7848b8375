"""Spark ML preprocessing and postprocessing stages for the autoencoder.

``Pipeline(stages=[ResidualWindows(), SequenceAutoencoder(), WindowError()])`` transforms a loaded
panel into scored windows. Both fitted and unfitted pipelines support standard Spark ML persistence,
and their parameters can be tuned with Spark's validators using ``ReconstructionEvaluator``.
"""

from __future__ import annotations

import math

from pyspark.ml import Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.layout import SignalSettings
from cellwatch.models.autoencoder import window_mae
from cellwatch.models.params import HasSignalSettings
from cellwatch.operators.signals import build_residual_windows


class ResidualWindows(
    Transformer, HasSignalSettings, DefaultParamsReadable, DefaultParamsWritable
):
    """Transforms a loaded panel into windows of residuals, stored in column ``x``."""

    def __init__(self, signals: SignalSettings = SignalSettings()) -> None:
        super().__init__()
        self._hold(signals)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        windows_df = build_residual_windows(dataset, self.signals)
        return windows_df.select("series", "window_id", "start_day", "x")


class _WindowComparisonParams(
    HasInputCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCol="x")


class WindowError(Transformer, _WindowComparisonParams, HasOutputCol):
    """Adds the mean absolute error (MAE) between each window and its prediction."""

    def __init__(self, **column_params: str) -> None:
        super().__init__()
        self._setDefault(outputCol="mae")
        self._set(**column_params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mae = window_mae(self.getInputCol(), self.getPredictionCol())
        return dataset.withColumn(self.getOutputCol(), mae)


class ReconstructionEvaluator(Evaluator, _WindowComparisonParams):
    """Computes the mean ``WindowError`` over all windows, or infinity if there are none."""

    def __init__(self, **column_params: str) -> None:
        super().__init__()
        self._set(**column_params)

    def isLargerBetter(self) -> bool:
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        mae = window_mae(self.getInputCol(), self.getPredictionCol())
        (mean_mae,) = dataset.agg(F.avg(mae)).first()
        return math.inf if mean_mae is None else mean_mae
