"""Recurrent networks that forecast the next day's residuals from a window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from cellwatch.layout import SIGNAL_COLUMNS
from cellwatch.models.base import InvalidModelError, SequenceModel
from cellwatch.models.networks import Layer
from cellwatch.models.params import HasTrainingSettings, param
from cellwatch.models.training import Trainer, TrainingSettings

# Recurrent layer types of each forecaster, keyed by its name in the results table.
ARCHITECTURES = {
    "rnn": ("rnn",),
    "gru": ("gru",),
    "stckgru": ("gru", "gru"),
    "lstm": ("lstm",),
    "stck": ("lstm", "lstm"),
}

FORECAST_TRAINING = TrainingSettings(epochs=10)


def build_forecaster_layers(architecture: str, units: int) -> list[Layer]:
    """Build stacked recurrent layers followed by a linear readout of the final hidden state."""
    recurrent_layers = [
        Layer(
            f"recurrent_{depth}", kind, units if depth else len(SIGNAL_COLUMNS), units
        )
        for depth, kind in enumerate(ARCHITECTURES[architecture])
    ]
    return [
        *recurrent_layers,
        Layer("readout", "dense", units, len(SIGNAL_COLUMNS), repeats=1),
    ]


class RecurrentForecasterModel(SequenceModel):
    """A fitted forecaster. Each prediction is a single-row matrix, like the target ``y``."""

    def _layers(self) -> Sequence[Layer]:
        if self.settings.get("architecture") not in ARCHITECTURES:
            raise InvalidModelError(
                "the model's settings name no forecaster architecture"
            )
        return build_forecaster_layers(
            self.settings["architecture"], self.settings["units"]
        )


class RecurrentForecaster(
    Estimator, HasTrainingSettings, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a single network across all series to predict ``y`` from ``x``, minimizing MSE."""

    layerStack = param(
        "layerStack", f"one of {', '.join(ARCHITECTURES)}", TypeConverters.toString
    )
    layerUnits = param("layerUnits", "units of each recurrent layer")

    def __init__(
        self,
        architecture: str = "lstm",
        units: int = 16,
        settings: TrainingSettings = FORECAST_TRAINING,
    ) -> None:
        super().__init__()
        self._set(layerStack=architecture, layerUnits=units)
        self._hold(settings)

    @property
    def architecture(self) -> str:
        return self.getOrDefault(self.layerStack)

    @property
    def units(self) -> int:
        return self.getOrDefault(self.layerUnits)

    def trainer(self, train_df: DataFrame) -> Trainer:
        """Return a trainer that stages the training data once for reuse across forecasters."""
        return Trainer(train_df, "y", "mse", self.settings)

    def fit_with(self, trainer: Trainer) -> RecurrentForecasterModel:
        weights = trainer.fit(build_forecaster_layers(self.architecture, self.units))
        network_settings = {"architecture": self.architecture, "units": self.units}
        return RecurrentForecasterModel(
            weights, network_settings | asdict(trainer.settings)
        )

    def _fit(self, dataset: DataFrame) -> RecurrentForecasterModel:
        return self.fit_with(self.trainer(dataset))
