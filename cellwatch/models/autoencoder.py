"""LSTM autoencoder that uses reconstruction error as the anomaly score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, fields
from typing import Self

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.layout import SIGNAL_COLUMNS, WINDOW_LENGTH, SignalSettings
from cellwatch.models.base import InvalidModelError, SequenceModel
from cellwatch.models.networks import Layer
from cellwatch.models.params import HasSignalSettings, HasTrainingSettings, param
from cellwatch.models.training import Trainer, TrainingSettings

LATENT_DIM = 256


def build_autoencoder_layers(
    latent_dim: int, window_length: int = WINDOW_LENGTH
) -> list[Layer]:
    """Build an LSTM encoder and a decoder with one unit per signal.

    The encoder's final state is fed to the decoder at every time step. There is no dense output
    layer, so reconstructions lie within [-1, 1] and any larger residual always counts as error.
    """
    return [
        Layer("encoder", "lstm", len(SIGNAL_COLUMNS), latent_dim),
        Layer(
            "decoder", "lstm", latent_dim, len(SIGNAL_COLUMNS), repeats=window_length
        ),
    ]


def window_mae(window_col: str, prediction_col: str | None = None) -> Column:
    """Compute a window's mean absolute error against its prediction, or against 0 if omitted."""
    errors = F.flatten(window_col)
    if prediction_col is not None:
        errors = F.zip_with(
            errors,
            F.flatten(prediction_col),
            lambda actual, predicted: actual - predicted,
        )
    total = F.aggregate(errors, F.lit(0.0), lambda acc, error: acc + F.abs(error))
    return total / F.size(F.flatten(window_col))


def _batch_window_mae(windows: np.ndarray, predictions: np.ndarray) -> np.ndarray:
    """Compute ``window_mae`` for a NumPy batch, using the same summation order."""
    errors = np.abs(windows - predictions).reshape(len(windows), -1)
    return errors.cumsum(axis=1)[:, -1] / errors.shape[1]


class SequenceAutoencoderModel(SequenceModel):
    """A fitted autoencoder whose prediction is the reconstructed input window."""

    def _layers(self) -> Sequence[Layer]:
        if "encoder/recurrent_kernel" not in self.weights:
            raise InvalidModelError("encoder/recurrent_kernel is missing")
        return build_autoencoder_layers(self.latent_dim, self.signals.window_length)

    @property
    def latent_dim(self) -> int:
        return len(self.weights["encoder/recurrent_kernel"])

    @property
    def signals(self) -> SignalSettings:
        """The input preprocessing settings used in training, falling back to the defaults."""
        field_names = (field.name for field in fields(SignalSettings))
        return SignalSettings(
            **{
                name: self.settings[name]
                for name in field_names
                if name in self.settings
            }
        )

    def with_signals(self, signals: SignalSettings | None) -> Self:
        """Return a model with the same weights and the given preprocessing settings, if any."""
        return (
            self
            if signals is None
            else type(self)(self.weights, self.settings | asdict(signals))
        )

    def encode(self, windows: DataFrame, output_col: str = "latent") -> DataFrame:
        """Add the encoder's final hidden state for each window."""
        return self._apply(
            windows, "x", output_col, self.layers[:1], 1, lambda _, h: h[:, -1]
        )

    def window_errors(self, windows: DataFrame) -> DataFrame:
        """Add each window's MAE for the model (``model_mae``) and a zero baseline (``zero_mae``)."""
        with_baseline = windows.withColumn("zero_mae", window_mae("x"))
        return self._apply(
            with_baseline, "x", "model_mae", self.layers, 0, _batch_window_mae
        )


class SequenceAutoencoder(
    Estimator,
    HasTrainingSettings,
    HasSignalSettings,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits one autoencoder to the windows of all series, minimizing the mean absolute error."""

    latentDim = param("latentDim", "units of the encoder")

    def __init__(
        self,
        latent_dim: int = LATENT_DIM,
        settings: TrainingSettings = TrainingSettings(),
        signals: SignalSettings = SignalSettings(),
    ) -> None:
        super().__init__()
        self._set(latentDim=latent_dim)
        self._hold(settings)
        self._hold(signals)

    @property
    def latent_dim(self) -> int:
        return self.getOrDefault(self.latentDim)

    def trainer(self, windows: DataFrame) -> Trainer:
        """Return a trainer that prepares the windows once for reuse across autoencoders."""
        return Trainer(windows, "x", "mae", self.settings)

    def fit_with(self, trainer: Trainer) -> SequenceAutoencoderModel:
        weights = trainer.fit(
            build_autoencoder_layers(self.latent_dim, self.signals.window_length)
        )
        metadata = {"latent_dim": self.latent_dim, "n_windows": trainer.n_windows}
        return SequenceAutoencoderModel(
            weights, metadata | asdict(trainer.settings) | asdict(self.signals)
        )

    def _fit(self, dataset: DataFrame) -> SequenceAutoencoderModel:
        return self.fit_with(self.trainer(dataset))
