"""Tests that training optimizations reduce cost without changing the resulting model."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pytest

from cellwatch.models import training
from cellwatch.models.autoencoder import (
    SequenceAutoencoderModel,
    build_autoencoder_layers,
    window_mae,
)
from cellwatch.models.forecaster import RecurrentForecaster, RecurrentForecasterModel
from cellwatch.models.networks import init_weights
from cellwatch.models.supervised import build_series_risk_regressor
from cellwatch.models.training import Trainer, TrainingSettings, TrainingState
from cellwatch.plans import forecast
from cellwatch.runtime import stage
from cellwatch.sources.tables import Table
from tests.support import make_daily_panel, day, measured_work, get_physical_plan

FAST_TRAINING_SETTINGS = TrainingSettings(epochs=2, batch_size=10, shards=2)


@pytest.fixture(scope="module")
def windows(spark):
    return stage(
        spark.range(0, 100, 1, 2).selectExpr(
            "struct(string(id % 7) AS name) AS series",
            "int(id) AS window_id",
            "DATE '2021-01-01' + int(id) AS start_day",
            "array_repeat(array(sin(id) / 2, cos(3 * id) / 2), 5) AS x",
        )
    )


def test_training_state_is_serialized_as_single_binary_value(windows):
    trainer = Trainer(windows, "x", "mae", FAST_TRAINING_SETTINGS)
    updates = trainer.local_updates(build_autoencoder_layers(2), None, 0, 0, range(1))
    assert dict(updates.dtypes)["tensors"] == "binary"


def test_adam_state_is_independent_of_block_size(monkeypatch):
    layers = build_autoencoder_layers(4)
    batches = np.random.default_rng(0).standard_normal((3, 10, 5, 2), np.float32)

    def train(block_size):
        monkeypatch.setattr(training, "_ADAM_BLOCK", block_size)
        tensors = TrainingState.start(layers, init_weights(layers, 0)).tensors
        training._run_adam_steps(
            layers, tensors, 0, zip(batches, batches), "mae", FAST_TRAINING_SETTINGS
        )
        return tensors

    np.testing.assert_array_equal(train(7), train(10**6))
    assert train(7)[1].all()


@pytest.mark.parametrize(
    ("tickets", "order"), [([9, -4, 2], [1, 2, 0]), ([5, 5, -1], [2, 1, 0])]
)
def test_deterministic_order_uses_window_values_only_to_break_ties(tickets, order):
    x = np.array([2.0, 1.0, 3.0]).reshape(3, 1, 1)
    assert training._deterministic_order(np.array(tickets), x, x).tolist() == order


def require_concurrent_fits(monkeypatch):
    """Patch ``Trainer.fit`` to fail unless a second fit runs concurrently."""
    original_fit = Trainer.fit
    barrier = Barrier(2, timeout=60)

    def fit_after_barrier(trainer, layers):
        barrier.wait()
        return original_fit(trainer, layers)

    monkeypatch.setattr(Trainer, "fit", fit_after_barrier)


def test_risk_regressor_scans_training_data_once(spark):
    examples = spark.range(0, 20_000, 1, 2).selectExpr(
        "string(id % 5) AS name",
        "DATE '2021-01-01' AS day",
        "sin(id) AS share",
        "cos(id) AS label",
    )
    with measured_work(spark) as metrics:
        build_series_risk_regressor(["name"], ["share"]).fit(examples)
    assert 20_000 <= metrics.rows_read < 30_000


def test_forecasters_train_concurrently_and_are_saved_by_name(
    spark, tmp_path, monkeypatch
):
    shares = np.random.default_rng(0).random((60, 2))
    panel = make_daily_panel(spark, "fs_0 fp_0", {"a": shares}).selectExpr(
        "*", "1 AS somme_bool"
    )
    names = ["rnn", "gru"]
    require_concurrent_fits(monkeypatch)
    forecasters = [
        RecurrentForecaster(name, 2, FAST_TRAINING_SETTINGS) for name in names
    ]
    forecast.train_forecasters(panel, forecasters, day(50), str(tmp_path))
    saved_models = (
        RecurrentForecasterModel.load(f"{tmp_path}/{name}") for name in names
    )
    assert [model.settings["architecture"] for model in saved_models] == names


def test_window_errors_are_reduced_to_scalars_in_python(windows):
    model = SequenceAutoencoderModel(init_weights(build_autoencoder_layers(3), 0))
    errors = model.window_errors(windows).select("window_id", "model_mae")
    expected = model.transform(windows).select(
        "window_id", window_mae("x", "prediction")
    )
    assert dict(errors.collect()) == dict(expected.collect())
    assert "zip_with" not in get_physical_plan(errors)
