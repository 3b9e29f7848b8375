from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from cellwatch.models.autoencoder import (
    SequenceAutoencoder,
    SequenceAutoencoderModel,
    build_autoencoder_layers,
)
from cellwatch.models.base import InvalidModelError
from cellwatch.models.forecaster import (
    ARCHITECTURES,
    RecurrentForecaster,
    RecurrentForecasterModel,
    build_forecaster_layers,
)
from cellwatch.models.networks import forward, init_weights, get_tensor_shapes
from cellwatch.models.training import (
    SHARDS_SETTING,
    Trainer,
    TrainingSettings,
    TrainingState,
)
from cellwatch.runtime import session_setting, stage
from tests.support import assert_same_rows, measured_work, get_physical_plan

FAST_TRAINING_SETTINGS = TrainingSettings(
    epochs=6, batch_size=10, shards=5, local_steps=40
)
NAN_WEIGHTS_EXPR = "transform(weights, w -> float('nan'))"


@pytest.fixture(scope="module")
def windows(spark):
    level_expr = "array(sin(id) / 2, cos(3 * id) / 2)"
    return stage(
        spark.range(600).selectExpr(
            "struct(string(nullif(id % 7, 0)) AS name) AS series",
            "int(id) AS window_id",
            f"array_repeat({level_expr}, 5) AS x",
            f"array({level_expr}) AS y",
        )
    )


@pytest.fixture(scope="module")
def model(windows):
    return SequenceAutoencoder(8, FAST_TRAINING_SETTINGS).fit(windows)


@pytest.mark.parametrize(
    "layers",
    [
        build_autoencoder_layers(3),
        *(build_forecaster_layers(name, 3) for name in ARCHITECTURES),
    ],
)
def test_gradients_match_finite_differences(layers):
    rng = np.random.default_rng(0)
    weights = {
        path: rng.normal(size=shape)
        for path, shape in get_tensor_shapes(layers).items()
    }
    x = rng.normal(size=(4, 5, 2))
    output, backward = forward(layers, weights, x)
    grad_output = rng.normal(size=output.shape)
    gradients = backward(grad_output)

    def perturbed_loss(path, index, delta):
        perturbed = weights[path].copy()
        perturbed[index] += delta
        return np.sum(forward(layers, weights | {path: perturbed}, x)[0] * grad_output)

    for path, tensor in weights.items():
        indices = np.ndindex(tensor.shape)
        numerical_grads = [
            (perturbed_loss(path, idx, 1e-6) - perturbed_loss(path, idx, -1e-6)) / 2e-6
            for idx in indices
        ]
        np.testing.assert_allclose(
            gradients[path].ravel(), numerical_grads, atol=1e-6, err_msg=path
        )


def test_default_autoencoder_has_267288_parameters():
    weights = init_weights(build_autoencoder_layers(256), seed=0)
    recurrent_kernel = weights["encoder/recurrent_kernel"]
    assert SequenceAutoencoderModel(weights).n_parameters == 267_288
    np.testing.assert_allclose(
        recurrent_kernel @ recurrent_kernel.T, np.eye(256), atol=1e-5
    )


def test_zero_weights_predict_zero(windows):
    zeros = {
        path: np.zeros(shape)
        for path, shape in get_tensor_shapes(build_autoencoder_layers(4)).items()
    }
    predictions = (
        SequenceAutoencoderModel(zeros)
        .transform(windows)
        .select("prediction")
        .distinct()
    )
    assert [row.prediction for row in predictions.collect()] == [[[0, 0]] * 5]


@pytest.mark.parametrize("missing", ["window_id % 3 = 0", "true"])
def test_null_window_produces_null_output(model, windows, missing):
    windows_with_nulls = windows.withColumn("x", F.expr(f"IF({missing}, NULL, x)"))
    expected = model.encode(model.transform(windows)).withColumns(
        {
            name: F.expr(f"IF({missing}, NULL, {name})")
            for name in ("x", "prediction", "latent")
        }
    )
    assert_same_rows(model.encode(model.transform(windows_with_nulls)), expected)


def test_training_reduces_reconstruction_error(model, windows):
    errors = model.window_errors(windows)
    assert errors.selectExpr("avg(model_mae) / avg(zero_mae)").first()[0] < 0.5


def test_seeded_training_is_deterministic_regardless_of_partitioning(model, windows):
    shuffled = windows.repartition(7).sortWithinPartitions(F.desc("window_id"))
    (refitted,) = (
        Pipeline(stages=[SequenceAutoencoder(8, FAST_TRAINING_SETTINGS)])
        .fit(shuffled)
        .stages
    )
    assert refitted.digest == model.digest
    assert (
        SequenceAutoencoder(8, replace(FAST_TRAINING_SETTINGS, seed=1))
        .fit(windows)
        .digest
        != model.digest
    )


def test_tree_aggregation_matches_flat_averaging(windows):
    settings = replace(FAST_TRAINING_SETTINGS, epochs=1)
    flat_model, tree_model = (
        SequenceAutoencoder(8, replace(settings, fan_in=n)).fit(windows)
        for n in (32, 2)
    )
    for path, tensor in flat_model.weights.items():
        np.testing.assert_allclose(tree_model.weights[path], tensor, atol=1e-6)


@pytest.mark.parametrize("n_windows", [40, 600])
def test_each_epoch_covers_all_windows_for_any_dataset_size(windows, n_windows):
    settings = TrainingSettings(epochs=3, batch_size=1, shards=1, local_steps=250)
    trainer = Trainer(windows.where(f"window_id < {n_windows}"), "x", "mae", settings)
    layers = build_autoencoder_layers(2)
    initial_state = TrainingState.start(layers, init_weights(layers, 0))
    assert (
        trainer.advance(layers, initial_state, settings.epochs).steps == 3 * n_windows
    )


def test_multi_round_epoch_reads_each_window_once_across_configured_shards(windows):
    settings = TrainingSettings(epochs=1, batch_size=5, shards=3, local_steps=10)
    trainer = Trainer(windows, "x", "mae", settings)
    shard_sizes_by_round = []

    def spy_windows_of(round_index):
        df = Trainer.windows_of(trainer, round_index)
        shard_sizes_by_round.append(
            [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
        )
        assert re.search(
            rf"PartitionFilters: \[.*\(round#\d+ = {round_index}\)",
            get_physical_plan(df),
        )
        return df

    trainer.windows_of = spy_windows_of
    model = SequenceAutoencoder(2).fit_with(trainer)
    assert len(shard_sizes_by_round) > 1 and {
        len(sizes) for sizes in shard_sizes_by_round
    } == {3}
    assert (
        sum(map(sum, shard_sizes_by_round))
        == windows.count()
        == model.settings["n_windows"]
    )
    assert (model.settings["epochs"], model.settings["shards"]) == (1, 3)


def test_training_jobs_read_windows_once_without_shuffling(spark, windows):
    settings = TrainingSettings(epochs=2, batch_size=5, shards=8, local_steps=5)
    trainer = Trainer(windows, "x", "mae", settings)
    with measured_work(spark) as metrics:
        trainer.fit(build_autoencoder_layers(2))
    assert (metrics.jobs, metrics.rows_read, metrics.rows_shuffled) == (
        2 * trainer.n_rounds,
        2 * 600,
        0,
    )
    updates = trainer.local_updates(build_autoencoder_layers(2), None, 0, 0, range(1))
    assert "Exchange" not in get_physical_plan(updates)
    partition_ids = (
        trainer.windows_of(0)
        .groupBy("shard_key")
        .count()
        .select(F.spark_partition_id())
    )
    assert sorted(partition_id for (partition_id,) in partition_ids.collect()) == list(
        range(8)
    )


def test_weights_do_not_depend_on_bucketing(spark, model, windows):
    with session_setting(spark, "spark.sql.sources.bucketing.enabled", False):
        assert (
            SequenceAutoencoder(8, FAST_TRAINING_SETTINGS).fit(windows).digest
            == model.digest
        )


def test_shard_count_defaults_to_session_config_unless_overridden(
    spark, model, windows
):
    with session_setting(spark, SHARDS_SETTING, FAST_TRAINING_SETTINGS.shards):
        fitted = SequenceAutoencoder(
            8, replace(FAST_TRAINING_SETTINGS, shards=None)
        ).fit(windows)
        assert TrainingSettings(shards=2).in_session(spark).shards == 2
    assert (fitted.digest, fitted.settings) == (model.digest, model.settings)


def test_fit_on_empty_input_keeps_initial_weights(windows):
    untrained = SequenceAutoencoderModel(
        init_weights(build_autoencoder_layers(8), FAST_TRAINING_SETTINGS.seed)
    )
    assert (
        SequenceAutoencoder(8, FAST_TRAINING_SETTINGS)
        .fit(windows.where("false"))
        .digest
        == untrained.digest
    )


def test_model_save_load_round_trip(model, tmp_path):
    model.save(str(tmp_path))
    loaded = SequenceAutoencoderModel.load(str(tmp_path))
    assert (loaded.digest, loaded.settings) == (model.digest, model.settings)
    assert loaded.settings["latent_dim"] == 8


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            lambda df: df.where("tensor_path <> 'production/decoder/bias'"),
            "bias is missing",
        ),
        (lambda df: df.where("layer = 'decoder'"), "recurrent_kernel is missing"),
        (lambda df: df.where("false"), "no model named"),
        (lambda df: df.union(df), "more than once"),
        (lambda df: df.withColumn("shape", F.reverse("shape")), "expected"),
        (
            lambda df: df.withColumn("weights", F.slice("weights", 2, 999)),
            "do not fill",
        ),
        (lambda df: df.withColumn("weights", F.expr(NAN_WEIGHTS_EXPR)), "finite"),
    ],
)
def test_corrupted_model_is_rejected(spark, model, damage, message):
    with pytest.raises(InvalidModelError, match=message):
        SequenceAutoencoderModel.from_rows(damage(model.to_rows(spark)))


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_forecaster_has_low_holdout_error_after_save_and_load(
    windows, tmp_path, architecture
):
    fitted = RecurrentForecaster(architecture, 6, FAST_TRAINING_SETTINGS).fit(
        windows.where("window_id < 500")
    )
    fitted.save(str(tmp_path))
    loaded = RecurrentForecasterModel.load(str(tmp_path))
    holdout_predictions = loaded.transform(windows.where("window_id >= 500"))
    relative_mse_expr = "avg(pow(prediction[0][0] - y[0][0], 2)) / avg(pow(y[0][0], 2))"
    assert holdout_predictions.selectExpr(relative_mse_expr).first()[0] < 0.2
