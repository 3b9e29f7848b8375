"""Test saving, loading, composing and tuning the neural networks as Spark ML pipeline stages."""

from __future__ import annotations

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Binarizer
from pyspark.ml.util import DefaultParamsWriter

from cellwatch.layout import SignalSettings
from cellwatch.models.autoencoder import SequenceAutoencoder, SequenceAutoencoderModel
from cellwatch.models.base import InvalidModelError
from cellwatch.models.forecaster import RecurrentForecaster, RecurrentForecasterModel
from cellwatch.models.stages import ResidualWindows, WindowError
from cellwatch.models.training import TrainingSettings
from cellwatch.operators.keys import unpack_series
from cellwatch.runtime import stage
from tests.support import SimulatedCrash, assert_same_rows

FAST_TRAINING_SETTINGS = TrainingSettings(epochs=2, batch_size=8, shards=2)
SIGNAL_SETTINGS = SignalSettings(window_length=4, period=6, rolling_window=9)


def test_fitted_pipeline_scores_identically_after_save_and_load(odd, tmp_path):
    binarizer = Binarizer(threshold=0.3, inputCol="error", outputCol="alert")
    autoencoder = SequenceAutoencoder(3, FAST_TRAINING_SETTINGS, SIGNAL_SETTINGS)
    panel = stage(odd.series)
    stages = [
        ResidualWindows(SIGNAL_SETTINGS),
        autoencoder,
        WindowError(outputCol="error"),
        binarizer,
    ]
    fitted = Pipeline(stages=stages).fit(panel)
    fitted.write().overwrite().save(f"{tmp_path}/pipeline")

    loaded = PipelineModel.load(f"{tmp_path}/pipeline")
    for fitted_stage, loaded_stage in zip(fitted.stages, loaded.stages, strict=True):
        assert (type(fitted_stage), fitted_stage.extractParamMap()) == (
            type(loaded_stage),
            loaded_stage.extractParamMap(),
        )
    assert_same_rows(
        *(unpack_series(pipeline.transform(panel)) for pipeline in (loaded, fitted))
    )
    standalone_model = SequenceAutoencoderModel.load(f"{tmp_path}/pipeline")
    assert (standalone_model.digest, standalone_model.signals) == (
        fitted.stages[1].digest,
        SIGNAL_SETTINGS,
    )


def test_estimators_preserve_settings_when_saved_or_copied(spark, tmp_path):
    stages = [
        SequenceAutoencoder(7, signals=SIGNAL_SETTINGS),
        RecurrentForecaster("gru", 5, FAST_TRAINING_SETTINGS),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    autoencoder, forecaster = Pipeline.load(f"{tmp_path}/unfitted").getStages()
    assert (autoencoder.latent_dim, autoencoder.signals) == (7, SIGNAL_SETTINGS)
    assert (forecaster.architecture, forecaster.units, forecaster.settings) == (
        "gru",
        5,
        FAST_TRAINING_SETTINGS,
    )
    single_epoch_copy = autoencoder.copy({autoencoder.epochs: 1})
    assert (single_epoch_copy.settings.epochs, autoencoder.settings) == (
        1,
        TrainingSettings(),
    )


def test_save_overwrites_existing_model_unless_interrupted(odd, tmp_path):
    path = f"{tmp_path}/model"
    production = odd.model()
    candidate = odd.model("candidate")
    production.setInputCol("window").setPredictionCol("guess").save(path)
    with mock.patch.object(DefaultParamsWriter, "saveImpl", side_effect=SimulatedCrash):
        with pytest.raises(SimulatedCrash):
            candidate.save(path)
    loaded = SequenceAutoencoderModel.read().load(path)
    window = odd.spark.sql("SELECT array_repeat(array(1D, 2D), 5) AS window")
    assert (loaded.uid, loaded.digest) == (production.uid, production.digest)
    assert (
        loaded.transform(window).first().guess
        == production.transform(window).first().guess
    )
    candidate.save(path)
    assert SequenceAutoencoderModel.load(path).digest == candidate.digest


def test_load_rejects_wrong_model_class_or_missing_tensor(odd, tmp_path):
    odd.model().save(f"{tmp_path}/model")
    with pytest.raises(InvalidModelError, match="holds a .*SequenceAutoencoderModel"):
        RecurrentForecasterModel.load(f"{tmp_path}/model")
    (file,) = tmp_path.glob("model/data/*.parquet")
    pq.write_table(pq.read_table(file).slice(1), file)
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(InvalidModelError, match="is missing"):
        SequenceAutoencoderModel.load(f"{tmp_path}/model")
