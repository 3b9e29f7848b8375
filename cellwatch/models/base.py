"""Base class for fitted networks: batched inference and model persistence."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.ml.param.shared import HasInputCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.arrays import to_arrow, to_numpy
from cellwatch.files import Folder, replacing_folder
from cellwatch.models.networks import Layer, Weights, forward, get_tensor_shapes
from cellwatch.models.params import param
from cellwatch.sources.readers import read_table
from cellwatch.sources.schemas import MODEL_WEIGHTS_SCHEMA, check_schema

DEFAULT_MODEL = "production"

# Windows per forward pass: enough for fast matrix products, few enough to stay in the CPU cache.
_INFERENCE_BATCH_SIZE = 64


class InvalidModelError(ValueError):
    """A saved model has a missing, duplicate, incorrectly shaped or non-finite tensor."""


def save_model_atomically(model: MLWritable, path: str) -> None:
    """Save a Spark ML model or pipeline, atomically replacing any existing one at ``path``.

    Spark's built-in ``overwrite`` deletes the old model before it has written the new one.
    """
    with replacing_folder(SparkSession.active(), path) as staging_path:
        model.write().save(staging_path)


class SequenceModel(Model, HasInputCol, HasPredictionCol, MLReadable, MLWritable):
    """A fitted network whose ``transform`` adds a ``prediction`` for each window in ``x``.

    The model is saved in Spark ML's format, standalone or as a pipeline stage, with its parameters
    under ``metadata`` and its tensors as Parquet under ``data``.
    """

    fitSettings = param(
        "fitSettings", "how the network was built, trained and fed", dict
    )

    def __init__(
        self, weights: Weights, settings: Mapping[str, Any] | None = None
    ) -> None:
        super().__init__()
        self._setDefault(inputCol="x")
        self._set(fitSettings=settings or {})
        self.weights = weights
        self.layers = self._layers()
        expected = get_tensor_shapes(self.layers)
        for path in sorted(expected.keys() | weights.keys()):
            actual = weights[path].shape if path in weights else "missing"
            if actual != expected.get(path):
                raise InvalidModelError(
                    f"{path} is {actual}, expected {expected.get(path)}"
                )
            if not np.isfinite(weights[path]).all():
                raise InvalidModelError(f"{path} holds values that are not finite")

    def _layers(self) -> Sequence[Layer]:
        """Return the network's layers, inferred from ``weights`` and ``settings``."""
        raise NotImplementedError

    @property
    def settings(self) -> dict[str, Any]:
        return self.getOrDefault(self.fitSettings)

    @property
    def n_parameters(self) -> int:
        return sum(tensor.size for tensor in self.weights.values())

    @property
    def digest(self) -> str:
        """SHA-256 hash of the weights, used to identify the model."""
        tensors = (self.weights[path].tobytes() for path in sorted(self.weights))
        return hashlib.sha256(b"".join(tensors)).hexdigest()

    def setInputCol(self, value: str) -> Self:
        return self._set(inputCol=value)

    def setPredictionCol(self, value: str) -> Self:
        return self._set(predictionCol=value)

    def predict(
        self, df: DataFrame, output_col: str, input_col: str = "x"
    ) -> DataFrame:
        """Add each window's prediction as a matrix of doubles, or null if the window is null."""
        return self._apply(
            df, input_col, output_col, self.layers, 2, lambda _, states: states
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict(dataset, self.getPredictionCol(), self.getInputCol())

    def _apply(
        self,
        df: DataFrame,
        input_col: str,
        output_col: str,
        layers: Sequence[Layer],
        ndim: int,
        output_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Run ``layers`` and add ``output_fn(windows, states)``, an ``ndim``-D array per window."""
        # Safe to broadcast: the size of the weights is fixed by the validated architecture.
        bc_weights = df.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("array<" * ndim + "double" + ">" * ndim)
        def run_network(column: pa.Array) -> pa.Array:
            if column.null_count == len(column):
                return pa.nulls(len(column), to_arrow(np.zeros([1] * (1 + ndim))).type)
            weights = {
                path: tensor.astype(np.float64)
                for path, tensor in bc_weights.value.items()
            }
            x = to_numpy(column.drop_null())
            batches = np.array_split(x, math.ceil(len(x) / _INFERENCE_BATCH_SIZE))
            outputs = np.concatenate(
                [output_fn(b, forward(layers, weights, b)[0]) for b in batches]
            )
            is_valid = column.is_valid().to_numpy(zero_copy_only=False)
            return to_arrow(outputs).take(
                pa.array(is_valid.cumsum() - 1, mask=~is_valid)
            )

        return df.withColumn(output_col, run_network(input_col))

    def to_rows(self, spark: SparkSession, name: str = DEFAULT_MODEL) -> DataFrame:
        """Return one row per tensor in the weights table schema, plus ``settings`` as JSON."""
        paths, tensors = zip(*self.weights.items())
        table = pa.table(
            {
                "tensor_path": [f"{name}/{path}" for path in paths],
                "model_name": [name] * len(paths),
                "layer": [path.split("/")[0] for path in paths],
                "tensor": [path.split("/")[1] for path in paths],
                "shape": pa.array(
                    [tensor.shape for tensor in tensors], pa.list_(pa.int32())
                ),
                "weights": pa.array(
                    [tensor.ravel() for tensor in tensors], pa.list_(pa.float32())
                ),
                "settings": [json.dumps(self.settings)] * len(paths),
            }
        )
        return spark.createDataFrame(table).coalesce(1)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    def save(self, path: str) -> None:
        """Save the model to ``path``, atomically replacing any existing one."""
        save_model_atomically(self, path)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _ModelReader(cls)

    @classmethod
    def load(cls, path: str, name: str = DEFAULT_MODEL) -> Self:
        """Load from a saved model, from a saved pipeline, or by ``name`` from a weights table."""
        spark = SparkSession.active()
        if not Folder(spark, path).has("metadata"):
            return cls.from_rows(read_table(spark, path), name)
        if not Folder(spark, path).has("stages"):
            return cls.read().load(path)
        models = [
            stage for stage in PipelineModel.load(path).stages if isinstance(stage, cls)
        ]
        if len(models) != 1:
            raise InvalidModelError(
                f"{path} has {len(models)} stages of type {cls.__name__}"
            )
        return models[0]

    @classmethod
    def from_rows(cls, df: DataFrame, name: str = DEFAULT_MODEL) -> Self:
        """Build the model ``name`` from a weights table, raising if any tensor is invalid."""
        table = (
            check_schema(df, MODEL_WEIGHTS_SCHEMA)
            .where(F.col("model_name") == name)
            .toArrow()
        )
        if not len(table):
            raise InvalidModelError(f"there is no model named {name!r}")
        weights: Weights = {}
        for row, values in zip(
            table.drop_columns("weights").to_pylist(), table["weights"]
        ):
            path = f"{row['layer']}/{row['tensor']}"
            shape = row["shape"]
            if path in weights:
                raise InvalidModelError(f"{path} is stored more than once")
            if not (
                shape
                and all(shape)
                and values.is_valid
                and len(values) == math.prod(shape)
            ):
                raise InvalidModelError(
                    f"the values of {path} do not fill its shape {shape}"
                )
            weights[path] = values.values.to_numpy(zero_copy_only=False).reshape(shape)
        return cls(weights, json.loads(row.get("settings") or "{}"))


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.to_rows(self.sparkSession).write.parquet(f"{path}/data")
        # Write the metadata last: readers start from it, so they never load a partial write.
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> SequenceModel:
        metadata = self.loadMetadata(path, self.sparkSession)
        if metadata["class"] != f"{self.cls.__module__}.{self.cls.__name__}":
            raise InvalidModelError(f"{path} holds a {metadata['class']}")
        model = self.cls.from_rows(self.sparkSession.read.parquet(f"{path}/data"))
        self.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
