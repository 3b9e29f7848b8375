"""Data-parallel training: local Adam steps with periodic averaging (Stich, 2019).

Windows are hash-partitioned into shards, and each shard into rounds of bounded size. They are
shuffled once and staged, partitioned by round and bucketed by shard. In each Spark job, every shard
starts from the same broadcast state and takes mini-batch steps over its bucket for one round. The
resulting weights and Adam moments are then averaged, weighted by shard size. Shards, batches and
sums all have a deterministic order, so a given seed produces the same model regardless of input
partitioning, and task retries are idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.arrays import to_numpy
from cellwatch.models.networks import (
    Layer,
    Weights,
    forward,
    init_weights,
    get_tensor_shapes,
)
from cellwatch.sources.buckets import Bucketing, key_of_bucket

SHARDS_SETTING = "spark.cellwatch.trainingShards"
_DEFAULT_SHARDS = 8

# Adam's decay rates, and its epsilon to prevent division by zero (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7

# Gradient of each loss as a function of the prediction errors.
_LOSS_GRADIENTS = {"mae": np.sign, "mse": lambda errors: 2 * errors}

# Parameters per Adam update block: few enough to stay in the CPU cache across all its passes.
_ADAM_BLOCK = 2**15

# The state is serialized as one binary value, since Spark would convert an array element-wise.
_UPDATE_SCHEMA = "shard int, n_windows long, steps long, tensors binary"


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters, all independent of the dataset size.

    Each of the ``epochs`` covers every window. ``shards`` optimizers run in parallel, and are
    averaged after about ``local_steps`` steps or ``local_epochs`` epochs, whichever comes first.
    ``fan_in`` limits the number of optimizer states held by a task or collected to the driver.
    ``shards`` defaults to the session's ``spark.cellwatch.trainingShards``, or 8 if that is unset.
    """

    epochs: int = 200
    batch_size: int = 50
    learning_rate: float = 0.01
    seed: int = 0
    shards: int | None = None
    local_steps: int = 200
    local_epochs: int = 20
    fan_in: int = 32

    def __post_init__(self) -> None:
        shards = 1 if self.shards is None else self.shards
        sizes = (self.batch_size, shards, self.local_steps, self.local_epochs)
        if min(sizes) < 1 or self.epochs < 0 or self.fan_in < 2:
            raise ValueError(f"invalid training settings: {self}")

    def in_session(self, spark: SparkSession) -> TrainingSettings:
        """Return a copy with ``shards`` resolved from the session config if it is unset."""
        default_shards = int(spark.conf.get(SHARDS_SETTING, str(_DEFAULT_SHARDS)))
        return replace(self, shards=self.shards or default_shards)


class TrainingState(NamedTuple):
    """Resumable training state. ``tensors`` has three rows: the weights and both Adam moments."""

    epoch: int
    steps: int
    tensors: np.ndarray

    @classmethod
    def start(cls, layers: Sequence[Layer], weights: Weights) -> TrainingState:
        flat = np.concatenate(
            [weights[path].ravel() for path in get_tensor_shapes(layers)]
        )
        return cls(0, 0, np.stack([flat, np.zeros_like(flat), np.zeros_like(flat)]))

    def weights(self, layers: Sequence[Layer]) -> Weights:
        return _unflatten_weights(layers, self.tensors[0])


class Trainer:
    """Trains networks to predict ``target`` from ``x`` on one dataset, with ``mae`` or ``mse`` loss.

    The windows, keyed by ``series`` and ``window_id``, are scanned twice and then staged by round
    and shard. As a result, each task reads only the windows it trains on, no later job reshuffles
    them, and multiple networks can reuse them.
    """

    def __init__(
        self, windows_df: DataFrame, target: str, loss: str, settings: TrainingSettings
    ) -> None:
        self._target = target
        self._loss = loss
        self.settings = settings = settings.in_session(windows_df.sparkSession)
        self.n_windows = windows_df.count()
        steps_per_epoch = max(
            math.ceil(self.n_windows / settings.shards / settings.batch_size), 1
        )
        self.n_rounds = math.ceil(steps_per_epoch / settings.local_steps)
        full_epochs = min(
            settings.local_steps // steps_per_epoch, settings.local_epochs
        )
        self._epochs_per_job = max(full_epochs, 1)
        self._matrices = sorted({"x", target})
        sharded_df = windows_df.selectExpr(
            f"xxhash64(to_json(series), window_id, {settings.seed}) AS ticket",
            *(
                f"CAST({name} AS array<array<float>>) AS {name}"
                for name in self._matrices
            ),
            f"int(pmod(ticket, {settings.shards})) AS shard",
            f"int(pmod(ticket DIV {settings.shards}, {self.n_rounds})) AS round",
        )
        shard_key = key_of_bucket(
            windows_df.sparkSession, F.col("shard"), settings.shards
        )
        layout = Bucketing(
            ("shard_key",), settings.shards, then_by=("ticket",), folder_by="round"
        )
        self._rounds = layout.stage(sharded_df.withColumn("shard_key", shard_key))

    def fit(self, layers: Sequence[Layer]) -> Weights:
        """Train a network from scratch, using seeded initial weights."""
        initial_state = TrainingState.start(
            layers, init_weights(layers, self.settings.seed)
        )
        return self.advance(layers, initial_state, self.settings.epochs).weights(layers)

    def advance(
        self, layers: Sequence[Layer], state: TrainingState, epoch: int
    ) -> TrainingState:
        """Resume training from ``state`` until ``epoch`` epochs are complete."""
        for start in range(
            state.epoch, epoch if self.n_windows else 0, self._epochs_per_job
        ):
            epochs = range(start, min(start + self._epochs_per_job, epoch))
            order = np.random.default_rng([self.settings.seed, start]).permutation(
                self.n_rounds
            )
            for round_id in order.tolist():
                state = self._train_round(layers, state, round_id, epochs)
        return state._replace(epoch=epoch)

    def windows_of(self, round_id: int) -> DataFrame:
        """Return the windows for one round, with one bucket per shard."""
        return self._rounds.where(F.col("round") == round_id)

    def local_updates(
        self,
        layers: Sequence[Layer],
        start: Broadcast,
        steps: int,
        round_id: int,
        epochs: range,
    ) -> DataFrame:
        """Return each shard's state after training on one round from the ``start`` tensors."""
        target = self._target
        loss = self._loss
        settings = self.settings

        def train_shard(shard: pa.Table) -> pa.Table:
            shard_id = shard["shard"][0].as_py()
            tensors = start.value.copy()
            x = to_numpy(shard["x"])
            y = to_numpy(shard[target])
            order = _deterministic_order(shard["ticket"].to_numpy(), x, y)
            batch_indices = (
                order[idx] for idx in _iter_batches(len(x), shard_id, epochs, settings)
            )
            batches = ((x[idx], y[idx]) for idx in batch_indices)
            total_steps = _run_adam_steps(
                layers, tensors, steps, batches, loss, settings
            )
            return pa.table(_update(shard_id, len(shard), total_steps, tensors))

        by_shard = self.windows_of(round_id).groupBy("shard_key")
        return by_shard.applyInArrow(train_shard, _UPDATE_SCHEMA)

    def _train_round(
        self,
        layers: Sequence[Layer],
        state: TrainingState,
        round_id: int,
        epochs: range,
    ) -> TrainingState:
        settings = self.settings
        # The broadcast holds three values per network parameter, regardless of the dataset size.
        bc_tensors = self._rounds.sparkSession.sparkContext.broadcast(state.tensors)
        updates_df = self.local_updates(
            layers, bc_tensors, state.steps, round_id, epochs
        )
        n_updates = settings.shards
        while n_updates > settings.fan_in:
            merge_df = updates_df.withColumn(
                "shard", F.expr(f"int(shard DIV {settings.fan_in})")
            )
            updates_df = merge_df.groupBy("shard").applyInArrow(
                _average_updates, _UPDATE_SCHEMA
            )
            n_updates = math.ceil(n_updates / settings.fan_in)
        collected = updates_df.toArrow()
        bc_tensors.destroy()
        if not len(collected):
            return state
        averaged = _average_updates(collected)
        (tensors,) = _decode_tensors(averaged)
        return TrainingState(state.epoch, averaged["steps"][0].as_py(), tensors)


def _deterministic_order(
    row_hashes: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the indices that sort rows by hash, breaking ties by row values."""
    unique_hashes, order = np.unique(row_hashes, return_index=True)
    if len(unique_hashes) == len(row_hashes):
        return order
    values = np.hstack([x.reshape(len(x), -1), y.reshape(len(y), -1)])
    return np.lexsort([*values.T[::-1], row_hashes])


def _iter_batches(
    n_rows: int, shard: int, epochs: range, settings: TrainingSettings
) -> Iterator[np.ndarray]:
    """Yield the row indices of each batch, reshuffling and covering every row once per epoch."""
    for epoch in epochs:
        order = np.random.default_rng([settings.seed, shard, epoch]).permutation(n_rows)
        yield from np.split(
            order, range(settings.batch_size, n_rows, settings.batch_size)
        )


def _run_adam_steps(
    layers: Sequence[Layer],
    tensors: np.ndarray,
    steps: int,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    loss: str,
    settings: TrainingSettings,
) -> int:
    """Update ``tensors`` in place with one Adam step per batch, and return the new step count."""
    weights = _unflatten_weights(layers, tensors[0])
    gradient = np.empty_like(tensors[0])
    offsets = range(_ADAM_BLOCK, len(gradient), _ADAM_BLOCK)
    blocks = list(zip(*(np.split(vector, offsets) for vector in (*tensors, gradient))))
    for x, target in batches:
        steps += 1
        lr = (
            settings.learning_rate
            * math.sqrt(1 - _BETA_2**steps)
            / (1 - _BETA_1**steps)
        )
        output, backward = forward(layers, weights, x)
        # Divide by the full batch size so that an epoch's final partial batch is not overweighted.
        d_output = _LOSS_GRADIENTS[loss](output - target) / (
            settings.batch_size * target[0].size
        )
        gradients = backward(d_output)
        np.concatenate([gradients.pop(path).ravel() for path in weights], out=gradient)
        for block in blocks:
            _adam_step(*block, lr)
    return steps


def _adam_step(
    weights: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    gradient: np.ndarray,
    lr: float,
) -> None:
    _update_ema(exp_avg, gradient, _BETA_1)
    _update_ema(exp_avg_sq, np.square(gradient, out=gradient), _BETA_2)
    # Reuse the gradient buffer, since allocating new arrays costs as much as the arithmetic.
    delta = np.sqrt(exp_avg_sq, out=gradient)
    delta += _EPSILON
    np.divide(exp_avg, delta, out=delta)
    delta *= lr
    weights -= delta


def _update_ema(average: np.ndarray, value: np.ndarray, decay: float) -> None:
    """Update an exponential moving average with ``value``, in place."""
    average -= value
    average *= decay
    average += value


def _average_updates(updates: pa.Table) -> pa.Table:
    """Average the shard states, weighted by window count."""
    sizes = updates["n_windows"].to_numpy()
    # Row order is not guaranteed, so sort by content to make the floating-point sum deterministic.
    states = sorted(
        zip(sizes, _decode_tensors(updates)), key=lambda s: (s[0], s[1].tobytes())
    )
    mean = sum(np.float64(size) * tensors for size, tensors in states) / sizes.sum()
    steps = updates["steps"].to_numpy().max()
    return pa.table(_update(updates["shard"][0].as_py(), sizes.sum(), steps, mean))


def _update(
    shard: int, n_windows: int, steps: int, tensors: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "n_windows": pa.array([n_windows], pa.int64()),
            "steps": pa.array([steps], pa.int64()),
            "tensors": pa.array([tensors.astype(np.float32, copy=False).tobytes()]),
        }
    )


def _decode_tensors(updates: pa.Table) -> list[np.ndarray]:
    """Deserialize the weights and both Adam moments of each update."""
    states = updates["tensors"]
    return [
        np.frombuffer(state.as_buffer(), np.float32).reshape(3, -1) for state in states
    ]


def _unflatten_weights(layers: Sequence[Layer], flat: np.ndarray) -> Weights:
    """Split a flat vector into the network's tensors, returned as views of the same memory."""
    shapes = get_tensor_shapes(layers)
    chunks = np.split(
        flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return {
        path: chunk.reshape(shape)
        for (path, shape), chunk in zip(shapes.items(), chunks)
    }
