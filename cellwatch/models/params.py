"""Signal and training settings as Spark ML Params, so they can be tuned, copied and saved."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import asdict, fields
from typing import Any

from pyspark.ml.param import Param, Params, TypeConverters

from cellwatch.layout import SignalSettings
from cellwatch.models.training import TrainingSettings


def param(
    name: str, doc: str, converter: Callable[[Any], Any] = TypeConverters.toInt
) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _int_or_none(value: Any) -> int | None:
    return None if value is None else TypeConverters.toInt(value)


class _HasSettings(Params):
    """Mixin that maps each field of a settings dataclass to the matching camelCase Param."""

    def _hold(self, settings: Any) -> None:
        self._set(
            **{_to_camel_case(name): value for name, value in asdict(settings).items()}
        )

    def _held(self, settings_cls: type) -> Any:
        return settings_cls(
            *(self.getOrDefault(_to_camel_case(f.name)) for f in fields(settings_cls))
        )


class HasSignalSettings(_HasSettings):
    windowLength = param("windowLength", "rows in a window")
    period = param("period", "rows in the season that is removed")
    rollingWindow = param("rollingWindow", "rows in the rolling mean that is shown")

    @property
    def signals(self) -> SignalSettings:
        return self._held(SignalSettings)


class HasTrainingSettings(_HasSettings):
    epochs = param("epochs", "passes over all windows")
    batchSize = param("batchSize", "windows in one step of a shard")
    learningRate = param("learningRate", "Adam's step size", TypeConverters.toFloat)
    seed = param("seed", "fixes the first weights, the shards and the batches")
    shards = param(
        "shards", "parallel optimizers; None for the session's setting", _int_or_none
    )
    localSteps = param("localSteps", "steps after which the shards are averaged")
    localEpochs = param(
        "localEpochs", "epochs after which the shards are averaged at the latest"
    )
    fanIn = param("fanIn", "the most optimizer states that one task averages")

    @property
    def settings(self) -> TrainingSettings:
        return self._held(TrainingSettings)


def _to_camel_case(name: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), name)
