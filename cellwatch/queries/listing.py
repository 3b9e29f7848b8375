"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellwatch.queries import (
    alerts,
    audits,
    cells,
    dimensions,
    forecasts,
    generated,
    incremental,
    scores,
    series,
    signals,
    streams,
    training,
)

_ORDER_MODULES = (dimensions, cells, series)
_MODEL_MODULES = (signals, scores, alerts, forecasts, training, generated)
_MAINTENANCE_MODULES = (incremental, streams, audits)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_ORDER_MODULES, *_MODEL_MODULES, *_MAINTENANCE_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
