"""Stateful per-series processing, so that a new day can be scored without reading stored rows.

Spark keeps one state record per series: its baselines, the fixed history they are fitted on, and
its most recent rows. The state is bounded regardless of how long the stream runs, and covers new,
restated and moderately late rows. A row that affects data already evicted from state is not scored
here. Instead, its series is flagged for replay from storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellwatch.functions import finite
from cellwatch.layout import CHANNELS, RESIDUAL_COLUMNS, SIGNAL_COLUMNS

_DAYS_PER_WEEK = 7
# Row layout: the day (as days since the epoch), then the channel values. NaN represents null.
_ROW_WIDTH = 1 + len(CHANNELS)

_STATE_SCHEMA = "history_end int, rows binary, baselines binary, forgotten_until int"
_CHANGES_SCHEMA = "key string, received array<double>, days array<int>, residuals array<double>, replay_from int"


@dataclass(frozen=True)
class SeriesTracker:
    """Streaming equivalent of ``compute_causal_residuals``, for windows of ``window_length``.

    A late row can be handled from state if at most ``late_rows`` newer rows of its series arrived
    before it. This setting affects only the state size, not the results.
    """

    history_end: dt.date
    window_length: int
    late_rows: int = 28

    def track(self, df: DataFrame) -> DataFrame:
        """Emit one change record for each series that a micro-batch updates.

        ``df`` is a stream of ``with_series_and_day`` output. Use ``received``, ``windows`` and
        ``replays`` to unpack the change records.
        """
        numeric_df = df.select(
            F.to_json("series").alias("key"),
            F.unix_date("day").cast("double").alias("day"),
            *(finite(channel).alias(channel) for channel in CHANNELS),
        )
        by_series = numeric_df.mapInArrow(
            _pack_series_rows, "key string, rows binary"
        ).groupBy("key")
        changes = by_series.applyInPandasWithState(
            self._update,
            _CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        series = F.from_json("key", df.schema["series"].dataType)
        return changes.withColumn("series", series).drop("key")

    def received(self, changes: DataFrame) -> DataFrame:
        """Return the new panel rows, with duplicates merged."""
        row_offsets = f"sequence(0, size(received) - 1, {_ROW_WIDTH})"
        return changes.selectExpr("*", f"explode({row_offsets}) AS start").selectExpr(
            "series",
            "date_from_unix_date(int(received[start])) AS day",
            *(
                f"nanvl(received[start + {i}], NULL) AS {c}"
                for i, c in enumerate(CHANNELS, 1)
            ),
        )

    def windows(self, changes: DataFrame) -> DataFrame:
        """Return the days to score, with their residuals and input window ``x``.

        ``changes`` must include each series' ``somme_bool`` column.
        """

        def residual_exprs(lag: int) -> list[str]:
            offset = f"{len(SIGNAL_COLUMNS)} * (place - {lag})"
            return [
                f"residuals[{offset} + {i}] / somme_bool"
                for i in range(len(SIGNAL_COLUMNS))
            ]

        steps = (
            f"array({', '.join(residual_exprs(lag))})"
            for lag in reversed(range(self.window_length))
        )
        return (
            changes.where("somme_bool <> 0")
            .selectExpr("*", "posexplode(days) AS (n, day)")
            .selectExpr(
                "*",
                f"int(size(residuals) DIV {len(SIGNAL_COLUMNS)}) - size(days) + n AS place",
            )
            .selectExpr(
                "series",
                "date_from_unix_date(day) AS day",
                *(
                    f"{expr} AS {name}"
                    for expr, name in zip(residual_exprs(0), RESIDUAL_COLUMNS)
                ),
                f"IF(place >= {self.window_length - 1}, array({', '.join(steps)}), NULL) AS x",
            )
        )

    def replays(self, changes: DataFrame) -> DataFrame:
        """Return the series that must be rescored from storage, starting at ``changed_from``."""
        flagged = changes.where("replay_from IS NOT NULL")
        return flagged.selectExpr(
            "series", "date_from_unix_date(replay_from) AS changed_from"
        )

    def _update(
        self, key: tuple[str], chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        end_day = (self.history_end - dt.date(1970, 1, 1)).days
        state_end_day, state_rows, baselines, evicted_until = (
            state.get if state.exists else (end_day, b"", b"", end_day)
        )
        if state_end_day != end_day:
            raise ValueError(
                "the stream was started with another history_end; use a new target"
            )
        incoming = np.empty((0, _ROW_WIDTH))
        state_rows = _unpack_rows([state_rows])
        for chunk in chunks:
            incoming = _merge_duplicate_days(
                np.vstack([incoming, _unpack_rows(chunk["rows"])])
            )[0]

        is_evicted = (end_day < incoming[:, 0]) & (incoming[:, 0] <= evicted_until)
        rows = _merge_duplicate_days(np.vstack([state_rows, incoming[~is_evicted]]))[0]
        days = rows[:, 0].astype(np.int32)
        is_unchanged = np.isclose(
            rows[np.searchsorted(days, state_rows[:, 0])],
            state_rows,
            0,
            0,
            equal_nan=True,
        )
        changed_rows = incoming[
            ~np.isin(incoming[:, 0], state_rows[is_unchanged.all(axis=1), 0])
        ]
        if not len(changed_rows):
            return

        n_history = np.searchsorted(days, end_day, "right")
        changed_from = int(changed_rows[0, 0])
        if changed_from <= end_day:
            baselines = _Baselines.of(rows[:n_history]).to_bytes()
        start_idx = max(np.searchsorted(days, changed_from), n_history)
        lookback = _DAYS_PER_WEEK - 1 + self.window_length - 1
        must_replay = evicted_until > end_day and start_idx - n_history < lookback
        residuals = _Baselines.from_bytes(baselines).residuals(
            rows[max(start_idx - lookback, 0) :]
        )
        days_to_score = (
            days[:0] if must_replay or np.isnan(residuals).any() else days[start_idx:]
        )

        if (n_evicted := len(rows) - n_history - lookback - self.late_rows) > 0:
            evicted_until = int(days[n_history + n_evicted - 1])
            rows = np.delete(rows, slice(n_history, n_history + n_evicted), axis=0)
        state.update((end_day, rows.tobytes(), baselines, evicted_until))
        change = {
            "key": key[0],
            "received": changed_rows.ravel(),
            "days": days_to_score,
        }
        change |= {
            "residuals": residuals.ravel(),
            "replay_from": changed_from if must_replay else None,
        }
        yield pd.DataFrame([change], dtype=object)


class _Baselines(NamedTuple):
    """Per-channel means and inverse standard deviations, plus weekly seasonality.

    ``usual`` holds the mean detrended signals for each weekday.
    """

    means: np.ndarray
    scales: np.ndarray
    usual: np.ndarray

    @classmethod
    def of(cls, history: np.ndarray) -> _Baselines:
        """Fit the baselines on ``history``.

        A constant channel standardizes to 0. The seasonality is NaN if any weekday is missing.
        """
        values = history[:, 1:]
        weekdays = history[:, 0].astype(int) % _DAYS_PER_WEEK
        counts = np.maximum(np.count_nonzero(~np.isnan(values), axis=0), 2)
        means = np.nansum(values, axis=0) / counts
        stddevs = np.sqrt(np.nansum((values - means) ** 2, axis=0) / (counts - 1))
        has_variance = np.fmin.reduce(values, initial=np.inf) < np.fmax.reduce(
            values, initial=-np.inf
        )
        scales = np.divide(
            1, stddevs, out=np.zeros_like(means), where=has_variance & (stddevs > 0)
        )
        sums = np.zeros((_DAYS_PER_WEEK, len(SIGNAL_COLUMNS)))
        n_days = np.bincount(weekdays, minlength=_DAYS_PER_WEEK)
        if not n_days.all():
            return cls(means, scales, sums + np.nan)
        np.add.at(sums, weekdays, cls(means, scales, sums).residuals(history))
        return cls(means, scales, sums / n_days[:, np.newaxis])

    @classmethod
    def from_bytes(cls, data: bytes) -> _Baselines:
        if not data:
            return cls.of(np.empty((0, _ROW_WIDTH)))
        means, scales, seasonality = np.split(
            np.frombuffer(data), [len(CHANNELS), 2 * len(CHANNELS)]
        )
        return cls(
            means, scales, seasonality.reshape(_DAYS_PER_WEEK, len(SIGNAL_COLUMNS))
        )

    def to_bytes(self) -> bytes:
        return b"".join(array.tobytes() for array in self)

    def residuals(self, rows: np.ndarray) -> np.ndarray:
        """Compute residuals for consecutive rows, before dividing by the active cell count."""
        standardized = (rows[:, 1:] - self.means) * self.scales
        shape = len(rows), len(SIGNAL_COLUMNS), len(CHANNELS) // len(SIGNAL_COLUMNS)
        signals = np.nansum(standardized.reshape(shape), axis=2)
        rolling_mean = signals.copy()
        for lag in range(1, _DAYS_PER_WEEK):
            rolling_mean[lag:] += signals[:-lag]
        rolling_mean /= np.minimum(np.arange(1, len(rows) + 1), _DAYS_PER_WEEK)[
            :, np.newaxis
        ]
        return (
            signals - rolling_mean - self.usual[rows[:, 0].astype(int) % _DAYS_PER_WEEK]
        )


def _pack_series_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each Arrow batch into one row per series, merging duplicates before the shuffle."""
    for batch in batches:
        keys = batch["key"].dictionary_encode()
        matrix = np.column_stack(
            [c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
        )
        rows, series_ids = _merge_duplicate_days(matrix, keys.indices.to_numpy())
        packed = [
            group.tobytes()
            for group in np.split(rows, np.flatnonzero(np.diff(series_ids)) + 1)
        ]
        yield pa.record_batch({"key": keys.dictionary, "rows": packed})


def _unpack_rows(buffers: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(buffers)).reshape(-1, _ROW_WIDTH)


def _merge_duplicate_days(
    rows: np.ndarray, series_ids: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by series and day, keeping the maximum of each channel.

    Returns the rows, sorted by series and day, and their series ids.
    """
    series_ids = np.broadcast_to(series_ids, len(rows))
    order = np.lexsort((rows[:, 0], series_ids))
    rows, series_ids, is_first = (
        rows[order],
        series_ids[order],
        np.ones(len(rows), bool),
    )
    is_first[1:] = (series_ids[1:] != series_ids[:-1]) | (rows[1:, 0] != rows[:-1, 0])
    return np.fmax.reduceat(rows, np.flatnonzero(is_first)), series_ids[is_first]
