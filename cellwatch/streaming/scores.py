"""Streaming jobs that maintain scores from panel rows and from other models' forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwatch.layout import RESIDUAL_COLUMNS, SERIES_KEY
from cellwatch.models.autoencoder import SequenceAutoencoderModel
from cellwatch.operators import peers
from cellwatch.operators.causal import causal_scores, score_last_steps
from cellwatch.operators.keys import unpack_series
from cellwatch.operators.panel import (
    with_series_and_day,
    load_series,
    deduplicate_catalog,
    deduplicate_series_days,
    select_series,
)
from cellwatch.operators.scoring import score_panel
from cellwatch.operators.signals import compute_residual_signals
from cellwatch.runtime import stage
from cellwatch.sources.batches import Batch
from cellwatch.sources.changes import upsert_changes
from cellwatch.sources.schemas import (
    CATALOG_SCHEMA,
    PANEL_SCHEMA,
    PEER_FORECASTS_SCHEMA,
    check_schema,
)
from cellwatch.streaming.runner import start, open_streaming_table
from cellwatch.streaming.tracking import SeriesTracker

# Number of series hash buckets (``slot``). Each day partition is sorted by bucket so that reads
# can skip data using the Parquet page index.
_NUM_SLOTS = 4096


class _PanelHistory:
    """Stores the deduplicated panel rows received so far, so that a series can be reloaded."""

    def __init__(self, catalog: DataFrame, target: str, name: str) -> None:
        self.catalog = stage(deduplicate_catalog(check_schema(catalog, CATALOG_SCHEMA)))
        self._table = open_streaming_table(
            catalog.sparkSession, target, name, "Panel rows so far", "day"
        )
        self._table.then_by = ["slot"]
        self._slot = F.pmod(F.hash("series"), _NUM_SLOTS)

    def add(self, rows: DataFrame, batch: Batch) -> None:
        """Merge ``rows`` into their day partitions without reading any other partition."""

        def merge_rows(existing: DataFrame, new: DataFrame) -> DataFrame:
            combined = existing.drop("slot").unionByName(new)
            return deduplicate_series_days(combined).withColumn("slot", self._slot)

        self._table.merge(rows, merge_rows, batch)

    def load(self, series_df: DataFrame) -> DataFrame:
        """Load the full history of every series in ``series_df``."""
        matched_catalog = self.catalog.join(
            series_df.select("series").distinct(), "series", "semi"
        )
        slot_counts = dict(matched_catalog.groupBy(self._slot).count().collect())
        candidates = self._table.read().where(
            f"slot IN ({', '.join(map(str, [-1, *slot_counts]))})"
        )
        return select_series(
            candidates.drop("slot"), matched_catalog, at_most=sum(slot_counts.values())
        )


def maintain_scores(
    panel: DataFrame,
    catalog: DataFrame,
    model: SequenceAutoencoderModel,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``scores`` table to match batch scoring of all rows received.

    A new row changes its series' mean, trend and weekly seasonality, so the whole series is
    rescored. A micro-batch rewrites only the affected day partitions of ``scores_panel`` and writes
    scores only for the affected series (see ``upsert_changes``).
    """
    history = _PanelHistory(catalog, target, "scores_panel")
    scores_table = open_streaming_table(
        panel.sparkSession, target, "scores", "Scores per series and day"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        history.add(batch_df, batch)
        rescored = score_panel(history.load(batch_df), model)
        upsert_changes(scores_table, unpack_series(rescored), SERIES_KEY, batch)

    return start(_prepare_panel_rows(panel), scores_table, process_batch, interval)


def maintain_causal_scores(
    panel: DataFrame,
    catalog: DataFrame,
    model: SequenceAutoencoderModel,
    target: str,
    history_end: dt.date,
    interval: str | None = None,
    late_rows: int = SeriesTracker.late_rows,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Incrementally update the ``causal_scores`` table for the days after ``history_end``.

    No score depends on a later day, so a series is rescored only from its earliest changed day
    onward. Scores are computed from streaming state (see ``SeriesTracker``), so a new day needs no
    stored rows. A series is reloaded from storage only when a row arrives later than ``late_rows``
    allows. ``history_end`` and ``state_partitions`` cannot be changed after the first run.
    """
    tracker = SeriesTracker(history_end, model.signals.window_length, late_rows)
    history = _PanelHistory(catalog, target, "causal_scores_panel")
    scores_table = open_streaming_table(
        panel.sparkSession,
        target,
        "causal_scores",
        "Scores against earlier days only",
        "day",
    )

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        history.add(tracker.received(changes), batch)
        rescored = score_last_steps(
            tracker.windows(select_series(changes, history.catalog)), model
        )
        if not (replays := tracker.replays(changes)).isEmpty():
            replayed = causal_scores(history.load(replays), model, history_end, replays)
            rescored = rescored.unionByName(replayed)
        scores_table.upsert(stage(unpack_series(rescored)), [*SERIES_KEY, "day"], batch)

    return start(
        tracker.track(_prepare_panel_rows(panel)),
        scores_table,
        process_batch,
        interval,
        state_partitions,
    )


def maintain_forecast_errors(
    deliveries: DataFrame,
    panel: DataFrame,
    catalog: DataFrame,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``accepted``, ``quarantine`` and ``daily_errors`` tables.

    Errors for each day in a micro-batch are recomputed from that day's accepted forecasts, so
    superseded deliveries do not affect the result.
    """
    spark = deliveries.sparkSession
    series_df = load_series(
        check_schema(panel, PANEL_SCHEMA), check_schema(catalog, CATALOG_SCHEMA)
    )
    residuals = stage(
        compute_residual_signals(series_df).select("series", "day", *RESIDUAL_COLUMNS)
    )
    quarantine_table = open_streaming_table(
        spark, target, "quarantine", "Faulty deliveries, unchanged"
    )
    accepted_table = open_streaming_table(
        spark, target, "accepted", "The latest valid forecasts", "day"
    )
    errors_table = open_streaming_table(
        spark, target, "daily_errors", "Each model's daily errors", "day"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        quarantine_table.append(peers.get_invalid_deliveries(batch_df), batch)
        valid_df = batch_df.where("fault IS NULL").drop("fault", "delivered")
        days = accepted_table.partitions_of(valid_df)
        accepted_table.merge(
            valid_df,
            lambda old, new: peers.get_latest_forecasts(old.unionByName(new)),
            batch,
            days,
        )
        actuals = residuals.where(F.col("day").isin(days))
        scores = peers.score_forecasts(accepted_table.read(days), actuals)
        errors_table.merge(peers.daily_errors(scores), lambda _, new: new, batch, days)

    validated_df = peers.validate_deliveries(
        check_schema(deliveries, PEER_FORECASTS_SCHEMA)
    )
    return start(validated_df, errors_table, process_batch, interval)


def _prepare_panel_rows(panel: DataFrame) -> DataFrame:
    return with_series_and_day(
        check_schema(panel, PANEL_SCHEMA).selectExpr(*PANEL_SCHEMA.names)
    )
