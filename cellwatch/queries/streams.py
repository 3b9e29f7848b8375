"""Backfills of the streaming jobs: each replays an input table and returns the output table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellwatch.layout import STATISTIC_COLUMNS
from cellwatch.queries.cells import CHANNEL_CELL_DAY_COLUMNS, SHARE_COLUMNS
from cellwatch.queries.common import Dataset
from cellwatch.runtime import new_shared_path
from cellwatch.sources.readers import read_table
from cellwatch.sources.schemas import ORDERS_SCHEMA, PANEL_SCHEMA, PEER_FORECASTS_SCHEMA
from cellwatch.streaming import orders, scores
from cellwatch.streaming.runner import replay_as_stream

# Last day of the history used to compute the baselines for causal scores.
HISTORY_END = dt.date(2021, 7, 31)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily totals incrementally as orders arrive."""
    job = partial(
        orders.maintain_daily_totals, _stream_orders(Dataset(spark, data_dir))
    )
    return _backfill(spark, job, "daily_totals")


def stream_cell_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each panel cell's daily statistics incrementally as orders arrive."""
    data = Dataset(spark, data_dir)
    job = partial(orders.maintain_cell_stats, _stream_orders(data), data.risk)
    return _backfill(spark, job, "cell_daily_stats").selectExpr(
        *CHANNEL_CELL_DAY_COLUMNS, *STATISTIC_COLUMNS
    )


def stream_cell_daily_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each panel cell's daily shares whenever an order changes that day's totals."""
    job = partial(orders.maintain_cell_shares, _stream_orders(Dataset(spark, data_dir)))
    return _backfill(spark, job, "cell_daily_shares").selectExpr(*SHARE_COLUMNS)


def stream_series_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each series seen in the stream, with its first and last activity."""
    job = partial(
        orders.maintain_series_registry, _stream_orders(Dataset(spark, data_dir))
    )
    return _backfill(spark, job, "series_registry")


def stream_pair_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pair's running cardinality and the load at which it crossed the limit."""
    job = partial(
        orders.maintain_pair_cardinalities, _stream_orders(Dataset(spark, data_dir))
    )
    return _backfill(spark, job, "pairs")


def stream_rescore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the scores incrementally by rescoring each series that receives a row."""
    data = Dataset(spark, data_dir)
    job = partial(scores.maintain_scores, _panel(data), data.catalog, data.model())
    return _backfill(spark, job, "scores")


def stream_causal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new day on arrival against baselines from a fixed historical period."""
    data = Dataset(spark, data_dir)
    job = partial(
        scores.maintain_causal_scores, _panel(data), data.catalog, data.model()
    )
    return _backfill(spark, partial(job, history_end=HISTORY_END), "causal_scores")


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each peer model's daily errors as its forecasts and corrections arrive."""
    data = Dataset(spark, data_dir)
    deliveries = replay_as_stream(
        spark, data.path("peer_forecasts"), PEER_FORECASTS_SCHEMA
    )
    job = partial(scores.maintain_forecast_errors, deliveries, data.panel, data.catalog)
    return _backfill(spark, job, "daily_errors")


def _stream_orders(data: Dataset) -> DataFrame:
    return replay_as_stream(data.spark, data.path("order_facts"), ORDERS_SCHEMA)


def _panel(data: Dataset) -> DataFrame:
    return replay_as_stream(data.spark, data.path("series_panel"), PANEL_SCHEMA)


def _backfill(
    spark: SparkSession, job: Callable[[str], StreamingQuery], table: str
) -> DataFrame:
    output_path = new_shared_path(spark, "stream")
    job(output_path).awaitTermination()
    return read_table(spark, f"{output_path}/{table}")
