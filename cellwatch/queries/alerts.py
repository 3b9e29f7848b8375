"""Reports for anomaly triage and investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.layout import (
    ACCOUNT_COL,
    CHANNELS,
    PRICE_COL,
    RESIDUAL_COLUMNS,
    add_suffix,
)
from cellwatch.operators import alerts
from cellwatch.operators.incidents import group_incidents
from cellwatch.operators.keys import unpack_series
from cellwatch.operators.risk import attach_account_summaries
from cellwatch.operators.scoring import score_panel
from cellwatch.operators.sensitivity import measure_spike_recall
from cellwatch.operators.signals import (
    complete_residuals,
    compute_residual_signals,
    zscore,
)
from cellwatch.operators.sketches import estimate_score_quantiles
from cellwatch.plans.panel import PanelBuilder, Scope
from cellwatch.queries.cells import CHANNEL_CELL_DAY_COLUMNS
from cellwatch.queries.common import Dataset
from cellwatch.runtime import stage


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most anomalous series for each day."""
    top_df = alerts.get_top_k_per_day(Dataset(spark, data_dir).scored)
    return unpack_series(
        top_df, "day", "day_rank", "series", "mse_auto", *RESIDUAL_COLUMNS
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts: the top 1% of scored series days by anomaly score."""
    flagged = _flag_alerts(Dataset(spark, data_dir)).where("is_flagged")
    return unpack_series(
        flagged, "series", "day", "mse_auto", *RESIDUAL_COLUMNS, "threshold"
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each series' consecutive alerts into episodes with a start, end and peak."""
    return unpack_series(
        alerts.merge_alert_episodes(
            _flag_alerts(Dataset(spark, data_dir)).where("is_flagged")
        )
    )


def anomaly_cell_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each alert to the cell whose shares deviated most that day."""
    data = Dataset(spark, data_dir)
    flagged = stage(_flag_alerts(data).where("is_flagged").select("series", "day"))
    standardized = zscore(data.series.join(flagged, "series", "semi"))
    attributed = alerts.with_top_contributing_cell(
        standardized.join(flagged, ["series", "day"], "semi")
    )
    columns = (
        "pair_id AS channel",
        "val_1",
        "val_2",
        "count_z",
        "price_z",
        "deviation_share",
    )
    return unpack_series(attributed, "series", "day", *columns)


def group_anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into incidents by shared cells and days."""
    return unpack_series(
        group_incidents(_flag_alerts(Dataset(spark, data_dir)).where("is_flagged"))
    )


def segment_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores and alerts by month for every value of each key dimension."""
    return alerts.summarize_segments(_flag_alerts(Dataset(spark, data_dir)))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per sales channel as candidate alert thresholds."""
    return estimate_score_quantiles(
        Dataset(spark, data_dir).scored, "end_sales_context_sales_ch"
    )


def top_residual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 series days by residual severity, from raw orders without a model."""
    data = Dataset(spark, data_dir)
    panel = PanelBuilder(data.new_run("panel"), data.spread_orders).load()
    top_df = alerts.get_top_residuals(
        complete_residuals(compute_residual_signals(panel))
    )
    return unpack_series(
        top_df, "severity_rank", "series", "day", *RESIDUAL_COLUMNS, "severity"
    )


def orders_behind_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and accounts in the cells that drove the top 100 anomaly scores."""
    data = Dataset(spark, data_dir)
    scored = _score_orders(data, keep=add_suffix(CHANNELS, "n"))
    orders = stage(alerts.find_contributing_orders(scored, data.facts))
    return attach_account_summaries(orders, data.accounts).selectExpr(
        *CHANNEL_CELL_DAY_COLUMNS,
        "mse_auto",
        "order_id",
        ACCOUNT_COL,
        PRICE_COL,
        "max_risk AS risk",
    )


def score_risk_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean financial risk per score decile, to check whether risk rises with the score."""
    data = Dataset(spark, data_dir)
    stats = data.panel_daily_stats("frisk_avg_pos")
    bands = alerts.summarize_risk_by_score_band(_score_orders(data), stats, bands=10)
    return bands.withColumnRenamed("band", "decile")


def planted_spike_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject one-day spikes into every series to measure the size needed to trigger an alert."""
    data = Dataset(spark, data_dir)
    return unpack_series(
        measure_spike_recall(
            data.series, data.model(), spike_percents=(10, 25, 50, 100)
        )
    )


def _flag_alerts(data: Dataset) -> DataFrame:
    return alerts.flag_scores(
        stage(data.scored.select("series", "day", "mse_auto", *RESIDUAL_COLUMNS))
    )


def _score_orders(data: Dataset, keep: tuple[str, ...] = ()) -> DataFrame:
    panel = Scope().of_orders(data.spread_orders, data.new_run("panel"))
    return score_panel(panel, data.model(), keep).where("is_scored")
