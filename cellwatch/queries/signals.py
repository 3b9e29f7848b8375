"""Queries that load the panel of daily shares and run each preprocessing step for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.layout import (
    CHANNELS,
    COUNT_CHANNELS,
    PRICE_CHANNELS,
    SIGNAL_COLUMNS,
    add_suffix,
)
from cellwatch.operators import signals
from cellwatch.operators.baselines import compute_clipped_baselines
from cellwatch.operators.keys import series_label, unpack_series
from cellwatch.operators.panel import deduplicate_catalog, with_row_position
from cellwatch.operators.series import select_top_series
from cellwatch.operators.windows import with_forecast_targets
from cellwatch.plans.panel import Scope
from cellwatch.queries.common import Dataset
from cellwatch.runtime import stage


def top_covered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 series in the catalog by coverage."""
    top_series = select_top_series(
        deduplicate_catalog(Dataset(spark, data_dir).catalog)
    )
    return unpack_series(
        top_series, "coverage_rank", "series", "somme_bool", "avg_steps_percent"
    )


def load_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full cleaned panel with row positions, the common input of the model jobs."""
    panel_df = with_row_position(Dataset(spark, data_dir).series)
    return unpack_series(panel_df, "series", "day", "pos", "somme_bool", *CHANNELS)


def load_top_series(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Load the top series by coverage for the analysis period, as training and detection do."""
    data = Dataset(spark, data_dir)
    panel_df = with_row_position(scope.of_panel(data.panel, data.catalog))
    labelled_df = panel_df.withColumn("series_label", series_label())
    return unpack_series(
        labelled_df, "series", "day", "series_label", "pos", "somme_bool", *CHANNELS
    )


def zscore_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the 24 channels within each series so that all cells have equal weight."""
    standardized_df = signals.zscore(Dataset(spark, data_dir).series)
    return unpack_series(
        standardized_df,
        "series",
        "day",
        *add_suffix(PRICE_CHANNELS + COUNT_CHANNELS, "n"),
    )


def channel_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series' channels into count and price signals, both raw and standardized."""
    return unpack_series(_load_signals(spark, data_dir))


def rolling_signal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trailing 15-row moving average of the standardized signals per series."""
    smoothed_df = signals.rolling_mean(_load_signals(spark, data_dir))
    return unpack_series(
        smoothed_df, "series", "day", *add_suffix(SIGNAL_COLUMNS, "ma")
    )


def adjust_global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the daily trend common to all series from the standardized signals."""
    detrended_df = signals.adjust_global_trend(
        stage(_load_signals(spark, data_dir).drop(*SIGNAL_COLUMNS))
    )
    return unpack_series(
        detrended_df, "series", "day", *add_suffix(SIGNAL_COLUMNS, "t")
    )


def shift_signals_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the standardized signals so that all values are at least 1."""
    shifted_df = signals.shift_positive(
        stage(_load_signals(spark, data_dir).drop(*SIGNAL_COLUMNS))
    )
    return unpack_series(shifted_df, "series", "day", *add_suffix(SIGNAL_COLUMNS, "s"))


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each signal into trend, weekly seasonality and the residual used as model input."""
    component_exprs = (
        column
        for signal in ("count", "price")
        for column in (
            f"mean_{signal}_trend AS {signal}_trend",
            f"mean_{signal}_seasonal AS {signal}_seasonal",
            f"mean_{signal}_r",
        )
    )
    decomposed_df = signals.compute_residual_signals(Dataset(spark, data_dir).series)
    return unpack_series(decomposed_df, "series", "day", *component_exprs)


def preprocess_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all preprocessed variants of both signals for each series and day."""
    return unpack_series(signals.preprocess(Dataset(spark, data_dir).series).signals)


def complete_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second preprocessing output: the residuals, for rows where they are defined."""
    residuals = signals.compute_residual_signals(Dataset(spark, data_dir).series)
    return unpack_series(signals.complete_residuals(residuals))


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-row residual windows per series, each with the next row as its forecast target."""
    windows = with_forecast_targets(
        signals.build_residual_windows(Dataset(spark, data_dir).series)
    )
    columns = ("window_id", "start_day", "target_day", "x", "y[0] AS y")
    return unpack_series(windows, "series", *columns)


def clipped_channel_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's baseline level and dispersion per series, excluding its outliers."""
    return unpack_series(compute_clipped_baselines(Dataset(spark, data_dir).series))


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    signals_df = signals.compute_channel_signals(
        signals.zscore(Dataset(spark, data_dir).series)
    )
    return signals_df.selectExpr(
        "series", "day", *SIGNAL_COLUMNS, *add_suffix(SIGNAL_COLUMNS, "n")
    )
