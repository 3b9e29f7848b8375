"""Queries that build series from raw orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.layout import (
    CHANNELS,
    PANEL_PAIRS,
    RATIOS,
    SERIES_KEY,
    STATISTIC_COLUMNS,
)
from cellwatch.operators import cells, series
from cellwatch.operators.keys import unpack_series
from cellwatch.operators.pairs import get_retained_dimensions
from cellwatch.operators.sketches import estimate_active_counts
from cellwatch.plans import generate
from cellwatch.plans.panel import PanelBuilder
from cellwatch.queries.common import Dataset, padded_dimension_columns
from cellwatch.runtime import new_shared_path, stage

_COVERAGE_COLUMNS = ("somme_bool", "somme_tot", "avg_steps", "avg_steps_percent")

# The 156 stored statistic columns, returned as one array per panel pair.
_PACKED_STATISTICS = tuple(
    f"array({', '.join(f'p{n}_{statistic}' for statistic in STATISTIC_COLUMNS)}) AS p{n}"
    for n in range(1, len(PANEL_PAIRS) + 1)
)


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full series generation job and return its shares, one row per retained pair."""
    data = Dataset(spark, data_dir)
    generated = generate.generate_series(
        data.spread_orders,
        data.risk,
        new_shared_path(spark, "series"),
        dimensions=data.dimensions,
    )
    key_exprs = padded_dimension_columns(data.dimensions, generated.keys)
    return generated.long_shares().selectExpr(
        "day", *key_exprs, "pair_id", "c_tot", "p_sum", "p_avg", "p_max"
    )


def build_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series of the retained pairs with the number of days its cells had orders."""
    data = Dataset(spark, data_dir)
    retained_pairs = data.kept_pairs
    active_days = stage(cells.compute_cell_active_days(data.facts, retained_pairs))
    key_columns = get_retained_dimensions(data.dimensions, retained_pairs)
    stored_df = generate.store_series(
        data.new_run("coverage"),
        data.facts,
        key_columns,
        lambda series_df: series.compute_series_coverage(
            series_df, active_days, retained_pairs
        ),
    )
    active_days_expr = f"CAST(array({', '.join(f'st_{n}' for n in range(len(retained_pairs)))}) AS array<int>) AS st"
    return stored_df.selectExpr(
        *padded_dimension_columns(data.dimensions, key_columns),
        active_days_expr,
        *_COVERAGE_COLUMNS,
    )


def coverage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of coverage across all series."""
    data = Dataset(spark, data_dir)
    retained_pairs = data.kept_pairs
    series_df = series.distinct_series(
        data.facts, get_retained_dimensions(data.dimensions, retained_pairs)
    )
    coverage = series.compute_series_coverage(
        series_df,
        stage(cells.compute_cell_active_days(data.facts, retained_pairs)),
        retained_pairs,
    )
    return series.compute_coverage_histogram(
        stage(coverage.select("avg_steps_percent"))
    )


def widen_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series with the overall statistics of its twelve panel cells."""
    data = Dataset(spark, data_dir)
    stats = stage(cells.compute_cell_stats(data.facts, data.accounts, PANEL_PAIRS))
    stored_df = generate.store_series(
        data.new_run("wide-series"),
        data.facts,
        SERIES_KEY,
        lambda series_df: series.widen_stats(series_df, stats, PANEL_PAIRS),
    )
    return stored_df.selectExpr(*SERIES_KEY, *_PACKED_STATISTICS)


def widen_series_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each observed series day with the daily statistics of its twelve panel cells."""
    data = Dataset(spark, data_dir)
    stats = data.panel_daily_stats(*STATISTIC_COLUMNS)
    run = data.new_run("wide-series-days")
    observed_days = generate.store_observed_days(run, data.facts, SERIES_KEY)
    stored_df = generate.store_series_days(run, observed_days, stats, PANEL_PAIRS)
    return stored_df.selectExpr(*SERIES_KEY, "day", *_PACKED_STATISTICS)


def normalize_daily_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each observed series day with its panel cells' measures normalized by daily totals."""
    data = Dataset(spark, data_dir)
    series_days = series.distinct_series_days(data.facts, SERIES_KEY)
    stats = data.panel_daily_stats(*RATIOS.values())
    wide_df = series.widen_daily_stats(series_days, stats, PANEL_PAIRS)
    totals = cells.daily_totals(data.facts)
    return generate.store_shares(
        data.new_run("shares"), totals, SERIES_KEY, wide_df, PANEL_PAIRS
    )


def build_dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model jobs' input: a gap-filled daily panel of the top 200 series by coverage."""
    data = Dataset(spark, data_dir)
    panel = PanelBuilder(data.new_run("panel"), data.spread_orders).load()
    return unpack_series(panel, "series", "day", "somme_bool", *CHANNELS)


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts of active series and accounts over a trailing 30-day window."""
    return estimate_active_counts(Dataset(spark, data_dir).facts)
