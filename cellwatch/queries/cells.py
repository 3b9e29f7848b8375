"""Cell-level and daily aggregate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.layout import ACCOUNT_COL, PANEL_PAIRS, PRICE_COL
from cellwatch.operators import cells
from cellwatch.operators.calendar import Calendar
from cellwatch.operators.dimensions import derive_dimensions
from cellwatch.operators.pairs import filter_pairs
from cellwatch.operators.risk import attach_risk
from cellwatch.operators.spikes import detect_share_spikes
from cellwatch.plans.generate import (
    store_cell_daily_stats,
    store_cell_stats,
    store_pairs,
)
from cellwatch.plans.generated import read_pair
from cellwatch.queries.common import Dataset
from cellwatch.runtime import stage

# Key columns for a panel cell and day, with the pair ID exposed as the channel number.
CHANNEL_CELL_DAY_COLUMNS = ("pair_id AS channel", "val_1", "val_2", "day")
SHARE_COLUMNS = (*CHANNEL_CELL_DAY_COLUMNS, "n_orders", "count_share", "price_share")


def attach_account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its account's risk amounts, split into negative and positive parts."""
    data = Dataset(spark, data_dir)
    return attach_risk(data.orders, data.risk).select(
        "order_id", ACCOUNT_COL, PRICE_COL, "matched", "risk", "risk_neg", "risk_pos"
    )


def build_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 13 statistics for every cell of the retained pairs."""
    data = Dataset(spark, data_dir)
    stats = cells.compute_cell_stats(*data.cell_inputs())
    return store_cell_stats(data.new_run("cell-stats"), lambda: stats)


def build_cell_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 13 statistics per day for every cell of the retained pairs."""
    data = Dataset(spark, data_dir)
    stats = cells.compute_cell_daily_stats(*data.cell_inputs())
    return store_cell_daily_stats(data.new_run("cell-daily-stats"), lambda: stats)


def read_pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write statistics for all retained pairs, then read back sales channel by delivery area."""
    data = Dataset(spark, data_dir)
    run = data.new_run("statistics").jointly()
    retained_pairs = filter_pairs(store_pairs(run, data.facts, data.dimensions))
    moments = stage(
        cells.merge_moments(
            cells.compute_order_moments(data.facts, data.accounts, retained_pairs)
        )
    )
    store_cell_daily_stats(run, lambda: cells.with_statistics(moments))
    store_cell_stats(
        run, lambda: cells.with_statistics(cells.merge_moments(moments, daily=False))
    )
    run.finish("pairs", "cell_stats", "cell_daily_stats")
    return read_pair(
        spark, run.target, "end_sales_context_sales_ch", "departement_livraison"
    )


def cell_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with at least one order for each cell of the retained pairs."""
    data = Dataset(spark, data_dir)
    return cells.compute_cell_active_days(data.facts, data.kept_pairs)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total order count and price metrics for each day."""
    return cells.daily_totals(derive_dimensions(Dataset(spark, data_dir).orders, {}))


def cell_daily_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each panel cell's share of the daily order count and price total."""
    facts = Dataset(spark, data_dir).facts
    shares = cells.with_shares(
        cells.compute_cell_volumes(facts, PANEL_PAIRS), cells.daily_totals(facts)
    )
    return shares.selectExpr(*SHARE_COLUMNS)


def cell_residual_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a panel cell had an unusually high share of orders."""
    volumes = stage(
        cells.compute_cell_volumes(Dataset(spark, data_dir).facts, PANEL_PAIRS)
    )
    shares = cells.with_shares(
        volumes, cells.compute_totals_from_volumes(volumes, PANEL_PAIRS[0])
    )
    return detect_share_spikes(shares, Calendar.of(volumes)).withColumnRenamed(
        "pair_id", "channel"
    )
