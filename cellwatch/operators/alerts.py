"""Derive rankings, alerts, episodes and explanations from anomaly scores.

These operators expect *scored rows*: the rows of a scoring run where ``is_scored`` is true.
Rankings compare rounded values, so floating-point noise never breaks a tie between equal scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.layout import (
    ACCOUNT_COL,
    CELL_KEY,
    PANEL_PAIRS,
    PRICE_COL,
    RESIDUAL_COLUMNS,
    DimensionPair,
)
from cellwatch.operators.keys import series_sort_order
from cellwatch.operators.lookup import attach_cell_measures
from cellwatch.operators.pairs import explode_pairs
from cellwatch.operators.panel import SERIES_WINDOW_SPEC
from cellwatch.operators.ranking import (
    exact_percentile,
    rank_rows,
    top_k_per_group,
    top_k_rows,
)
from cellwatch.operators.scoring import SCORE_TOLERANCE
from cellwatch.runtime import stage

_SCORE_DECIMALS = 9
_DEVIATION_DECIMALS = 6


def get_top_k_per_day(scored_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest scores per day, ranked in ``day_rank``.

    Avoids shuffling all of a day's rows into a single partition.
    """
    sort_order = [
        F.round("mse_auto", _SCORE_DECIMALS).desc(),
        *series_sort_order(scored_df),
    ]
    return top_k_per_group(scored_df, ["day"], sort_order, k, "day_rank")


def get_top_k_by_measure(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the ``k`` series-days with the highest ``measure``, ranked in ``<measure>_rank``."""
    sort_order = [
        F.round(measure, _SCORE_DECIMALS).desc(),
        F.asc("day"),
        *series_sort_order(df),
    ]
    return top_k_rows(df, sort_order, k, f"{measure}_rank")


def get_top_residuals(residuals_df: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` series-days with the highest ``severity`` (maximum absolute residual)."""
    severity = F.greatest(*map(F.abs, RESIDUAL_COLUMNS))
    return get_top_k_by_measure(
        residuals_df.withColumn("severity", severity), "severity", k
    )


def flag_scores(scored_df: DataFrame, percentile: int = 99) -> DataFrame:
    """Add ``threshold``, the exact ``percentile`` of all scores, and ``is_flagged`` for rows above it.

    Rows tied with the threshold are not flagged. ``scored_df`` is scanned several times.
    """
    threshold = exact_percentile(scored_df, "mse_auto", ["series", "day"], percentile)
    return scored_df.withColumn("threshold", threshold).withColumn(
        "is_flagged", F.expr(f"mse_auto - threshold > {SCORE_TOLERANCE}D")
    )


def merge_alert_episodes(flagged_df: DataFrame) -> DataFrame:
    """Merge each series' alerts on consecutive calendar days into episodes with a peak score."""
    # Gaps and islands: within a run of consecutive days, the day minus its row number is constant.
    episode_key = F.expr(f"date_sub(day, row_number() OVER ({SERIES_WINDOW_SPEC}))")
    peak_expr = f"min(struct(-round(mse_auto, {_SCORE_DECIMALS}), day, mse_auto))"
    return (
        flagged_df.withColumn("run", episode_key)
        .groupBy("series", "run")
        .agg(
            F.expr("min(day) AS start_day"),
            F.expr("max(day) AS end_day"),
            F.expr("int(count(*)) AS n_days"),
            F.expr(f"{peak_expr}.day AS peak_day"),
            F.expr(f"{peak_expr}.mse_auto AS peak_mse"),
            F.expr("sum(mse_auto) AS total_mse"),
        )
        .drop("run")
    )


def with_top_contributing_cell(
    zscored_df: DataFrame, pairs: Sequence[DimensionPair] = PANEL_PAIRS
) -> DataFrame:
    """Add the cell whose count and price shares deviate most on each row of a z-scored panel.

    Adds the cell key, its ``count_z`` and ``price_z``, and ``deviation_share``, its fraction of the
    total squared deviation across the series' cells. Ties go to the first pair.
    """
    cell_structs = ", ".join(
        f"struct({pair_id} AS pair_id, series.{col_1} AS val_1, series.{col_2} AS val_2, "
        f"fs_{i}_n AS count_z, fp_{i}_n AS price_z)"
        for i, (pair_id, col_1, col_2) in enumerate(pairs)
    )
    deviation_expr = (
        "pow(coalesce(cell.count_z, 0D), 2) + pow(coalesce(cell.price_z, 0D), 2)"
    )
    total_expr = "aggregate(deviations, 0D, (a, b) -> a + b)"
    return (
        zscored_df.selectExpr("*", f"array({cell_structs}) AS cells")
        .selectExpr("*", f"transform(cells, cell -> {deviation_expr}) AS deviations")
        .selectExpr(
            "*",
            f"transform(deviations, d -> round(d, {_DEVIATION_DECIMALS})) AS rounded",
        )
        .selectExpr(
            "*", "int(array_position(rounded, array_max(rounded))) - 1 AS place"
        )
        .selectExpr("*", "cells[place] AS leader")
        .selectExpr(
            *zscored_df.columns,
            "leader.*",
            f"try_divide(deviations[place], {total_expr}) AS deviation_share",
        )
    )


def find_contributing_orders(
    scored_df: DataFrame,
    facts_df: DataFrame,
    k: int = 100,
    pairs: Sequence[DimensionPair] = PANEL_PAIRS,
) -> DataFrame:
    """Return the orders matching the day and top contributing cell of the ``k`` highest scores.

    ``scored_df`` must include the z-score columns. Each output row includes the cell key and that
    cell's highest score for the day.
    """
    top_k_df = with_top_contributing_cell(
        get_top_k_by_measure(scored_df, "mse_auto", k), pairs
    )
    # At most k rows, so broadcast them to filter the orders without a shuffle.
    cells_df = stage(
        top_k_df.groupBy(*CELL_KEY, "day").agg(F.max("mse_auto").alias("mse_auto"))
    )
    filtered_df = facts_df.join(F.broadcast(cells_df), "day", "semi")
    orders_df = explode_pairs(
        filtered_df, pairs, "day", "order_id", ACCOUNT_COL, PRICE_COL
    )
    return orders_df.join(F.broadcast(cells_df), [*CELL_KEY, "day"])


def summarize_risk_by_score_band(
    scored_df: DataFrame,
    daily_stats_df: DataFrame,
    pairs: Sequence[DimensionPair] = PANEL_PAIRS,
    bands: int = 10,
) -> DataFrame:
    """Compute the mean score and mean risk per equal-sized score band, numbered from 1 (lowest).

    A row's risk is the mean amount at risk per order, averaged over its cells that had orders that
    day. Rows with no such cell are excluded.
    """
    scores_df = scored_df.selectExpr("series", "series.*", "day", "mse_auto")
    risks_expr = f"array_compact(array({', '.join(f'cell_{pair.pair_id}[0]' for pair in pairs)}))"
    risk_df = (
        attach_cell_measures(
            scores_df, daily_stats_df, pairs, ["frisk_avg_pos"], daily=True
        )
        .selectExpr("series", "day", "mse_auto", f"{risks_expr} AS risks")
        .selectExpr(
            "*",
            "try_divide(aggregate(risks, 0D, (a, b) -> a + b), size(risks)) AS risk",
        )
        .drop("risks")
    )
    sort_order = [
        F.round("mse_auto", _SCORE_DECIMALS),
        "day",
        *series_sort_order(scored_df),
    ]
    return (
        rank_rows(stage(risk_df).dropna(subset="risk"), sort_order)
        .groupBy(F.expr(f"int(1 + {bands} * row_rank DIV n_ranked) AS band"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(mse_auto) AS mean_mse"),
            F.expr("avg(risk) AS mean_risk"),
        )
    )


def summarize_segments(flags_df: DataFrame) -> DataFrame:
    """Aggregate scores and alerts by month for every value of each key dimension."""
    # Pre-aggregate by series and month so that the distinct count of series becomes a plain count.
    monthly_df = flags_df.groupBy(
        "series", F.trunc("day", "month").alias("month_start")
    ).agg(
        F.expr("count(*) AS n_scored"),
        F.expr("count_if(is_flagged) AS n_flagged"),
        F.expr("sum(mse_auto) AS total_mse"),
        F.expr("max(mse_auto) AS max_mse"),
    )
    non_series_cols = [column for column in monthly_df.columns if column != "series"]
    return (
        monthly_df.select("series.*", *non_series_cols)
        .unpivot(non_series_cols, None, "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value", "month_start")
        .agg(
            F.expr("sum(n_scored) AS n_scored"),
            F.expr("count(*) AS n_series"),
            F.expr("sum(n_flagged) AS n_flagged"),
            F.expr("sum(total_mse) / sum(n_scored) AS mean_mse"),
            F.expr("max(max_mse) AS max_mse"),
        )
    )
