"""Data quality checks that validate the jobs' assumptions about their inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import fingerprint
from cellwatch.layout import COUNT_CHANNELS, PRICE_COL
from cellwatch.operators.keys import find_duplicate_keys
from cellwatch.operators.panel import SERIES_WINDOW_SPEC


def audit_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with ``n_rows`` and whether their rows differ (``is_conflict``).

    Rows are compared by a 64-bit fingerprint, so only keys and two numbers are shuffled.
    """
    content_hash = fingerprint([column for column in df.columns if column not in keys])
    return find_duplicate_keys(
        df.select(*keys, content_hash.alias("content")),
        keys,
        F.expr("min(content) <> max(content) AS is_conflict"),
    )


def audit_risk_fanout(facts: DataFrame) -> DataFrame:
    """Report, per day, the unmatched orders and the rows and price added by risk join fan-out.

    ``facts`` must already be joined with the account summaries.
    """
    return facts.groupBy("day").agg(
        F.expr("count(*) AS n_orders"),
        F.expr("count_if(matches IS NULL) AS n_unmatched"),
        F.expr("count_if(matches > 1) AS n_multiplied"),
        F.expr("coalesce(sum(matches - 1), 0) AS extra_rows"),
        F.expr(f"coalesce(sum((matches - 1) * {PRICE_COL}), 0) AS extra_price"),
    )


def find_panel_gaps(panel: DataFrame) -> DataFrame:
    """Find the ranges of missing days in each series, within the date range of the whole panel.

    ``kind`` is ``leading``, ``inner`` or ``trailing``. Scans ``panel`` twice.
    """
    date_range = panel.selectExpr(
        "struct(min(day) AS first_day, max(day) AS last_day)"
    ).scalar()
    gap_before = "coalesce(previous + 1, span.first_day), day - 1, nvl2(previous, 'inner', 'leading')"
    gap_after = "day + 1, IF(is_last, span.last_day, NULL), 'trailing'"
    return (
        panel.selectExpr(
            "series",
            "day",
            f"lag(day) OVER ({SERIES_WINDOW_SPEC}) AS previous",
            f"lead(day) OVER ({SERIES_WINDOW_SPEC}) IS NULL AS is_last",
        )
        .withColumn("span", date_range)
        .selectExpr(
            "series",
            f"stack(2, {gap_before}, {gap_after}) AS (gap_start, gap_end, kind)",
        )
        .where("gap_start <= gap_end")
        .selectExpr(
            "series",
            "gap_start",
            "gap_end",
            "datediff(gap_end, gap_start) + 1 AS n_days",
            "kind",
        )
    )


def reconcile_catalog(
    panel: DataFrame, catalog: DataFrame, channels: Sequence[str] = COUNT_CHANNELS
) -> DataFrame:
    """Reconcile the cleaned panel with the merged catalog, assigning each series a ``status``."""
    active_count_expr = " + ".join(
        f"int(count_if({channel} <> 0) > 0)" for channel in channels
    )
    panel_stats = panel.groupBy("series").agg(
        F.expr("int(count(*)) AS n_days"),
        F.expr(f"{active_count_expr} AS active_channels"),
    )
    status = (
        F.when(F.isnull("is_listed"), "not_in_catalog")
        .when(F.expr("n_days = 0"), "not_in_panel")
        .when(F.expr("somme_bool <=> active_channels"), "ok")
        .otherwise("divisor_differs")
    )
    return (
        catalog.selectExpr("series", "somme_bool", "true AS is_listed")
        .join(panel_stats, "series", "full")
        .fillna(0, ["n_days", "active_channels"])
        .withColumn("status", status)
        .drop("is_listed")
    )
