"""Model-free detection of days on which a cell has an unusually high share of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellwatch.layout import CELL_KEY
from cellwatch.operators.calendar import Calendar
from cellwatch.operators.keys import pack_series
from cellwatch.operators.panel import SERIES_WINDOW_SPEC, FULL_SERIES_WINDOW_SPEC
from cellwatch.operators.signals import compute_seasonal_residuals, zscore


def detect_share_spikes(
    shares: DataFrame, calendar: Calendar, threshold: float = 4.0, min_orders: int = 3
) -> DataFrame:
    """Return cell days with at least ``min_orders`` orders and a ``residual`` above ``threshold``.

    The residual is computed from the standardized order share. Each non-null cell is treated as a
    series over the whole ``calendar``, with a share of 0 on days without orders.
    """
    cells = pack_series(shares.dropna(subset=list(CELL_KEY)), CELL_KEY)
    # Fill date gaps by exploding each row up to the next one, which avoids a calendar join.
    intervals = (
        cells.selectExpr(
            "*",
            f"lag(day) OVER ({SERIES_WINDOW_SPEC}) AS previous",
            f"lead(day) OVER ({SERIES_WINDOW_SPEC}) AS next",
            f"max(n_orders) OVER ({FULL_SERIES_WINDOW_SPEC}) AS busiest",
        )
        .where(f"busiest >= {min_orders}")
        .withColumns(calendar._asdict())
    )
    date_range_expr = (
        "sequence(nvl2(previous, day, first_day), coalesce(next - 1, last_day))"
    )
    dense = intervals.selectExpr(
        "*", f"explode({date_range_expr}) AS each_day"
    ).selectExpr(
        "series",
        "each_day AS day",
        "IF(each_day = day, n_orders, 0) AS n_orders",
        "IF(each_day = day, count_share, 0D) AS count_share",
    )
    return (
        compute_seasonal_residuals(zscore(dense, ["count_share"]), ["count_share"])
        .where(f"count_share_r > {threshold} AND n_orders >= {min_orders}")
        .selectExpr(
            "series.*", "day", "n_orders", "count_share", "count_share_r AS residual"
        )
    )
