"""Load the panel of daily shares as clean, ordered time series.

Rows are deduplicated with partial aggregation before any window function runs. Each series then has
at most one row per calendar day, which bounds the size of every per-series window and group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import finite
from cellwatch.layout import CHANNELS, SERIES_KEY, WINDOW_LENGTH
from cellwatch.operators.keys import normalize_keys, pack_series
from cellwatch.operators.series import select_top_series

# These window specs share the same partitioning and sort order. Summing in day order makes
# floating-point results independent of how the input is partitioned.
SERIES_WINDOW_SPEC = "PARTITION BY series ORDER BY day"
FULL_SERIES_WINDOW_SPEC = (
    f"{SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)

_MAX_BROADCAST_SERIES = 100_000


def deduplicate_catalog(
    catalog: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return one row per packed series with its max ``somme_bool`` and ``avg_steps_percent``."""
    return (
        pack_series(normalize_keys(catalog, keys), keys)
        .groupBy("series")
        .agg(
            F.max("somme_bool").alias("somme_bool"),
            F.max(finite("avg_steps_percent")).alias("avg_steps_percent"),
        )
    )


def with_series_and_day(
    panel: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Derive the packed ``series`` and ``day`` columns of a raw panel, dropping null dates."""
    dated_rows = panel.withColumnRenamed("recorded_date", "day").where(
        "day IS NOT NULL"
    )
    return pack_series(normalize_keys(dated_rows, keys), keys)


def deduplicate_series_days(
    df: DataFrame, channels: Sequence[str] = CHANNELS, also_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by series and day, keeping the maximum finite value of each channel."""
    return (
        df.withColumns({channel: finite(channel) for channel in channels})
        .groupBy("series", "day", *also_by)
        .agg(*(F.expr(f"max({channel}) AS {channel}") for channel in channels))
    )


def clean_panel(panel: DataFrame) -> DataFrame:
    """Normalize and deduplicate a raw panel to one row per packed series and day."""
    return deduplicate_series_days(with_series_and_day(panel))


def filter_dates(
    df: DataFrame,
    start: dt.date | Column | None = None,
    end: dt.date | Column | None = None,
) -> DataFrame:
    """Filter to days between ``start`` and ``end``. Both bounds are inclusive and optional."""
    if start is not None:
        df = df.where(F.col("day") >= start)
    return df if end is None else df.where(F.col("day") <= end)


def select_series(
    panel: DataFrame, catalog: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Filter the panel to the series in the catalog and add their ``somme_bool``.

    The catalog is broadcast if ``at_most``, an upper bound on its series count, is small enough.
    Otherwise the join shuffles by series, which downstream windows require anyway. The strategy is
    hinted because size estimates can make a well-compressed panel look smaller than its catalog.
    """
    should_broadcast = at_most is not None and at_most <= _MAX_BROADCAST_SERIES
    build_side = catalog.select("series", "somme_bool").hint(
        "broadcast" if should_broadcast else "shuffle_hash"
    )
    return panel.join(build_side, "series")


def repartition_by_series(panel: DataFrame, n_series: int) -> DataFrame:
    """Repartition a panel with a known number of series for per-series processing.

    That processing costs far more per byte than adaptive query execution assumes, so it would
    otherwise coalesce a few hundred series into a single partition.
    """
    n_partitions = min(n_series, panel.sparkSession.sparkContext.defaultParallelism)
    return panel.repartition(max(n_partitions, 1), "series")


def with_row_position(panel: DataFrame) -> DataFrame:
    """Add ``pos``, the zero-based row number within each series, ordered by day."""
    return panel.withColumn(
        "pos", F.expr(f"row_number() OVER ({SERIES_WINDOW_SPEC}) - 1")
    )


def load_series(
    panel: DataFrame,
    catalog: DataFrame,
    k: int | None = None,
    start: dt.date | Column | None = None,
    end: dt.date | Column | None = None,
) -> DataFrame:
    """Load clean rows in a date range for all catalog series, or for the top ``k`` by coverage."""
    series = deduplicate_catalog(catalog)
    rows = filter_dates(with_series_and_day(panel), start, end)
    if k is None:
        return select_series(deduplicate_series_days(rows), series)
    selected_rows = select_series(rows, select_top_series(series, k), at_most=k)
    return repartition_by_series(
        deduplicate_series_days(selected_rows, also_by=["somme_bool"]), k
    )


def compute_panel_shape(
    panel: DataFrame, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Return one row with the panel's row, series, day and window counts, and ``is_dense``."""
    group_sizes = panel.groupingSets([["series"], ["day"]], "series", "day").agg(
        F.expr("grouping(day) = 1 AS is_series"), F.expr("count(*) AS size")
    )
    return group_sizes.selectExpr(
        "coalesce(sum(size) FILTER (WHERE is_series), 0) AS n_rows",
        "count_if(is_series) AS n_series",
        "count_if(NOT is_series) AS n_days",
        f"coalesce(sum((size - 1) DIV {window_length}) FILTER (WHERE is_series), 0) AS n_windows",
    ).selectExpr("*", "n_rows = n_series * n_days AS is_dense")
