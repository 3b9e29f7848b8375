"""Build series and enrich them with cell-level measures.

Series measures are not aggregated from the series' own orders. They are looked up from the coarser
cells it belongs to, one per dimension pair. A cell with a null key never matches and defaults to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import safe_ratio
from cellwatch.layout import (
    HISTORY_DAYS,
    RATIOS,
    STATISTIC_COLUMNS,
    TOP_SERIES,
    DimensionPair,
)
from cellwatch.operators.calendar import Calendar
from cellwatch.operators.keys import series_sort_order
from cellwatch.operators.lookup import attach_cell_measures
from cellwatch.operators.pairs import explode_pairs
from cellwatch.operators.ranking import top_k_rows

_BIN_EDGE_TOLERANCE = 1e-12


def distinct_series(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct key combinations, including those with nulls."""
    return facts.select(*keys).distinct()


def distinct_series_days(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of keys and day, including those with nulls."""
    return facts.select(*keys, "day").distinct()


def attach_active_days(
    series: DataFrame, active_days: DataFrame, pairs: Sequence[DimensionPair]
) -> DataFrame:
    """Add ``st_<n>`` (0-based), the active day count of the series' cell in the n-th pair."""
    enriched = attach_cell_measures(series, active_days, pairs, ["active_days"])
    return enriched.selectExpr(*series.columns, *_active_day_exprs(pairs, 0))


def _active_day_exprs(pairs: Sequence[DimensionPair], index: int) -> list[str]:
    return [
        f"int(nvl(cell_{pair.pair_id}[{index}], 0)) AS st_{n}"
        for n, pair in enumerate(pairs)
    ]


def compute_series_coverage(
    series: DataFrame,
    active_days: DataFrame,
    pairs: Sequence[DimensionPair],
    n_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compute how many of each series' cells are active, and for what fraction of ``n_days``.

    Adds each cell's active days ``st_<n>`` and flag ``bst_<n>``, their sums ``somme_tot`` and
    ``somme_bool``, the days per active cell ``avg_steps``, and the fraction ``avg_steps_percent``.
    The last two are null for a series without an active cell.
    """
    return _with_coverage(
        attach_active_days(series, active_days, pairs), len(pairs), n_days
    )


def _with_coverage(series: DataFrame, n_pairs: int, n_days: int) -> DataFrame:
    day_cols = [f"st_{n}" for n in range(n_pairs)]
    flag_cols = [f"bst_{n}" for n in range(n_pairs)]
    return (
        series.selectExpr(
            "*",
            *(
                f"int({count} > 0) AS {flag}"
                for count, flag in zip(day_cols, flag_cols)
            ),
        )
        .selectExpr(
            "*",
            f"{' + '.join(['0', *flag_cols])} AS somme_bool",
            f"{' + '.join(['0L', *day_cols])} AS somme_tot",
        )
        .withColumn("avg_steps", safe_ratio("somme_tot", "somme_bool"))
        .withColumn("avg_steps_percent", F.col("avg_steps") / n_days)
    )


def compute_coverage_histogram(series: DataFrame, bins: int = 100) -> DataFrame:
    """Count the series in ``bins`` equal-width bins between the minimum and maximum coverage.

    Empty bins are included. The last bin includes its upper edge, and contains all series if their
    coverages are equal. Scans ``series`` twice.
    """
    values = series.selectExpr("avg_steps_percent AS value").dropna()
    bounds = values.selectExpr("struct(min(value) AS low, max(value) AS high)").scalar()
    position = (
        f"try_divide((value - low + {_BIN_EDGE_TOLERANCE}D) * {bins}, high - low)"
    )
    edge_template = "low + (high - low) * {} / " + str(bins)
    return (
        values.withColumn("bounds", bounds)
        .selectExpr("value", "bounds.*")
        .groupBy(
            "low", "high", F.expr(f"int(least(floor({position}) + 1, {bins})) AS bin")
        )
        .count()
        .groupBy("low", "high")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .selectExpr(
            "bin",
            f"{edge_template.format('(bin - 1)')} AS lo",
            f"IF(bin = {bins}, high, {edge_template.format('bin')}) AS hi",
            "coalesce(counts[bin], 0) AS n_series",
        )
    )


def select_top_series(catalog: DataFrame, k: int = TOP_SERIES) -> DataFrame:
    """Return the top ``k`` packed series by coverage, ranked in ``coverage_rank``."""
    sort_order = [F.desc_nulls_last("avg_steps_percent"), *series_sort_order(catalog)]
    return top_k_rows(catalog, sort_order, k, "coverage_rank")


def widen_stats(
    series: DataFrame,
    stats: DataFrame,
    pairs: Sequence[DimensionPair],
    daily: bool = False,
) -> DataFrame:
    """Add the statistics of the series' cell in the n-th pair as ``p<n>_<statistic>`` (1-based).

    ``stats`` may contain any subset of ``STATISTIC_COLUMNS`` and is scanned twice. Statistics
    default to 0 when no cell matches. A null statistic of a matching cell stays null.
    """
    stat_cols = [
        statistic for statistic in STATISTIC_COLUMNS if statistic in stats.columns
    ]
    enriched = attach_cell_measures(series, stats, pairs, stat_cols, daily)
    return enriched.selectExpr(*series.columns, *_statistic_exprs(pairs, stat_cols))


def _statistic_exprs(
    pairs: Sequence[DimensionPair], statistics: Sequence[str]
) -> list[str]:
    return [
        f"IF(cell_{pair.pair_id} IS NULL, 0D, cell_{pair.pair_id}[{index}]) AS p{n}_{statistic}"
        for n, pair in enumerate(pairs, 1)
        for index, statistic in enumerate(statistics)
    ]


def attach_coverage_and_stats(
    series: DataFrame,
    cells: DataFrame,
    pairs: Sequence[DimensionPair],
    n_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Add the columns of ``compute_series_coverage`` and ``widen_stats`` in a single lookup.

    ``cells`` must contain both the statistics and ``active_days``.
    """
    enriched = attach_cell_measures(
        series, cells, pairs, [*STATISTIC_COLUMNS, "active_days"]
    )
    with_days = enriched.selectExpr(
        "*", *_active_day_exprs(pairs, len(STATISTIC_COLUMNS))
    )
    with_coverage = _with_coverage(with_days, len(pairs), n_days)
    coverage_cols = with_coverage.columns[len(enriched.columns) :]
    return with_coverage.selectExpr(
        *series.columns, *coverage_cols, *_statistic_exprs(pairs, STATISTIC_COLUMNS)
    )


def widen_daily_stats(
    series_days: DataFrame, daily_stats: DataFrame, pairs: Sequence[DimensionPair]
) -> DataFrame:
    """Apply ``widen_stats`` with daily statistics. Rows with a null day never match."""
    return widen_stats(series_days, daily_stats, pairs, daily=True)


def ratio_columns(n_pairs: int) -> list[str]:
    """Return the names of the columns added by ``normalize_by_daily_totals``."""
    return [f"{ratio}_{n}" for ratio in RATIOS for n in range(n_pairs)]


def normalize_by_daily_totals(
    wide_stats: DataFrame, totals: DataFrame, n_pairs: int
) -> DataFrame:
    """Divide wide daily statistics by the daily totals, adding ``<ratio>_<n>`` (0-based).

    A ratio is null if the day or either operand is null, or if the divisor is 0.
    """
    # Safe to broadcast: one row per calendar day, regardless of order volume.
    daily_totals = F.broadcast(totals.select("day", *RATIOS.values()))
    ratio_exprs = (
        f"try_divide(p{n + 1}_{statistic}, {statistic}) AS {ratio}_{n}"
        for ratio, statistic in RATIOS.items()
        for n in range(n_pairs)
    )
    return wide_stats.join(daily_totals, "day", "left").selectExpr(
        *wide_stats.columns, *ratio_exprs
    )


def build_panel(
    series: DataFrame,
    shares: DataFrame,
    pairs: Sequence[DimensionPair],
    calendar: Calendar,
) -> DataFrame:
    """Build a dense panel of share channels, with one row per packed series and ``calendar`` day.

    ``fs_<n>`` and ``fp_<n>`` are the count and price share of the series' cell in the n-th pair,
    or 0 if that cell had no orders or has a null key. Scans ``series`` twice.
    """
    series_cols = series.columns
    date_spine = series.withColumn("day", F.explode(F.sequence(*calendar)))
    daily_shares = (
        explode_pairs(series.select("*", "series.*"), pairs, *series_cols)
        .join(shares, ["pair_id", "val_1", "val_2"])
        .select(*series_cols, "day", "pair_id", "count_share", "price_share")
    )
    channel_exprs = (
        F.expr(f"max(IF(pair_id = {pair.pair_id}, {share}, NULL)) AS {prefix}_{n}")
        for prefix, share in (("fs", "count_share"), ("fp", "price_share"))
        for n, pair in enumerate(pairs)
    )
    return (
        daily_shares.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*series_cols, "day")
        .agg(*channel_exprs)
        .selectExpr(
            *series_cols,
            "day",
            *(f"coalesce(fs_{n}, 0D) AS fs_{n}" for n in range(len(pairs))),
            *(f"IF(fs_{n} IS NULL, 0D, fp_{n}) AS fp_{n}" for n in range(len(pairs))),
        )
    )
