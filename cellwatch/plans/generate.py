"""Series generation job: builds pairs, statistics and daily shares from orders and account risk."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cellwatch.layout import (
    ACCOUNT_COL,
    CELL_KEY,
    HISTORY_DAYS,
    MAX_CARDINALITY,
    DimensionPair,
)
from cellwatch.operators import cells, series
from cellwatch.operators.audits import audit_duplicate_keys
from cellwatch.operators.cardinality import compute_pair_cardinalities
from cellwatch.operators.dimensions import (
    Dimensions,
    derive_dimensions,
    get_order_dimensions,
)
from cellwatch.operators.pairs import (
    get_clustering_columns,
    get_dropped_dimensions,
    filter_pairs,
    rank_pairs,
    get_retained_dimensions,
)
from cellwatch.operators.risk import summarize_accounts
from cellwatch.plans.generated import GeneratedSeries
from cellwatch.plans.runs import AtomicRun, Run
from cellwatch.runtime import (
    run_concurrently,
    session_setting,
    repartition_small_scan,
    stage,
)
from cellwatch.sources.months import MONTH_COLUMN, concurrent_month_writers, with_month
from cellwatch.sources.schemas import (
    CELL_DAILY_STATS_SCHEMA,
    CELL_STATS_SCHEMA,
    ORDERS_SCHEMA,
    RISK_SCHEMA,
    check_schema,
)

log = logging.getLogger(__name__)

TABLES = (
    "pairs",
    "series",
    "series_days",
    "shares",
    "cell_stats",
    "cell_daily_stats",
    "cell_moments",
    "daily_totals",
    "repeated_risk_accounts",
)

_SERIES_DESCRIPTION = "Series, with the measures of the cells they lie in"
_SERIES_DAYS_DESCRIPTION = (
    "Observed series days, with that day's statistics of the series' cells"
)

# Above this many columns, whole-stage codegen runs the divisions slower than many small methods do.
_MAX_FUSED_COLUMNS = 40


def generate_series(
    orders: DataFrame,
    risk: DataFrame,
    target: str,
    *,
    dimensions: Dimensions | None = None,
    max_cardinality: int = MAX_CARDINALITY,
    n_days: int = HISTORY_DAYS,
    run_name: str | None = None,
    namespace: str | None = None,
    should_stop: Callable[[str], bool] | None = None,
    accounts: DataFrame | None = None,
) -> GeneratedSeries:
    """Build all ``TABLES`` under ``target`` and publish them atomically once all are written.

    Until then, readers see the last completed run. If ``namespace`` is set, the tables are also
    registered there by name. ``should_stop`` is called before each table and can abort the run with
    ``RunStoppedError``. Rerun with the same ``run_name`` to resume after any interruption.
    ``accounts`` is an optional materialized summary of ``risk``, e.g. from ``AccountBuckets``.
    """
    check_schema(orders, ORDERS_SCHEMA)
    check_schema(risk, RISK_SCHEMA)
    dimensions = get_order_dimensions() if dimensions is None else dimensions
    dimension_names = list(dimensions)
    if len(dimension_names) < 2:
        raise ValueError(
            "series are built from pairs, so at least two dimensions are needed"
        )
    settings = (dimensions, max_cardinality, n_days)
    run = AtomicRun(
        orders.sparkSession, target, run_name, settings, namespace, should_stop
    )
    facts = derive_dimensions(orders, dimensions)

    ranked_pairs, totals, _ = run_concurrently(
        run.spark,
        lambda: store_pairs(run, facts, dimension_names, max_cardinality),
        lambda: run.store(
            "daily_totals", "Each day's measures", lambda: cells.daily_totals(facts)
        ),
        lambda: _report_duplicate_accounts(run, risk),
    )
    pairs = filter_pairs(ranked_pairs, max_cardinality)
    keys = get_retained_dimensions(dimension_names, pairs)
    log.info(
        "%d pairs kept; dimensions dropped: %s",
        len(pairs),
        get_dropped_dimensions(dimension_names, pairs),
    )

    moments, observed_days = run_concurrently(
        run.spark,
        lambda: _store_moments(run, facts, risk, accounts, pairs),
        lambda: store_observed_days(run, facts, keys),
    )

    def store_daily_tables() -> None:
        daily_stats = store_cell_daily_stats(
            run, lambda: cells.with_statistics(moments)
        )
        store_shares(
            run,
            totals,
            keys,
            store_series_days(run, observed_days, daily_stats, pairs),
            pairs,
        )

    def store_overall_tables() -> None:
        overall_moments = cells.merge_moments(moments, daily=False)
        stats = store_cell_stats(run, lambda: cells.with_statistics(overall_moments))
        stats_with_active_days = stats.join(
            cells.count_active_days(moments), list(CELL_KEY)
        )
        run.store(
            "series",
            _SERIES_DESCRIPTION,
            lambda: series.attach_coverage_and_stats(
                _stage_distinct_series(observed_days, keys, pairs),
                stage(stats_with_active_days),
                pairs,
                n_days,
            ),
            wide=True,
        )

    run_concurrently(run.spark, store_daily_tables, store_overall_tables)
    return GeneratedSeries(run.finish(*TABLES))


def store_pairs(
    run: Run,
    facts: DataFrame,
    dimension_names: Collection[str],
    max_cardinality: int = MAX_CARDINALITY,
) -> DataFrame:
    """Write every pair with its cardinality, then overwrite the table with the ranked pairs."""
    description = "Pairs of dimensions with their numbers of cells"
    cardinalities = run.store(
        "pairs",
        description,
        lambda: compute_pair_cardinalities(facts, dimension_names),
        key=["col_1", "col_2"],
    )
    return run.store(
        "pairs", description, lambda: rank_pairs(cardinalities, max_cardinality), step=1
    )


def store_cell_stats(run: Run, build: Callable[[], DataFrame]) -> DataFrame:
    """Write the cell statistics for all pairs, enforcing the schema and key uniqueness."""
    return run.store(
        "cell_stats",
        "Volume, price and risk statistics of every cell",
        build,
        key=CELL_KEY,
        schema=CELL_STATS_SCHEMA,
    )


def store_cell_daily_stats(run: Run, build: Callable[[], DataFrame]) -> DataFrame:
    """Like ``store_cell_stats``, but daily. Months are clustered by pair for ``select_pair``."""
    return run.store(
        "cell_daily_stats",
        "Volume, price and risk statistics of every cell and day",
        lambda: with_month(build()).sortWithinPartitions(MONTH_COLUMN, "pair_id"),
        key=[*CELL_KEY, "day"],
        schema=StructType(
            [*CELL_DAILY_STATS_SCHEMA, StructField(MONTH_COLUMN, DateType())]
        ),
        folder_by=MONTH_COLUMN,
    ).drop(MONTH_COLUMN)


def store_series(
    run: Run,
    facts: DataFrame,
    keys: Sequence[str],
    *transforms: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write the distinct series, then overwrite the table after each transform adds its columns."""
    description = _SERIES_DESCRIPTION
    if keys:
        series_df = run.store(
            "series", description, lambda: series.distinct_series(facts, keys)
        )
        series_df = repartition_small_scan(series_df, F.struct(*keys))
    else:
        # With no retained pairs there are no series, and no columns to write yet.
        series_df = facts.select().where("false")
    for step, transform in enumerate(transforms, 1):
        series_df = run.store(
            "series", description, partial(transform, series_df), step=step
        )
    return series_df


def store_observed_days(run: Run, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write the series days that have orders, enforcing key uniqueness."""
    observed_days = series.distinct_series_days(
        facts if keys else facts.where("false"), keys
    )
    return run.store(
        "series_days",
        _SERIES_DAYS_DESCRIPTION,
        lambda: observed_days,
        key=["day", *keys],
    )


def store_series_days(
    run: Run,
    observed_days: DataFrame,
    daily_stats: DataFrame,
    pairs: Sequence[DimensionPair],
) -> DataFrame:
    """Overwrite the series days table with ``observed_days`` joined to the daily statistics."""

    def build_wide_stats() -> DataFrame:
        return with_month(series.widen_daily_stats(observed_days, daily_stats, pairs))

    with concurrent_month_writers(run.spark):
        stored_df = run.store(
            "series_days",
            _SERIES_DAYS_DESCRIPTION,
            build_wide_stats,
            step=1,
            folder_by=MONTH_COLUMN,
            wide=True,
        )
    return stored_df.drop(MONTH_COLUMN)


def store_shares(
    run: Run,
    totals: DataFrame,
    keys: Sequence[str],
    wide_stats: DataFrame,
    pairs: Sequence[DimensionPair],
) -> DataFrame:
    """Write the wide daily statistics normalized by the daily totals."""

    def build_shares() -> DataFrame:
        ratios = series.normalize_by_daily_totals(wide_stats, totals, len(pairs))
        return with_month(
            ratios.selectExpr(*keys, "day", *series.ratio_columns(len(pairs)))
        )

    description = "Each series' cell measures relative to the whole day"
    with (
        concurrent_month_writers(run.spark),
        session_setting(run.spark, "spark.sql.codegen.maxFields", _MAX_FUSED_COLUMNS),
    ):
        return run.store(
            "shares", description, build_shares, folder_by=MONTH_COLUMN, wide=True
        ).drop(MONTH_COLUMN)


def _store_moments(
    run: Run,
    facts: DataFrame,
    risk: DataFrame,
    accounts: DataFrame | None,
    pairs: Sequence[DimensionPair],
) -> DataFrame:
    def build_moments() -> DataFrame:
        account_summary = (
            stage(summarize_accounts(risk)) if accounts is None else accounts
        )
        return cells.merge_moments(
            cells.compute_order_moments(facts, account_summary, pairs)
        )

    description = (
        "Mergeable sums per cell and day, from which both statistics tables are derived"
    )
    return run.store("cell_moments", description, build_moments)


def _stage_distinct_series(
    observed_days: DataFrame, keys: Sequence[str], pairs: Sequence[DimensionPair]
) -> DataFrame:
    if not keys:
        return observed_days.select()
    series_df = series.distinct_series(observed_days, keys).sortWithinPartitions(
        *get_clustering_columns(pairs)
    )
    return repartition_small_scan(stage(series_df), F.struct(*keys))


def _report_duplicate_accounts(run: Run, risk: DataFrame) -> None:
    duplicates = run.store(
        "repeated_risk_accounts",
        "Accounts with several risk rows; their orders count once per row in cell statistics",
        lambda: audit_duplicate_keys(risk.dropna(subset=ACCOUNT_COL), [ACCOUNT_COL]),
    )
    if count := duplicates.count():
        log.warning(
            "%d accounts repeat; see %s", count, run.path("repeated_risk_accounts")
        )
