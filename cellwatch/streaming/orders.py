"""Streaming jobs that incrementally maintain tables from a stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwatch.layout import ACCOUNT_COL, MAX_CARDINALITY, PRICE_COL, SERIES_KEY
from cellwatch.operators.cardinality import find_first_seen_updates, compute_pair_growth
from cellwatch.operators.cells import daily_totals
from cellwatch.operators.dimensions import (
    Dimensions,
    derive_dimensions,
    get_order_dimensions,
)
from cellwatch.operators.pairs import enumerate_pairs, explode_pairs
from cellwatch.operators.risk import summarize_accounts
from cellwatch.plans import incremental
from cellwatch.runtime import repartition_small_scan, stage
from cellwatch.sources.batches import Batch
from cellwatch.sources.changes import upsert_changes
from cellwatch.sources.schemas import ORDERS_SCHEMA, RISK_SCHEMA, check_schema
from cellwatch.streaming.runner import start, open_streaming_table


def maintain_daily_totals(
    orders: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``daily_totals`` table. The state store holds one row per day."""
    table = open_streaming_table(
        orders.sparkSession, target, "daily_totals", "Measures of every day"
    )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        table.upsert(updates, ["day"], batch)

    return start(
        daily_totals(_build_facts(orders)),
        table,
        process_batch,
        interval,
        state_partitions=4,
    )


def maintain_series_registry(
    orders: DataFrame,
    target: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Incrementally update the ``series_registry`` table.

    The state store holds each series with its set of days. A micro-batch writes only new and
    changed series (see ``upsert_changes``). ``state_partitions`` defaults to the number of shuffle
    partitions and cannot be changed after the first run.
    """
    table = open_streaming_table(
        orders.sparkSession, target, "series_registry", "When each series was active"
    )
    registry = (
        _build_facts(orders)
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("count(*) AS n_orders"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("size(collect_set(day)) AS n_days"),
            F.expr("min(loaded_at) AS first_loaded_at"),
        )
    )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        upsert_changes(table, updates, SERIES_KEY, batch)

    return start(registry, table, process_batch, interval, state_partitions)


def maintain_cell_stats(
    orders: DataFrame, risk: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``cell_daily_stats`` table.

    Uses a snapshot of ``risk`` taken when the stream starts.
    """
    table = open_streaming_table(
        orders.sparkSession,
        target,
        "cell_daily_stats",
        "Statistics of every cell and day",
        "day",
    )
    accounts = stage(summarize_accounts(check_schema(risk, RISK_SCHEMA)))

    def process_batch(facts: DataFrame, batch: Batch) -> None:
        incremental.merge_cell_stats(
            table, _repartition_small_scan(facts), accounts, batch
        )

    facts = _build_facts(orders).select(
        *SERIES_KEY, "day", ACCOUNT_COL, PRICE_COL, "loaded_at"
    )
    return start(facts, table, process_batch, interval)


def maintain_cell_shares(
    orders: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``cell_daily_shares`` table."""
    table = open_streaming_table(
        orders.sparkSession,
        target,
        "cell_daily_shares",
        "Every cell's shares of its day",
        "day",
    )

    def process_batch(facts: DataFrame, batch: Batch) -> None:
        incremental.merge_cell_shares(table, _repartition_small_scan(facts), batch)

    return start(
        _build_facts(orders).select(*SERIES_KEY, "day", PRICE_COL),
        table,
        process_batch,
        interval,
    )


def maintain_pair_cardinalities(
    orders: DataFrame,
    target: str,
    dimensions: Dimensions | None = None,
    max_cardinality: int = MAX_CARDINALITY,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``pairs`` table.

    The ``sightings`` table is append-only: a micro-batch adds only cells that are new or have an
    earlier load time than the one already recorded.
    """
    dimensions = get_order_dimensions() if dimensions is None else dimensions
    spark = orders.sparkSession
    pairs = enumerate_pairs(dimensions)
    first_seen_table = open_streaming_table(
        spark, target, "sightings", "When each cell was first loaded"
    )
    pairs_table = open_streaming_table(
        spark, target, "pairs", "Pairs with their numbers of cells"
    )

    def process_batch(facts: DataFrame, batch: Batch) -> None:
        if not first_seen_table.holds(batch):
            cells = explode_pairs(_repartition_small_scan(facts), pairs, "first_seen")
            first_seen_table.append(
                find_first_seen_updates(
                    cells, first_seen_table.read() if batch.number else None
                ),
                batch,
            )
        pairs_table.materialize(
            lambda: compute_pair_growth(
                first_seen_table.read(), pairs, max_cardinality
            ),
            batch,
        )

    facts = _build_facts(orders, dimensions).selectExpr(
        *dimensions, "day", "loaded_at AS first_seen"
    )
    return start(facts, pairs_table, process_batch, interval)


def _build_facts(orders: DataFrame, dimensions: Dimensions | None = None) -> DataFrame:
    return derive_dimensions(check_schema(orders, ORDERS_SCHEMA), dimensions)


def _repartition_small_scan(facts: DataFrame) -> DataFrame:
    return repartition_small_scan(facts, F.col("day"))
