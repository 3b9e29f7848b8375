"""Incrementally updated tables. Each load reads and rewrites only the affected day partitions.

Every load is identified by a ``Batch``, so replaying it, e.g. after an interruption, is idempotent.
Order batches may arrive out of sequence.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions import to_day
from cellwatch.layout import CELL_KEY, PANEL_PAIRS, PRICE_COL, SERIES_KEY
from cellwatch.operators import cells
from cellwatch.runtime import stage
from cellwatch.sources.batches import Batch
from cellwatch.sources.months import MONTH_COLUMN, with_month
from cellwatch.sources.schemas import (
    CELL_DAILY_STATS_SCHEMA,
    ORDERS_SCHEMA,
    check_schema,
)
from cellwatch.sources.tables import DuplicateKeyError, Table

log = logging.getLogger(__name__)

# Deduplication keeps the record that sorts highest on these columns per order. Nulls sort lowest.
_DEDUP_ORDER = ("loaded_at", PRICE_COL, "recorded_date")


def order_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``upsert_orders``."""
    return Table(
        spark, path, "The latest delivery of every order", partition_by="load_day"
    )


def upsert_orders(table: Table, orders: DataFrame, batch: Batch) -> None:
    """Upsert a batch, keeping one row per order. ``deliveries`` counts how often it was received."""
    if table.holds(batch):
        return
    updates = check_schema(orders, ORDERS_SCHEMA).withColumns(
        {"load_day": to_day("loaded_at"), "deliveries": F.expr("1L")}
    )
    affected_days = updates.select("load_day")
    if table.exists():
        # A redelivered order moves out of the partition of its earlier load.
        existing_orders = _find_existing_orders(table.read(), orders)
        affected_days = affected_days.union(existing_orders.select("load_day"))
    sort_columns = [*_DEDUP_ORDER]
    sort_columns += [
        name
        for name in updates.columns
        if name not in ("order_id", "deliveries", *sort_columns)
    ]

    def deduplicate(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy("order_id")
            .agg(
                F.max(F.struct(*sort_columns)).alias("last"),
                F.sum("deliveries").alias("deliveries"),
            )
            .select("order_id", "last.*", "deliveries")
            .selectExpr(*updates.columns)
        )

    table.merge(updates, deduplicate, batch, table.partitions_of(affected_days))


def _find_existing_orders(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    # If order IDs increase over time, the range filter lets the scan skip most of the history.
    ((min_id, max_id),) = new_df.selectExpr("min(order_id)", "max(order_id)").collect()
    in_range = existing_df.where(F.col("order_id").between(min_id, max_id))
    return in_range.join(new_df.select("order_id").distinct(), "order_id", "semi")


def cell_stats_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``merge_cell_stats``."""
    description = (
        "Statistics of every panel cell and day, with the sums needed to update them"
    )
    return Table(spark, path, description, partition_by="day")


def merge_cell_stats(
    table: Table, facts: DataFrame, accounts: DataFrame, batch: Batch
) -> None:
    """Merge a batch of facts into the daily cell statistics. Late facts update their event day."""
    if table.holds(batch):
        return

    def merge_stats(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined_df = existing_df.selectExpr(*new_df.columns).union(new_df)
        return cells.with_statistics(cells.merge_moments(combined_df))

    moments = cells.compute_order_moments(facts, accounts, PANEL_PAIRS)
    table.merge(moments, merge_stats, batch, table.partitions_of(facts))


def final_stats_table(spark: SparkSession, path: str) -> Table:
    """Return an append-only daily cell statistics table with an enforced schema and unique key."""
    description = "Statistics of every cell and day, each stored once and for all"
    return Table(
        spark,
        path,
        description,
        [*CELL_KEY, "day"],
        CELL_DAILY_STATS_SCHEMA,
        partition_by="day",
    )


def append_monthly_batches(
    table: Table, df: DataFrame, source: str
) -> dict[dt.date | None, DataFrame]:
    """Append ``df`` to a keyed table in one batch per month of ``day``, plus one for null days.

    A batch with duplicate keys, internally or against the table, is rejected in full; the others
    continue. Returns each rejected batch's duplicate keys, by the first day of its month or None.
    Months already appended by the same ``source`` are skipped.
    """
    staged_df = stage(with_month(df), partition_by=MONTH_COLUMN)
    duplicate_keys = {}
    months = (month for (month,) in staged_df.select(MONTH_COLUMN).distinct().collect())
    for batch_number, month in sorted(
        (12 * m.year + m.month if m else 0, m) for m in months
    ):
        batch_df = staged_df.where(F.col(MONTH_COLUMN).eqNullSafe(month)).drop(
            MONTH_COLUMN
        )
        try:
            table.append(batch_df, Batch(source, batch_number))
        except DuplicateKeyError as error:
            log.warning(
                "the load of %s was refused: %s", month or "undated rows", error
            )
            duplicate_keys[month] = error.keys
    return duplicate_keys


def cell_shares_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``merge_cell_shares``."""
    return Table(
        spark, path, "Every panel cell's shares of its day", partition_by="day"
    )


def merge_cell_shares(table: Table, facts: DataFrame, batch: Batch) -> None:
    """Merge a batch of facts into the daily shares, recomputing all cells on each affected day."""
    if table.holds(batch):
        return

    def merge_shares(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined_df = existing_df.selectExpr(*new_df.columns).union(new_df)
        volumes = combined_df.groupBy(*CELL_KEY, "day").agg(
            F.expr("sum(n_orders) AS n_orders"), F.expr("sum(price_sum) AS price_sum")
        )
        return cells.with_shares(
            volumes, cells.compute_totals_from_volumes(combined_df, PANEL_PAIRS[0])
        )

    dated_facts = facts.where("day IS NOT NULL")
    table.merge(
        cells.compute_cell_volumes(dated_facts, PANEL_PAIRS),
        merge_shares,
        batch,
        table.partitions_of(dated_facts),
    )


def score_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for ``upsert_scores``."""
    return Table(
        spark, path, "The latest scores of every series and day", partition_by="day"
    )


def upsert_scores(table: Table, scores: DataFrame, run_no: int) -> None:
    """Upsert a detection run's scores, keyed by series and day.

    A run that arrives after a higher-numbered one is rejected. ``scores`` is scanned three times.
    """
    updates = scores.withColumn("run_no", F.lit(run_no))
    table.upsert(updates, [*SERIES_KEY, "day"], Batch("detection", run_no))
