"""Queries that update stored tables through incremental loads."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.layout import (
    ACCOUNT_COL,
    PRICE_COL,
    SCORE_COLUMNS,
    SERIES_KEY,
    STATISTIC_COLUMNS,
)
from cellwatch.operators.cells import compute_cell_daily_stats
from cellwatch.operators.dimensions import derive_dimensions
from cellwatch.operators.keys import unpack_series
from cellwatch.operators.panel import filter_dates
from cellwatch.operators.scoring import score_panel
from cellwatch.plans import incremental
from cellwatch.plans.colocate import AccountBuckets
from cellwatch.queries.cells import CHANNEL_CELL_DAY_COLUMNS
from cellwatch.queries.common import Dataset
from cellwatch.runtime import new_shared_path, stage
from cellwatch.sources.batches import Batch

# Orders loaded before this day make up the initial load.
FIRST_INCREMENT_DATE = dt.date(2022, 4, 1)

# Start and end date (inclusive) of each detection run, in execution order.
DETECTION_RUNS = ((None, dt.date(2021, 7, 31)), (dt.date(2021, 7, 1), None))


def upsert_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the initial load and then the incremental loads into a table keyed by order."""
    orders = Dataset(spark, data_dir).orders
    table = incremental.order_table(spark, new_shared_path(spark, "orders"))
    initial_predicate = _loaded_before(FIRST_INCREMENT_DATE)
    for batch_id, predicate in enumerate(
        (initial_predicate, f"NOT {initial_predicate}")
    ):
        incremental.upsert_orders(
            table, orders.where(predicate), Batch("loads", batch_id)
        )
    return table.read().select(
        "order_id", "recorded_date", PRICE_COL, "loaded_at", "deliveries"
    )


def merge_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily cell statistics from the initial load, then merge each monthly increment."""
    data = Dataset(spark, data_dir)
    table = incremental.cell_stats_table(
        spark, new_shared_path(spark, "cell-daily-stats")
    )
    for batch_id, predicate in enumerate(_monthly_load_predicates(data.orders)):
        facts = data.facts.where(predicate)
        incremental.merge_cell_stats(
            table, facts, data.accounts, Batch("loads", batch_id)
        )
    return table.read().selectExpr(
        *CHANNEL_CELL_DAY_COLUMNS, *STATISTIC_COLUMNS, "last_loaded_at"
    )


def upsert_rescored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores of one detection run, then upsert those of a later, overlapping run."""
    data = Dataset(spark, data_dir)
    model = data.model()
    table = incremental.score_table(spark, new_shared_path(spark, "scores"))
    for run_no, (start, end) in enumerate(DETECTION_RUNS, 1):
        scores = score_panel(filter_dates(data.series, start, end), model)
        incremental.upsert_scores(table, stage(unpack_series(scores)), run_no)
    return table.read().selectExpr(*SERIES_KEY, "day", "run_no", *SCORE_COLUMNS)


def append_unique_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incremental statistics by month, reporting each row's conflict and append status."""
    data = Dataset(spark, data_dir)
    table = incremental.final_stats_table(spark, new_shared_path(spark, "final-stats"))
    initial_stats, incremental_stats = (
        compute_cell_daily_stats(
            data.facts.where(predicate), data.accounts, data.kept_pairs
        )
        for predicate in (
            _loaded_before(FIRST_INCREMENT_DATE),
            f"NOT {_loaded_before(FIRST_INCREMENT_DATE)}",
        )
    )
    table.append(initial_stats, Batch("initial load"))
    incoming_df = stage(incremental_stats)
    rejections_by_month = incremental.append_monthly_batches(
        table, incoming_df, "later loads"
    )

    key = F.struct(*table.key).alias("key")
    month = F.trunc("key.day", "month")
    conflicts = (
        keys_df.where("is_stored").select(key)
        for keys_df in rejections_by_month.values()
    )
    conflicts = reduce(DataFrame.union, conflicts, incoming_df.select(key).limit(0))
    is_rejected = reduce(
        lambda a, b: a | b, map(month.eqNullSafe, rejections_by_month), F.lit(False)
    )
    stored_df = table.read(table.partitions_of(incoming_df))
    return (
        incoming_df.select(key, "count_tot")
        .join(conflicts.selectExpr("key", "true AS was_stored"), "key", "left")
        .join(
            stored_df.select(key, F.col("count_tot").alias("stored_count")),
            "key",
            "left",
        )
        .select(
            "key.*",
            month.alias("load_month"),
            "count_tot",
            F.isnotnull("was_stored").alias("is_conflict"),
            (~is_rejected).alias("is_appended"),
            "stored_count",
        )
    )


def bucketed_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its account's risk amounts, using bucketed tables to avoid a shuffle."""
    joined_df = _populate_buckets(Dataset(spark, data_dir)).orders_with_risk()
    return joined_df.select(
        "order_id", ACCOUNT_COL, PRICE_COL, "matched", "risk", "risk_neg", "risk_pos"
    )


def bucketed_cell_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cell statistics for the retained pairs from bucketed order and risk tables."""
    data = Dataset(spark, data_dir)
    buckets = _populate_buckets(data)
    facts = derive_dimensions(buckets.orders, data.dimensions)
    return compute_cell_daily_stats(facts, buckets.accounts, data.kept_pairs)


def _populate_buckets(data: Dataset) -> AccountBuckets:
    """Load the bucketed tables with the initial orders, then risk, then the incremental orders."""
    buckets = AccountBuckets(data.spark, new_shared_path(data.spark, "account-buckets"))
    buckets.add_orders(
        data.orders.where(_loaded_before(FIRST_INCREMENT_DATE)), Batch("loads", 0)
    )
    buckets.replace_risk(data.risk)
    incremental_orders = data.orders.where(
        f"NOT {_loaded_before(FIRST_INCREMENT_DATE)}"
    )
    buckets.add_orders(incremental_orders, Batch("loads", 1))
    return buckets


def _loaded_before(day: dt.date) -> str:
    return f"loaded_at < TIMESTAMP_NTZ '{day}'"


def _monthly_load_predicates(orders: DataFrame) -> list[str]:
    """Return SQL predicates for the initial load and each later calendar month that has rows."""
    initial_predicate = _loaded_before(FIRST_INCREMENT_DATE)
    load_day = F.to_date("loaded_at")
    month_bounds = F.trunc(load_day, "month"), F.last_day(load_day) + 1
    months = orders.where(f"NOT {initial_predicate}").select(*month_bounds)
    return [
        initial_predicate,
        *(
            f"NOT {_loaded_before(month_start)} AND {_loaded_before(next_month_start)}"
            for month_start, next_month_start in sorted(months.distinct().collect())
        ),
    ]
