"""Tests that streaming jobs match the batch results after a mid-batch crash and restart."""

from __future__ import annotations

import shutil
import statistics
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cellwatch.layout import (
    CHANNELS,
    COUNT_CHANNELS,
    PRICE_CHANNELS,
    SERIES_KEY,
    DimensionPair,
)
from cellwatch.models.networks import forward
from cellwatch.operators import causal
from cellwatch.operators.cardinality import find_first_seen_updates, compute_pair_growth
from cellwatch.queries.streams import HISTORY_END, stream_causal_scores
from cellwatch.sources.batches import Batch
from cellwatch.sources.readers import read_table
from cellwatch.sources.schemas import ORDERS_SCHEMA, PANEL_SCHEMA, PEER_FORECASTS_SCHEMA
from cellwatch.sources.tables import Table
from cellwatch.streaming import orders, scores
from cellwatch.streaming.runner import read_stream, replay_as_stream
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    group_by_series,
    stop_before_commit,
)


def order_stream(dataset):
    return replay_as_stream(
        dataset.spark, dataset.path("order_facts"), ORDERS_SCHEMA, batches=2
    )


def panel_stream(dataset):
    return replay_as_stream(
        dataset.spark, dataset.path("series_panel"), PANEL_SCHEMA, batches=2
    )


def forecast_stream(dataset):
    return replay_as_stream(
        dataset.spark, dataset.path("peer_forecasts"), PEER_FORECASTS_SCHEMA, batches=2
    )


def run_with_crash_and_restart(spark, job, target, table_name):
    """Crash the job during its second micro-batch, restart it and return its output table."""
    table = Table(spark, f"{target}/{table_name}")
    with stop_before_commit(table_name, skip=1):
        job(str(target)).awaitTermination()
    assert table.holds(Batch("stream", 0)) and not table.holds(Batch("stream", 1))
    job(str(target)).awaitTermination()
    return read_table(spark, table.path).withColumnRenamed("pair_id", "channel")


@pytest.mark.parametrize(
    ("maintain", "table", "statement"),
    [
        (orders.maintain_daily_totals, "daily_totals", "daily_totals"),
        (orders.maintain_series_registry, "series_registry", "stream_series_registry"),
        (orders.maintain_cell_shares, "cell_daily_shares", "cell_daily_shares"),
        (orders.maintain_pair_cardinalities, "pairs", "stream_pair_cardinalities"),
    ],
)
def test_order_streams_match_sql_after_restart(
    odd, odd_sql, tmp_path, maintain, table, statement
):
    result_df = run_with_crash_and_restart(
        odd.spark, partial(maintain, order_stream(odd)), tmp_path, table
    )
    assert_same_rows(
        result_df.select(*odd_sql[statement].column_names), odd_sql[statement]
    )


def test_cell_stats_match_sql_after_restart(odd, odd_sql, tmp_path):
    job = partial(orders.maintain_cell_stats, order_stream(odd), odd.risk)
    expected = odd_sql["stream_cell_daily_stats"]
    result_df = run_with_crash_and_restart(odd.spark, job, tmp_path, "cell_daily_stats")
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_two_jobs_can_share_target_dir(odd, odd_sql, tmp_path):
    stream_df = order_stream(odd)
    target = str(tmp_path)
    orders.maintain_cell_shares(stream_df, target).awaitTermination()
    orders.maintain_cell_stats(stream_df, odd.risk, target).awaitTermination()
    stats = Table(odd.spark, f"{target}/cell_daily_stats").read()
    expected = odd_sql["stream_cell_daily_stats"]
    result_df = stats.withColumnRenamed("pair_id", "channel")
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_restart_with_missing_checkpoint_is_rejected(odd, odd_sql, tmp_path):
    job = partial(orders.maintain_daily_totals, order_stream(odd), str(tmp_path))
    job().awaitTermination()
    shutil.rmtree(tmp_path / "daily_totals" / "_checkpoint")
    with pytest.raises(StreamingQueryException, match="restore that checkpoint"):
        job().awaitTermination()
    assert_same_rows(
        Table(odd.spark, f"{tmp_path}/daily_totals").read(), odd_sql["daily_totals"]
    )


def test_first_seen_updates_are_incremental_and_pair_growth_supports_large_limits(
    spark,
):
    def make_first_seen_df(start, end, hour_expr):
        cell_exprs = ("0 AS pair_id", "string(nullif(id, 0)) AS val_1", "'' AS val_2")
        return spark.range(start, end).selectExpr(
            *cell_exprs, f"{hour_expr} AS first_seen"
        )

    existing_df = find_first_seen_updates(make_first_seen_df(0, 6000, "id + 100"), None)
    updates = find_first_seen_updates(
        make_first_seen_df(0, 10, "9999L").union(make_first_seen_df(5990, 6010, "5L")),
        existing_df,
    )
    assert dict(updates.groupBy("is_new").count().collect()) == {False: 10, True: 10}
    growth = compute_pair_growth(
        existing_df.union(updates), [DimensionPair(0, "a", "b")], max_cardinality=5000
    )
    assert growth.collect() == [("a", "b", 6010, False, 5000 - 20 - 1 + 100)]
    assert "row_number" not in get_physical_plan(growth)


def test_new_day_for_many_series_does_not_rewrite_earlier_days(odd, tmp_path):
    keys = [f"string(id % 1200) AS {key}" for key in SERIES_KEY]
    shares = [f"abs(hash(id, '{channel}')) / 2e9 AS {channel}" for channel in CHANNELS]
    catalog = odd.spark.range(1200).selectExpr(
        *keys, "12 AS somme_bool", "1D AS avg_steps_percent"
    )
    tables = [
        Table(odd.spark, f"{tmp_path}/causal_scores{suffix}")
        for suffix in ("_panel", "")
    ]

    def run_batch(first_day, last_day):
        df = odd.spark.range(1200 * first_day, 1200 * (last_day + 1))
        date_expr = f"DATE '{HISTORY_END}' + int(id DIV 1200) - 7 AS recorded_date"
        df.selectExpr(date_expr, *keys, *shares).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        stream_df = read_stream(odd.spark, f"{tmp_path}/inbox", PANEL_SCHEMA)
        model = odd.model("candidate")
        query = scores.maintain_causal_scores(
            stream_df, catalog, model, str(tmp_path), HISTORY_END
        )
        query.awaitTermination()
        return [set(table.read().inputFiles()) for table in tables]

    for old_files, current_files in zip(
        run_batch(0, 9), run_batch(10, 10), strict=True
    ):
        assert old_files < current_files
        assert odd.spark.read.parquet(*(current_files - old_files)).count() == 1200


def test_unchanged_days_are_filtered_before_inference(odd):
    changes = (
        odd.series.groupBy("series").agg({"day": "max"}).toDF("series", "changed_from")
    )
    plan = get_physical_plan(
        causal.causal_scores(odd.series, odd.model(), HISTORY_END, changes)
    )
    assert ">= changed_from" in plan[plan.index("ArrowEvalPython") :]


def test_running_stream_picks_up_new_files(odd, odd_sql, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    odd.orders.where("order_id >= 700").write.parquet(input_dir)
    stream_df = read_stream(odd.spark, input_dir, ORDERS_SCHEMA)
    query = orders.maintain_daily_totals(
        stream_df, str(tmp_path), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        odd.orders.where("order_id < 700").write.parquet(input_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        Table(odd.spark, f"{tmp_path}/daily_totals").read(), odd_sql["daily_totals"]
    )


def reference_causal_residuals(rows, channels):
    """Compute one signal's residuals without Spark, or return None if the series has no baseline."""
    history = [row for row in rows if row["day"] <= HISTORY_END]
    if not rows[0]["somme_bool"] or len({row["day"].weekday() for row in history}) < 7:
        return None
    signal = np.zeros(len(rows))
    for channel in channels:
        observations = [row[channel] for row in history if row[channel] is not None]
        if len(set(observations)) > 1:
            mean, scale = (
                statistics.fmean(observations),
                statistics.stdev(observations) * rows[0]["somme_bool"],
            )
            signal += [
                0 if row[channel] is None else (row[channel] - mean) / scale
                for row in rows
            ]
    detrended = np.array(
        [v - signal[max(0, i - 6) : i + 1].mean() for i, v in enumerate(signal)]
    )
    weekdays = np.array([row["day"].weekday() for row in rows])
    seasonal = [
        detrended[: len(history)][weekdays[: len(history)] == d].mean()
        for d in weekdays
    ]
    return detrended - seasonal


@pytest.fixture(scope="module")
def causal_scores(odd, odd_sql):
    model, expected = odd.model(), {}
    for key, rows in group_by_series(odd_sql["load_all_series"]).items():
        signals = [
            reference_causal_residuals(rows, group)
            for group in (COUNT_CHANNELS, PRICE_CHANNELS)
        ]
        for i, row in enumerate(rows):
            if signals[0] is not None and row["day"] > HISTORY_END:
                window = np.column_stack(signals)[i - 4 : i + 1]
                prediction = forward(model.layers, model.weights, window[np.newaxis])[
                    0
                ][0, -1]
                mse = np.mean((window[-1] - prediction) ** 2)
                expected[(*key, row["day"])] = (*window[-1], *prediction, mse)
    return expected
