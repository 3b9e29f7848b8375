"""Tests that micro-batch cost scales with the changed data, not with the stream's history."""

from __future__ import annotations

import datetime as dt
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from cellwatch.layout import CHANNELS, SERIES_KEY, SignalSettings
from cellwatch.operators.causal import causal_scores
from cellwatch.operators.keys import unpack_series
from cellwatch.operators.panel import with_series_and_day, load_series
from cellwatch.runtime import session_setting
from cellwatch.sources.batches import Batch
from cellwatch.sources.readers import read_table
from cellwatch.sources.schemas import ORDERS_SCHEMA, PANEL_SCHEMA
from cellwatch.sources.tables import Table
from cellwatch.streaming import orders, scores
from cellwatch.streaming.runner import read_stream
from tests.support import assert_same_rows, measured_work

HISTORY_END = dt.date(2021, 7, 31)
N_SERIES = 6


class CausalStreamHarness:
    """Run the causal scoring stream on synthetic series, with days as offsets from HISTORY_END."""

    def __init__(self, dataset, target_dir, window_length=5):
        self.spark = dataset.spark
        self.target = str(target_dir)
        self.inbox = f"{target_dir}/inbox"
        self.model = dataset.model("candidate").with_signals(
            SignalSettings(window_length)
        )
        self.keys = [f"string(nullif(id, 0)) AS {key}" for key in SERIES_KEY]
        measures = "int(id + 7) AS somme_bool", "1D AS avg_steps_percent"
        self.catalog = self.spark.range(N_SERIES).selectExpr(*self.keys, *measures)
        self.n_deliveries = 0

    def deliver(self, condition, history_end=HISTORY_END):
        """Run one micro-batch with new values for the rows matching ``condition``.

        The condition is a SQL predicate on ``id`` (series index) and ``n`` (day offset).
        """
        self.n_deliveries += 1
        shares = (
            f"abs(hash(id, n, '{c}', {self.n_deliveries})) / 2e9 AS {c}"
            for c in CHANNELS
        )
        df = self.spark.range(0, N_SERIES, 1, 1).selectExpr(
            "id", "explode(sequence(-30, 400)) n"
        )
        date_expr = f"DATE '{HISTORY_END}' + n AS recorded_date"
        df.where(condition).selectExpr(date_expr, *self.keys, *shares).write.parquet(
            self.inbox, "append"
        )
        stream_df = read_stream(self.spark, self.inbox, PANEL_SCHEMA)
        original_load = scores._PanelHistory.load
        replayed_series = []

        def load_spy(history, series_df):
            replayed_series.extend(row.series[0] for row in series_df.collect())
            return original_load(history, series_df)

        with mock.patch.object(scores._PanelHistory, "load", load_spy):
            with measured_work(self.spark) as metrics:
                query = scores.maintain_causal_scores(
                    stream_df,
                    self.catalog,
                    self.model,
                    self.target,
                    history_end,
                    late_rows=4,
                )
                query.awaitTermination()
        return metrics, query.lastProgress.stateOperators[0], sorted(replayed_series)

    def assert_equals_batch(self):
        panel = load_series(self.spark.read.parquet(self.inbox), self.catalog)
        expected = unpack_series(causal_scores(panel, self.model, HISTORY_END))
        assert_same_rows(
            Table(self.spark, f"{self.target}/causal_scores").read(), expected
        )


def test_daily_io_and_state_size_do_not_grow_with_history(odd, tmp_path):
    stream = CausalStreamHarness(odd, tmp_path)
    stream.deliver("n <= 30")
    month_io, month_state, _ = stream.deliver("n = 31")
    stream.deliver("n BETWEEN 32 AND 365")
    year_io, year_state, replayed_series = stream.deliver("n = 366")
    assert (year_io.rows_read, year_io.rows_written) == (
        month_io.rows_read,
        month_io.rows_written,
    )
    assert year_io.rows_read < 20 * N_SERIES and not replayed_series
    state_sizes = {
        s.customMetrics["stateOnCurrentVersionSizeBytes"]
        for s in (month_state, year_state)
    }
    assert len(state_sizes) == 1 and year_state.numRowsTotal == N_SERIES
    stream.assert_equals_batch()
    with pytest.raises(StreamingQueryException, match="another history_end"):
        stream.deliver("n = 367", history_end=dt.date(2021, 7, 1))


def test_replays_only_series_with_late_data_beyond_state_retention(odd, tmp_path):
    stream = CausalStreamHarness(odd, tmp_path)
    stream.deliver("n <= 40 AND n NOT IN (-3, 10, 36)")
    late_days = {0: 36, 1: 10, 2: -3, 3: 20, 4: 39, 5: 34}
    *_, replayed_series = stream.deliver(
        " OR ".join(f"id = {s} AND n = {n}" for s, n in late_days.items())
    )
    assert replayed_series == ["1", "2", "3", "5"]
    assert not stream.deliver("n = 41")[2]
    stream.assert_equals_batch()


def test_late_history_shorter_than_window_matches_batch(odd, tmp_path):
    stream = CausalStreamHarness(odd, tmp_path, window_length=10)
    stream.deliver("n BETWEEN -2 AND IF(id < 3, 5, 50)")
    stream.deliver("n BETWEEN IF(id % 3 = 0, -5, -6) AND -3")
    stream.assert_equals_batch()


def test_reloading_one_series_skips_most_parquet_pages(spark, tmp_path):
    keys = [f"string(id % 8000) AS {key}" for key in SERIES_KEY]
    catalog = spark.range(1).selectExpr(
        *keys, "12 AS somme_bool", "1D AS avg_steps_percent"
    )
    date_expr = f"DATE '{HISTORY_END}' + int(id DIV 8000) AS recorded_date"
    df = spark.range(3 * 8000).selectExpr(
        date_expr, *keys, *(f"1D AS {name}" for name in CHANNELS)
    )
    history = scores._PanelHistory(catalog, str(tmp_path), "panel")
    with session_setting(spark, "parquet.page.row.count.limit", 100):
        history.add(with_series_and_day(df), Batch("loads"))
    with measured_work(spark) as metrics:
        assert len(history.load(history.catalog).collect()) == 3
    assert metrics.rows_read < 3 * 8000 / 5


def test_registry_writes_incrementally_and_eventually_compacts_stale_rows(
    odd, tmp_path
):
    spark, input_dir = odd.spark, f"{tmp_path}/inbox"
    columns = {name: f"CAST(NULL AS {dtype})" for name, dtype in odd.orders.dtypes}
    columns["device_brand_label"] = "string(id)"

    def run_batch(n_series):
        df = spark.range(n_series).selectExpr(
            *(f"{expr} AS {name}" for name, expr in columns.items())
        )
        df.write.parquet(input_dir, "append")
        with measured_work(spark) as metrics:
            stream_df = read_stream(spark, input_dir, ORDERS_SCHEMA)
            orders.maintain_series_registry(stream_df, str(tmp_path)).awaitTermination()
        return metrics

    run_batch(5000)
    metrics = run_batch(10)
    assert (metrics.rows_read, metrics.rows_written) == (2 * 10, 2 * 10)
    run_batch(5000)
    run_batch(1)
    assert Table(spark, f"{tmp_path}/series_registry").sizes() == [5000]
    counts = (
        read_table(spark, f"{tmp_path}/series_registry").groupBy("n_orders").count()
    )
    assert dict(counts.collect()) == {2: 4990, 3: 9, 4: 1}
