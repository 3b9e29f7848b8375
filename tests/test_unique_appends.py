"""Tests that unique-key appends are atomic and their cost scales with the incoming batch."""

from __future__ import annotations

import datetime as dt

import pytest

from cellwatch.operators.joins import BROADCAST_LIMIT_SETTING
from cellwatch.plans.incremental import append_monthly_batches
from cellwatch.runtime import create_local_df, session_setting
from cellwatch.sources.batches import Batch
from cellwatch.sources.tables import DuplicateKeyError, Table
from tests.support import day, measured_work, stop_before_commit, values


def test_shuffle_scales_with_batch_size_not_table_size(spark, tmp_path):
    for n_stored in (2_000, 1_000_000):
        Table(spark, f"{tmp_path}/{n_stored}").replace(spark.range(n_stored))
        with measured_work(spark) as metrics:
            table = Table(spark, f"{tmp_path}/{n_stored}", key=["id"])
            table.append(spark.range(-1000, 0, 1, 1), Batch("loads"))
        assert 1000 <= metrics.rows_shuffled < 1200
        assert metrics.rows_written == 1000


def test_appending_new_partitions_reads_no_existing_rows(spark, tmp_path):
    def make_daily_df(start, end):
        return spark.range(100 * start, 100 * end).selectExpr(
            "id", "int(id DIV 100) AS day"
        )

    table = Table(spark, str(tmp_path), key=["id", "day"], partition_by="day")
    table.append(make_daily_df(0, 300), Batch("loads", 0))
    with measured_work(spark) as metrics:
        table.append(make_daily_df(300, 301), Batch("loads", 1))
    assert metrics.rows_read <= 2 * 100
    assert table.sizes() == [30_000, 100]


@pytest.mark.parametrize("limit", [2**20, 256], ids=["one filter", "several slices"])
def test_rejected_append_reports_exact_duplicate_keys_and_rolls_back(
    spark, tmp_path, limit
):
    def make_df(*keys):
        return create_local_df(spark, keys, "name string, n int")

    table = Table(spark, str(tmp_path), key=["name", "n"])
    table.append(make_df(("a", 1), (None, 1), ("", None), ("b", 2)), Batch("loads", 0))
    new_keys = [("new", n) for n in range(150)]
    incoming_df = make_df(
        (None, 1),
        ("", 1),
        (None, None),
        ("b", 2),
        ("b", 2),
        ("c", 3),
        ("c", 3),
        *new_keys,
    )
    with session_setting(spark, BROADCAST_LIMIT_SETTING, limit):
        with pytest.raises(DuplicateKeyError, match="3 keys repeat") as exc_info:
            table.append(incoming_df, Batch("loads", 1))
    expected_duplicates = {(None, 1, 1, True), ("b", 2, 2, True), ("c", 3, 2, False)}
    assert set(exc_info.value.keys.collect()) == expected_duplicates
    assert (table.read().count(), table.superseded_folders()) == (4, [])


def test_append_ignores_duplicates_among_existing_rows(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(4).selectExpr("id % 2 AS id"))
    Table(spark, str(tmp_path), key=["id"]).append(spark.range(5, 6), Batch("loads"))
    assert Table(spark, str(tmp_path)).read().count() == 5


def test_monthly_appends_continue_idempotently_after_rejection_or_interruption(
    spark, tmp_path
):
    def make_df(n, *days):
        return create_local_df(spark, [(date, n) for date in days], "day date, n int")

    table = Table(spark, f"{tmp_path}/days", key=["day"], partition_by="day")
    table.append(make_df(1, day(0), None), Batch("history"))
    incoming_df = make_df(2, day(0), day(1), day(40), day(70), None)
    with stop_before_commit("days", skip=1):
        append_monthly_batches(table, incoming_df, "offer")
    assert set(append_monthly_batches(table, incoming_df, "offer")) == {
        None,
        dt.date(2021, 1, 1),
    }
    assert len(append_monthly_batches(table, incoming_df, "the same rows again")) == 4
    expected = [(None, 1), (day(0), 1), (day(40), 2), (day(70), 2)]
    assert values(table.read(), "day", "n", order="day") == expected


def test_write_discovers_partitions_without_rescanning(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="day")
    with measured_work(spark) as metrics:
        table.replace(spark.range(90).selectExpr("id", "int(nullif(id % 3, 0)) AS day"))
    assert metrics.jobs == 1
    assert [table.read([partition]).count() for partition in (None, "1", "2", "3")] == [
        30,
        30,
        30,
        0,
    ]
