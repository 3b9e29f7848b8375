"""Tests that readers of generated series see one complete run, wherever a rerun is interrupted."""

from __future__ import annotations

import datetime as dt
from functools import partial
from unittest import mock

import pytest

from cellwatch.cli import main
from cellwatch.files import RecordLog
from cellwatch.plans import generate
from cellwatch.plans.generated import GeneratedSeries, read_pair
from cellwatch.plans.runs import AtomicRun, RunStoppedError
from cellwatch.sources import snapshots
from cellwatch.sources.catalog import publish_view
from cellwatch.sources.readers import read_table
from cellwatch.sources.snapshots import Snapshot
from tests.support import SimulatedCrash, assert_same_rows, stop_before_commit

BRAND_CHANNEL_DIMENSIONS = {
    "brand": "device_brand_label",
    "channel": "end_sales_context_sales_ch",
}
# The third dimension adds lower-cardinality pairs, so (brand, channel) has pair_id 3 instead of 1.
DIMENSIONS_WITH_PARITY = BRAND_CHANNEL_DIMENSIONS | {"parity": "string(order_id % 2)"}


def write_range_tables(
    spark, target, n_rows, run_name=None, namespace=None, tables=("a", "b")
):
    run = AtomicRun(spark, str(target), run_name, namespace=namespace)
    for table in tables:
        run.store(table, f"Table {table}", lambda: spark.range(n_rows))
    return run


def sizes(spark, *sources):
    return [read_table(spark, str(source)).count() for source in sources]


def test_rerun_with_different_dimensions_is_not_visible_until_committed(odd, tmp_path):
    spark, target = odd.spark, str(tmp_path)
    build = partial(generate.generate_series, odd.orders, odd.risk, target)
    first_run = build(dimensions=DIMENSIONS_WITH_PARITY, namespace="reruns")
    before = read_pair(spark, target, "brand", "channel").toArrow()
    rebuild = partial(build, dimensions=BRAND_CHANNEL_DIMENSIONS, run_name="second")

    def get_input_files(name):
        loaded = GeneratedSeries.load(spark, target).table(name)
        by_path = read_table(spark, f"{target}/{name}")
        by_name = spark.table(f"reruns.{name}")
        return {*loaded.inputFiles(), *by_path.inputFiles(), *by_name.inputFiles()}

    def get_all_input_files():
        return [get_input_files(name) for name in generate.TABLES]

    old_files = [set(first_run.table(name).inputFiles()) for name in generate.TABLES]
    stages = ("pairs", "cell_moments", "cell_daily_stats", "series_days", "shares")
    for table in stages:
        with stop_before_commit(table):
            rebuild()
        assert get_all_input_files() == old_files
    with mock.patch.object(
        Snapshot, "advance", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        rebuild()
    assert get_all_input_files() == old_files
    assert_same_rows(read_pair(spark, target, "brand", "channel"), before)

    second_run = rebuild(
        should_stop=lambda table: pytest.fail(f"{table} is built again")
    )
    after = read_pair(spark, target, "brand", "channel").toArrow()
    assert (set(before["pair_id"].to_pylist()), set(after["pair_id"].to_pylist())) == (
        {3},
        {1},
    )
    assert_same_rows(after.drop_columns("pair_id"), before.drop_columns("pair_id"))
    assert get_all_input_files() == [
        set(second_run.table(t).inputFiles()) for t in generate.TABLES
    ]
    assert_same_rows(first_run.pair("brand", "channel"), before)
    assert GeneratedSeries.load(spark, target, number=1).keys == list(
        DIMENSIONS_WITH_PARITY
    )


def test_read_fails_until_first_run_is_committed(odd, tmp_path):
    with pytest.raises(RunStoppedError, match="stopped before cell_moments"):
        generate.generate_series(
            odd.orders,
            odd.risk,
            str(tmp_path),
            dimensions=BRAND_CHANNEL_DIMENSIONS,
            should_stop=lambda table: table == "cell_moments",
        )
    with pytest.raises(
        FileNotFoundError, match="no run of series building has finished"
    ):
        read_pair(odd.spark, str(tmp_path), "brand", "channel")


def test_concurrent_runs_are_isolated_and_last_commit_wins(spark, tmp_path):
    write_range_tables(spark, tmp_path, 1, "slow", tables=["a"])
    write_range_tables(spark, tmp_path, 2, "quick").finish("a", "b")
    assert sizes(spark, tmp_path / "a", tmp_path / "b") == [2, 2]
    resumed_run = write_range_tables(spark, tmp_path, 3, "slow")
    assert len(resumed_run.finish("a", "b").unused_runs()) == 1
    assert sizes(spark, tmp_path / "a", tmp_path / "b") == [1, 3]
    assert resumed_run.finish("a", "b").number == 2


def test_finish_requires_all_tables_and_preserves_tables_of_other_jobs(spark, tmp_path):
    run = write_range_tables(spark, tmp_path, 1)
    with pytest.raises(FileNotFoundError, match="has not stored c"):
        run.finish("a", "b", "c")
    run.finish("a", "b")
    write_range_tables(spark, tmp_path, 2, tables=["c"]).finish("c")
    assert sizes(spark, tmp_path / "a", tmp_path / "c") == [1, 2]


def test_catalog_views_switch_atomically_despite_crashes_and_reflect_restore(
    spark, tmp_path
):
    def crash_after_publishing(n_views):
        steps = iter([publish_view] * n_views + [mock.Mock(side_effect=SimulatedCrash)])
        return mock.patch.object(
            snapshots, "publish_view", lambda *args: next(steps)(*args)
        )

    write_range_tables(spark, tmp_path, 1, namespace="restored").finish("a", "b")
    run = write_range_tables(spark, tmp_path, 2, tables=["a"])
    run.store("b", "With another column", lambda: spark.range(2).toDF("other"))
    for crash_patch, n_rows in (
        (crash_after_publishing(1), 1),
        (mock.patch.object(RecordLog, "add", side_effect=SimulatedCrash), 1),
        (crash_after_publishing(2), 2),
        (crash_after_publishing(1), 2),
    ):
        with crash_patch, pytest.raises(SimulatedCrash):
            run.finish("a", "b")
        assert sizes(spark, "restored.a", "restored.b", tmp_path / "b") == [n_rows] * 3
    run.finish("a", "b")
    assert spark.table("restored.b").columns == ["other"]
    main(["restore", "1", "--target", str(tmp_path)])
    assert sizes(spark, "restored.a", "restored.b", tmp_path / "a") == [1, 1, 1]
    assert spark.catalog.getTable("restored.b").description == "Table b"


def test_cli_stops_at_deadline(spark, odd_dir, tmp_path):
    cli_args = ["--data", odd_dir, "--target", str(tmp_path), "--run-name", "night"]
    with pytest.raises(SystemExit, match="run night stopped before"):
        main(["generate", *cli_args, "--stop-at", dt.datetime.now().isoformat()])
