"""Test helpers for building small inputs, comparing results and simulating job failures."""

from __future__ import annotations

import datetime as dt
import io
import itertools
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cellwatch.layout import SERIES_KEY
from cellwatch.queries import statements
from cellwatch.sources.tables import Table

INPUT_TABLES = (
    "order_facts",
    "account_risk",
    "series_catalog",
    "series_panel",
    "peer_forecasts",
    "model_weights",
)


class SqlResultCache:
    """Run the SQL statements in DuckDB over a directory of tables and cache each result."""

    def __init__(self, data_dir: str) -> None:
        self._db = duckdb.connect()
        self._computed: set[str] = set()
        for table in INPUT_TABLES:
            self._db.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        for name in dependencies:
            for step in (*statements.resolve_dependencies(name), name):
                if step not in self._computed:
                    self._db.execute(
                        f"CREATE TABLE {step} AS {statements.read_statement_body(step)}"
                    )
                    self._computed.add(step)
        return self._db.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null() == expected.is_null(), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual) == pc.list_value_length(expected), name
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert (
        actual.type == expected.type
    ), f"{name}: {actual.type}, expected {expected.type}"
    if pa.types.is_floating(actual.type):
        values = (column.drop_null().to_numpy() for column in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=1e-7, atol=1e-9, equal_nan=False, err_msg=name
        )
    else:
        assert actual == expected, f"{name}: {actual.diff(expected)[:500]}"


def group_by_series(table: pa.Table) -> dict[tuple, list[dict]]:
    """Group rows by series key, with each group sorted by day."""
    rows_by_series: dict[tuple, list[dict]] = {}
    for row in table.sort_by("day").to_pylist():
        rows_by_series.setdefault(tuple(row[key] for key in SERIES_KEY), []).append(row)
    return rows_by_series


def collect_by_key(
    df: DataFrame, n_key_columns: int = len(SERIES_KEY) + 1
) -> dict[tuple, tuple]:
    """Collect rows into a dict keyed by the leading columns, which must form a unique key."""
    rows = df.collect()
    rows_by_key = {row[:n_key_columns]: row[n_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_close(
    actual: Mapping[tuple, tuple], expected: Mapping[tuple, tuple]
) -> None:
    assert expected
    assert actual.keys() == expected.keys()
    for key, row in expected.items():
        approx_row = [
            None if v is None else pytest.approx(v, rel=1e-7, abs=1e-9) for v in row
        ]
        assert list(actual[key]) == approx_row, key


def values(df: DataFrame, *columns: str, order: str = "series, day") -> list:
    """Collect one column as scalars, or several as tuples, sorted by ``order``."""
    rows = df.orderBy(*order.split(", ")).selectExpr(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def make_daily_panel(
    spark: SparkSession, columns: str, series: Mapping[str | None, Iterable]
) -> DataFrame:
    """Build a panel of double ``columns``, assigning each series' values to consecutive days."""
    rows = [
        (
            (name,),
            day(offset),
            *(None if v is None else float(v) for v in np.atleast_1d(row)),
        )
        for name, daily_values in series.items()
        for offset, row in enumerate(daily_values)
    ]
    columns_ddl = ", ".join(f"{column} double" for column in columns.split())
    return spark.createDataFrame(
        rows, f"series struct<name: string>, day date, {columns_ddl}"
    )


def day(offset: int) -> dt.date:
    return dt.date(2021, 1, 1) + dt.timedelta(offset)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_commit(table: str, skip: int = 0) -> Iterator[None]:
    """Inject a crash between a write to ``table`` and its commit, and expect the block to raise.

    The first ``skip`` commits to that table succeed.
    """
    original_commit = Table._commit
    commit_counter = itertools.count()

    def commit_or_crash(self: Table, *args: object) -> object:
        if self.path.endswith(f"/{table}") and next(commit_counter) >= skip:
            raise SimulatedCrash("stopped on purpose")
        return original_commit(self, *args)

    with mock.patch.object(Table, "_commit", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@dataclass
class WorkMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Collect Spark metrics for jobs run in the block. They are populated only once it exits."""
    context = spark.sparkContext._jsc.sc()
    metrics = WorkMetrics()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker, metrics.jobs = spark.sparkContext.statusTracker(), len(job_ids)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
            metrics.rows_written += stage.outputRecords()
