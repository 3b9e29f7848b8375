"""Test monthly partitioning of daily tables and partition pruning on read."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import contextmanager
from pathlib import Path

import pytest

from cellwatch.layout import PANEL_PAIRS, RATIOS
from cellwatch.plans.generate import generate_series, store_shares
from cellwatch.runtime import session_setting, stage
from cellwatch.sources.batches import Batch
from cellwatch.sources.months import MONTH_COLUMN
from cellwatch.sources.tables import Table
from tests.support import assert_same_rows, get_physical_plan

DAILY_TABLES = ("cell_daily_stats", "series_days", "shares")
JUNE_DATE_RANGE = (dt.date(2021, 6, 1), dt.date(2021, 6, 30))


@pytest.fixture(scope="module")
def stored(odd, tmp_path_factory):
    dimensions = {"brand": "device_brand_label", "month": "string(order_id % 2)"}
    target = str(tmp_path_factory.mktemp("months"))
    return generate_series(
        odd.orders, odd.risk, target, dimensions=dimensions, namespace="months"
    )


@contextmanager
def only_june_readable(stored):
    """Temporarily corrupt all partitions except June so that reading any of them fails."""
    files = Path(stored.snapshot.target).rglob(f"{MONTH_COLUMN}=*/*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if "2021-06-01" not in file.parent.name
    }
    try:
        for file, content in backups.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in backups.items():
            file.write_bytes(content)


@pytest.mark.parametrize("table", DAILY_TABLES)
def test_partitions_by_month_with_default_partition_for_null_days(stored, table):
    partition_dirs = {
        Path(file).parent.name for file in stored.table(table).inputFiles()
    }
    months = ("2021-05-01", "2021-06-01", "2021-07-01", "__HIVE_DEFAULT_PARTITION__")
    assert partition_dirs == {f"{MONTH_COLUMN}={month}" for month in months}
    assert not stored.table(table).where("day IS NULL").isEmpty()


def test_join_on_days_prunes_month_partitions(spark, stored):
    days = stored.table("daily_totals").where("dayofyear(day) IN (160, 170)")
    expected = stored.table("shares").join(days, "day", "semi").toArrow()
    sql_count = spark.sql(f"""
        SELECT count(*) FROM months.shares s JOIN months.daily_totals t
        ON s.day = t.day AND s.{MONTH_COLUMN} = trunc(t.day, 'month')
        WHERE dayofyear(t.day) IN (160, 170)
    """)
    with only_june_readable(stored):
        assert_same_rows(
            stored.on_days("shares", days).select(expected.column_names), expected
        )
        assert sql_count.first()[0] == len(expected) > 0


def test_union_of_adjacent_periods_equals_full_period(stored):
    start_day = dt.date(2021, 5, 30)
    end_day = dt.date(2021, 7, 2)
    periods = stored.period(start_day, dt.date(2021, 6, 9)), stored.period(
        dt.date(2021, 6, 10), end_day
    )
    assert_same_rows(periods[0].union(periods[1]), stored.period(start_day, end_day))


def test_period_ratios_are_joined_only_once(spark, stored):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_physical_plan(stored.period(*JUNE_DATE_RANGE))
    last_join_keys, first_join_keys = re.findall(r"Join \[(.*?)\]", plan)
    assert "day#" in last_join_keys and "day#" not in first_join_keys


def test_wide_ratio_projection_skips_whole_stage_codegen(
    spark, odd, stored, monkeypatch
):
    original_write, plans = Table._write, []

    def spy_write(table, df):
        plans.append(get_physical_plan(df))
        return original_write(table, df)

    totals = stored.table("daily_totals")
    half_total_exprs = (
        f"{name} / 2 AS p{n + 1}_{name}" for name in RATIOS.values() for n in range(12)
    )
    wide = stage(totals.selectExpr("day", *half_total_exprs))
    monkeypatch.setattr(Table, "_write", spy_write)
    with session_setting(spark, "spark.sql.adaptive.enabled", False):
        shares = store_shares(odd.new_run("shares"), totals, [], wide, PANEL_PAIRS)
    (ratio_projection,) = (
        line for line in plans[0].splitlines() if "AS p_sum_0#" in line
    )
    assert "*(" not in ratio_projection
    assert shares.dropna(subset="day").select("c_tot_11").distinct().collect() == [
        (0.5,)
    ]


def test_partitioned_table_can_be_empty_but_rejects_append(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "int(id) AS part")
    Table(spark, str(tmp_path), name="no_parts", folder_by="part").replace(
        df.where("id < 0")
    )
    assert (spark.table("no_parts").columns, spark.table("no_parts").count()) == (
        df.columns,
        0,
    )
    with pytest.raises(ValueError, match="replaced whole"):
        Table(spark, str(tmp_path)).append(df, Batch("loads"))
