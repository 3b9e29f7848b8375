"""Tests that table writes do not sort or shuffle wide rows."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellwatch.layout import PANEL_PAIRS, RATIOS, SERIES_KEY
from cellwatch.operators import uniqueness
from cellwatch.operators.cells import daily_totals
from cellwatch.plans import generate
from cellwatch.queries.scores import write_results_table
from cellwatch.sources import tables
from cellwatch.sources.tables import DuplicateKeyError, Table
from tests.support import assert_same_rows


def get_last_write_plan(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan
    return plan


def test_wide_daily_tables_write_month_partitions_without_sorting(spark, odd):
    run, pairs = odd.new_run("wide"), PANEL_PAIRS[:2]
    observed_days = generate.store_observed_days(run, odd.facts, SERIES_KEY)
    wide_df = generate.store_series_days(
        run, observed_days, odd.panel_daily_stats(*RATIOS.values()), pairs
    )
    assert ") Sort" not in get_last_write_plan(spark)
    shares = generate.store_shares(
        run, daily_totals(odd.facts), SERIES_KEY, wide_df, pairs
    )
    assert ") Sort" not in get_last_write_plan(spark)
    assert shares.count() == wide_df.count() == observed_days.count() > 0


@pytest.fixture(scope="module")
def generated(odd, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("series"))
    dimensions = {name: odd.dimensions[name] for name in SERIES_KEY[:2]}
    return generate.generate_series(odd.orders, odd.risk, target, dimensions=dimensions)


@pytest.mark.parametrize("table", ["series", "series_days", "shares"])
def test_wide_tables_omit_parquet_statistics_only_for_double_columns(generated, table):
    column_flags = {
        (column["physical_type"] == "DOUBLE", column["is_stats_set"])
        for file in generated.table(table).inputFiles()
        for row_group in pq.read_metadata(file).to_dict()["row_groups"]
        for column in row_group["columns"]
    }
    assert column_flags == {(True, False), (False, True)}


def test_double_columns_without_statistics_can_be_filtered(spark, tmp_path):
    df = spark.range(0, 6, 1, 1).selectExpr("id", "double(nullif(id, 0)) AS share")
    stored_df = Table(spark, str(tmp_path), wide=True).replace(df)
    for condition in (
        "share > 3",
        "share = 2",
        "share IS NULL",
        "share IS NOT NULL AND id < 3",
    ):
        assert_same_rows(stored_df.where(condition), df.where(condition))


def test_unique_fingerprints_skip_full_key_comparison(spark, tmp_path, monkeypatch):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), (NULL, NULL), ('', NULL) AS t(p, q)"
    )
    monkeypatch.setattr(
        tables, "offending_keys", lambda *_: pytest.fail("keys were shuffled")
    )
    assert Table(spark, str(tmp_path), key=["p", "q"]).replace(df).count() == 4


def test_distinct_keys_with_fingerprint_collisions_are_accepted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(uniqueness, "fingerprint", lambda keys: F.col("id") % 2)
    assert Table(spark, str(tmp_path), key=["id"]).replace(spark.range(5)).count() == 5


@pytest.mark.parametrize(
    "key",
    [
        "string(NULL)",
        "double(IF(id = 0, '0', '-0'))",
        "chr(65 + 32 * id) COLLATE UTF8_LCASE",
    ],
)
def test_keys_that_compare_equal_are_rejected_as_duplicates(spark, tmp_path, key):
    with pytest.raises(DuplicateKeyError):
        Table(spark, str(tmp_path), key=["k"]).replace(
            spark.range(2).selectExpr(f"{key} AS k")
        )
