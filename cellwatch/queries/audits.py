"""Data-quality reports on the input tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.layout import (
    ACCOUNT_COL,
    ANALYSIS_START,
    RESIDUAL_COLUMNS,
    SERIES_KEY,
    TOP_SERIES,
)
from cellwatch.operators import audits, panel
from cellwatch.operators.dimensions import derive_dimensions
from cellwatch.operators.keys import normalize_keys, unpack_series
from cellwatch.operators.risk import attach_account_summaries
from cellwatch.operators.series import select_top_series
from cellwatch.operators.signals import complete_residuals, compute_residual_signals
from cellwatch.queries.common import Dataset
from cellwatch.runtime import stage


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the inputs that the jobs assume are unique."""
    data = Dataset(spark, data_dir)
    panel_df = normalize_keys(data.panel).withColumnRenamed("recorded_date", "day")
    reports = {
        "order_facts": audits.audit_duplicate_keys(data.orders, ["order_id"]),
        "account_risk": audits.audit_duplicate_keys(data.risk, [ACCOUNT_COL]),
        "series_catalog": audits.audit_duplicate_keys(
            normalize_keys(data.catalog), SERIES_KEY
        ),
        "series_panel": audits.audit_duplicate_keys(panel_df, [*SERIES_KEY, "day"]),
    }
    return _union_reports(reports, "table_name").select(
        "table_name",
        "order_id",
        ACCOUNT_COL,
        *SERIES_KEY,
        "day",
        "n_rows",
        "is_conflict",
    )


def risk_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, orders with no risk value and the join fan-out from duplicate accounts."""
    data = Dataset(spark, data_dir)
    facts = derive_dimensions(data.orders, {})
    return audits.audit_risk_fanout(attach_account_summaries(facts, data.accounts))


def catalog_panel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report series dropped during loading and suspect active cell counts in the catalog."""
    data = Dataset(spark, data_dir)
    panel_df = panel.clean_panel(data.panel)
    catalog = panel.deduplicate_catalog(data.catalog)
    return unpack_series(audits.reconcile_catalog(panel_df, catalog))


def panel_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days missing from each series, which shift its windows and weekly phases."""
    return unpack_series(audits.find_panel_gaps(Dataset(spark, data_dir).series))


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, series, days and windows processed at each stage of the model jobs."""
    data = Dataset(spark, data_dir)
    residuals = stage(
        compute_residual_signals(data.series).select("series", "day", *RESIDUAL_COLUMNS)
    )
    top_series = panel.select_series(
        residuals,
        select_top_series(panel.deduplicate_catalog(data.catalog)),
        TOP_SERIES,
    )
    stages = {
        "all": residuals,
        "top": panel.filter_dates(top_series, ANALYSIS_START, F.current_date()),
        "complete": complete_residuals(residuals),
    }
    return _union_reports(
        {name: panel.compute_panel_shape(df) for name, df in stages.items()}, "stage"
    )


def _union_reports(reports: dict[str, DataFrame], label_col: str) -> DataFrame:
    labeled_dfs = (
        df.selectExpr(f"'{name}' AS {label_col}", "*") for name, df in reports.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)
