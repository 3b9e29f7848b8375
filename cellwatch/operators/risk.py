"""Enrich orders with the financial risk of their billing accounts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import finite, negative_part, positive_part
from cellwatch.layout import ACCOUNT_COL, ACCOUNT_SALT_COL
from cellwatch.operators.joins import adaptive_left_join


def attach_risk(orders: DataFrame, risk: DataFrame) -> DataFrame:
    """Left join each order to all risk rows of its account. Unmatched orders get a null ``risk``.

    Adds ``matched``, ``risk``, and its negative and positive parts ``risk_neg`` and ``risk_pos``.
    """
    risk_amounts = _select_risk_amounts(risk).selectExpr("*", "true AS matched")
    return _left_join_on_account(
        orders, risk_amounts, right_is_unique=False
    ).withColumns(
        {
            "matched": F.isnotnull("matched"),
            "risk_neg": negative_part("risk"),
            "risk_pos": positive_part("risk"),
        }
    )


def summarize_accounts(risk: DataFrame) -> DataFrame:
    """Pre-aggregate the risk rows to one row per account for downstream aggregations.

    Joining orders to this summary and weighting them by ``matches`` gives the same aggregates as
    ``attach_risk`` while avoiding its many-to-many join fan-out.
    """
    return (
        _select_risk_amounts(risk)
        .groupBy(ACCOUNT_COL)
        .agg(
            F.count("*").alias("matches"),
            F.count("risk").alias("n_risks"),
            F.sum(negative_part("risk")).alias("risk_neg"),
            F.sum(positive_part("risk")).alias("risk_pos"),
            F.max("risk").alias("max_risk"),
        )
    )


def attach_account_summaries(
    orders: DataFrame, account_summaries: DataFrame, cluster_by: str | None = None
) -> DataFrame:
    """Left join each order to its account summary, preserving the row count.

    If both sides come from the same ``AccountBuckets``, neither is shuffled or broadcast.
    """
    return _left_join_on_account(orders, account_summaries, cluster_by=cluster_by)


def _left_join_on_account(
    orders: DataFrame, account_df: DataFrame, **join_options: Any
) -> DataFrame:
    if ACCOUNT_SALT_COL in account_df.columns:
        if ACCOUNT_SALT_COL in orders.columns:
            return orders.join(
                account_df.hint("merge"), [ACCOUNT_COL, ACCOUNT_SALT_COL], "left"
            )
        account_df = account_df.where(f"{ACCOUNT_SALT_COL} = 0").drop(ACCOUNT_SALT_COL)
    return adaptive_left_join(orders, account_df, ACCOUNT_COL, **join_options)


def _select_risk_amounts(risk: DataFrame) -> DataFrame:
    join_keys = (
        [ACCOUNT_COL, ACCOUNT_SALT_COL]
        if ACCOUNT_SALT_COL in risk.columns
        else [ACCOUNT_COL]
    )
    return risk.where(f"{ACCOUNT_COL} IS NOT NULL").select(
        *join_keys, finite("mtt_rk_12").alias("risk")
    )
