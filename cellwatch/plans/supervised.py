"""Supervised detection: train models on orders, using financial risk as the anomaly label.

Models are saved atomically and overwrite any previous version. If the training set is empty, no
model is fitted or saved; the jobs log a warning and return a neutral prediction for every
example.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.layout import CELL_KEY, PANEL_PAIRS, PRICE_COL, RATIOS, SERIES_KEY
from cellwatch.models.base import save_model_atomically
from cellwatch.models.supervised import (
    build_order_risk_classifier,
    build_series_risk_regressor,
)
from cellwatch.operators import cells, series
from cellwatch.operators.dimensions import derive_dimensions, get_order_dimensions
from cellwatch.operators.risk import attach_account_summaries, summarize_accounts
from cellwatch.runtime import limit_codegen_method_size, run_concurrently, stage

log = logging.getLogger(__name__)


def learn_order_risk(
    orders: DataFrame, risk: DataFrame, holdout_start: dt.date, model_path: str
) -> DataFrame:
    """Train a classifier for orders from accounts with positive risk. The account is not a feature.

    Trains on the orders before ``holdout_start`` and saves the pipeline at ``model_path``.
    Returns every dated order with a known risk, with its ``label`` and predicted ``probability``.
    """
    dimensions = get_order_dimensions()
    facts = attach_account_summaries(
        derive_dimensions(orders, dimensions), summarize_accounts(risk)
    )
    examples, train_df, n_train = _split_train_holdout(
        facts.dropna(subset=["day", "max_risk"]).selectExpr(
            "order_id", "day", *dimensions, PRICE_COL, "max_risk > 0 AS label"
        ),
        holdout_start,
    )
    output_columns = ("order_id", "day", "is_holdout", "label")
    if not n_train:
        return examples.select(*output_columns, F.lit(0.5).alias("probability"))
    model = build_order_risk_classifier(list(dimensions), n_train).fit(train_df)
    model = _save_and_reload(model, model_path)
    probability = vector_to_array(F.col("probabilities"))[1].alias("probability")
    return model.transform(examples).select(*output_columns, probability)


def learn_series_risk(
    orders: DataFrame, risk: DataFrame, holdout_start: dt.date, model_path: str
) -> DataFrame:
    """Train a regressor that predicts a series day's risk per order from its cells' daily shares.

    The ``label`` is the mean of ``frisk_avg_pos`` over the series' cells that had orders. Trains on
    the days before ``holdout_start`` and saves the pipeline at ``model_path``. Returns
    every labeled series day with its ``prediction``.
    """
    facts = derive_dimensions(orders)
    n_pairs = len(PANEL_PAIRS)

    def stage_daily_stats() -> DataFrame:
        stats = cells.compute_cell_daily_stats(
            facts, stage(summarize_accounts(risk)), PANEL_PAIRS
        )
        return stage(
            stats.selectExpr(*CELL_KEY, "day", *RATIOS.values(), "frisk_avg_pos")
        )

    # Materialize accounts and series days, since their joins check their size before reading them.
    observed_days, daily_stats = run_concurrently(
        orders.sparkSession,
        lambda: stage(series.distinct_series_days(facts, SERIES_KEY)),
        stage_daily_stats,
    )
    wide_stats = series.widen_daily_stats(observed_days, daily_stats, PANEL_PAIRS)
    risk_sum_expr = " + ".join(f"p{n + 1}_frisk_avg_pos" for n in range(n_pairs))
    active_cells_expr = " + ".join(
        f"int(p{n + 1}_count_tot > 0)" for n in range(n_pairs)
    )
    ratios = series.ratio_columns(n_pairs)
    examples, train_df, n_train = _split_train_holdout(
        series.normalize_by_daily_totals(wide_stats, cells.daily_totals(facts), n_pairs)
        .selectExpr(
            *SERIES_KEY,
            "day",
            *ratios,
            f"try_divide({risk_sum_expr}, {active_cells_expr}) AS label",
        )
        .dropna(subset="label"),
        holdout_start,
    )
    output_columns = (*SERIES_KEY, "day", "is_holdout", "label")
    if not n_train:
        return examples.select(*output_columns, F.lit(0.0).alias("prediction"))
    with limit_codegen_method_size(orders.sparkSession):
        model = build_series_risk_regressor(SERIES_KEY, ratios).fit(train_df)
    model = _save_and_reload(model, model_path)
    return model.transform(examples).select(*output_columns, "prediction")


def _split_train_holdout(
    examples: DataFrame, holdout_start: dt.date
) -> tuple[DataFrame, DataFrame, int]:
    """Return all examples with an ``is_holdout`` flag, the training set, and its row count."""
    examples = stage(examples.withColumn("is_holdout", F.col("day") >= holdout_start))
    train_df = examples.where("NOT is_holdout")
    if not (n_train := train_df.count()):
        log.warning("there is no example before %s to learn from", holdout_start)
    return examples, train_df, n_train


def _save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save the model and reload it to drop its training summary.

    The summary references the session, which Spark 4.1 can no longer serialize into a task once it
    has used an ``Observation``. Every table write uses one.
    """
    save_model_atomically(model, path)
    return PipelineModel.load(path)
