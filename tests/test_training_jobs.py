"""Tests for accuracy and data leakage in training jobs, which have no fixed expected output."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cellwatch.layout import SERIES_KEY
from cellwatch.models.training import TrainingSettings
from cellwatch.operators.scoring import score_panel
from cellwatch.plans import supervised
from cellwatch.queries import forecasts
from cellwatch.sources.tables import Table
from tests.support import assert_close, assert_same_rows, collect_by_key

FAST_TRAINING_SETTINGS = TrainingSettings(epochs=4, batch_size=8)
HOLDOUT_DATE = dt.date(2021, 6, 25)


def test_recurrent_variants_outperform_zero_baseline(spark, medium_dir):
    holdout_df = forecasts.forecast_recurrent_variants(spark, medium_dir).where(
        "is_holdout"
    )
    beats_baseline = "2 * avg(mse) < avg(pow(mean_count_r, 2) + pow(mean_price_r, 2))"
    outcomes = dict(
        holdout_df.groupBy("model_name").agg(F.expr(beats_baseline)).collect()
    )
    assert outcomes == {"rnn": True, "gru": True, "stckgru": True, "stck": True}


def test_order_risk_retains_all_edge_case_examples(odd, odd_sql, tmp_path):
    result = supervised.learn_order_risk(
        odd.orders, odd.risk, HOLDOUT_DATE, f"{tmp_path}/model"
    )
    expected = odd_sql.query(f"""
        SELECT order_id, recorded_date::DATE AS day, day >= '{HOLDOUT_DATE}' AS is_holdout, label
        FROM order_facts JOIN (
            SELECT idnt_comp_fact, max(mtt_rk_12) > 0 AS label
            FROM account_risk WHERE isfinite(mtt_rk_12) GROUP BY ALL
        ) USING (idnt_comp_fact)
        WHERE day IS NOT NULL
        """)
    assert_same_rows(
        result.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )
    assert PipelineModel.load(f"{tmp_path}/model").stages


@pytest.mark.parametrize(
    ("amount", "holdout_start", "probability"),
    [(0.0, HOLDOUT_DATE, 0), (5.0, HOLDOUT_DATE, 1), (5.0, dt.date(2000, 1, 1), 0.5)],
)
def test_order_risk_with_single_class_or_empty_training_set(
    odd, tmp_path, amount, holdout_start, probability
):
    risk = odd.risk.withColumn("mtt_rk_12", F.lit(amount))
    result = supervised.learn_order_risk(
        odd.orders, risk, holdout_start, f"{tmp_path}/model"
    )
    assert result.select("probability").distinct().collect() == [(probability,)]


def test_order_risk_runs_after_table_write_in_same_session(odd, tmp_path):
    orders = Table(odd.spark, f"{tmp_path}/orders").replace(odd.orders)
    assert supervised.learn_order_risk(
        orders, odd.risk, HOLDOUT_DATE, f"{tmp_path}/model"
    ).collect()


def test_series_risk_retains_all_edge_case_examples(odd, odd_sql, tmp_path):
    result = supervised.learn_series_risk(
        odd.orders, odd.risk, HOLDOUT_DATE, f"{tmp_path}/model"
    )
    expected = {}
    for row in odd_sql["widen_series_daily_stats"].to_pylist():
        if risks := [row[f"p{n}"][-1] for n in range(1, 13) if row[f"p{n}"][0] > 0]:
            key = (*(row[name] for name in SERIES_KEY), row["day"])
            expected[key] = (row["day"] >= HOLDOUT_DATE, np.mean(risks))
    assert_close(
        collect_by_key(result.where("abs(prediction) < 1e9").drop("prediction")),
        expected,
    )


@pytest.mark.parametrize(
    "learn", [supervised.learn_order_risk, supervised.learn_series_risk]
)
def test_risk_models_are_deterministic_ignore_holdout_and_overwrite_saved_model(
    odd, tmp_path, learn
):
    def fit_coefficients(orders):
        learn(orders, odd.risk, HOLDOUT_DATE, f"{tmp_path}/model")
        return PipelineModel.load(f"{tmp_path}/model").stages[-1].coefficients.toArray()

    is_holdout = f"recorded_date >= '{HOLDOUT_DATE}'"
    perturbed_orders = odd.orders.withColumns(
        {
            "total_price_ttc": F.expr(
                f"IF({is_holdout}, -total_price_ttc, total_price_ttc)"
            ),
            "idnt_comp_fact": F.expr(f"IF({is_holdout}, 'HOT', idnt_comp_fact)"),
        }
    )
    baseline = fit_coefficients(odd.orders)
    assert baseline.any()
    np.testing.assert_allclose(fit_coefficients(perturbed_orders), baseline, atol=1e-9)
