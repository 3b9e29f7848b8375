"""Tests that sketch estimates match the exact results within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from cellwatch.layout import PANEL_PAIRS, DimensionPair
from cellwatch.operators.sketches import (
    estimate_active_counts,
    estimate_pair_cardinalities,
    estimate_score_quantiles,
    estimate_frequent_cells,
)
from cellwatch.queries import alerts, dimensions, scores, series
from tests.support import collect_by_key


@pytest.fixture(params=["odd", "medium"])
def tables(request):
    return tuple(
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("dir", "sql")
    )


def approx_within_tolerance(exact):
    return pytest.approx(exact, rel=0.05, abs=3)


def test_pair_cardinality_estimates_are_within_tolerance(spark, tables):
    data_dir, sql = tables
    estimates = collect_by_key(dimensions.approx_pair_cardinalities(spark, data_dir), 2)
    assert len(estimates) == 45
    for exact in sql["build_pair_table"].to_pylist():
        estimate, verdict = estimates[exact["col_1"], exact["col_2"]]
        assert estimate == approx_within_tolerance(exact["cardinality"])
        assert verdict == (
            "keep" if estimate < 950 else "recount" if estimate < 1050 else "drop"
        )
        assert verdict != ("drop" if exact["kept"] else "keep")


def test_active_series_estimates_are_within_tolerance(spark, tables):
    data_dir, sql = tables
    exact = sql.query(
        """
        SELECT period.day, count(*) AS n, count(DISTINCT sid) AS series,
            count(DISTINCT idnt_comp_fact) AS accounts
        FROM (SELECT DISTINCT day FROM facts) period
        JOIN facts ON facts.day BETWEEN period.day - 29 AND period.day
        GROUP BY ALL
        """,
        "facts",
    ).to_pylist()
    assert collect_by_key(series.approx_active_series(spark, data_dir), 1) == {
        (row["day"],): (
            row["n"],
            approx_within_tolerance(row["series"]),
            approx_within_tolerance(row["accounts"]),
        )
        for row in exact
    }


def test_score_quantiles_are_within_rank_error(spark, tables):
    data_dir, _ = tables
    scores_by_channel = {}
    for row in scores.score_all_series(spark, data_dir).where("is_scored").collect():
        scores_by_channel.setdefault(row.end_sales_context_sales_ch, []).append(
            row.mse_auto
        )
    estimates = collect_by_key(alerts.approx_score_quantiles(spark, data_dir), 2)
    assert estimates.keys() == {
        (name, q) for name in scores_by_channel for q in (500, 900, 990, 999)
    }
    for (channel, per_mille), (n, estimate) in estimates.items():
        sorted_scores = sorted(scores_by_channel[channel])
        min_rank = max(math.floor((per_mille - 0.5) * n / 1000), 1)
        max_rank = min(math.ceil((per_mille + 0.5) * n / 1000) + 1, n)
        assert n == len(sorted_scores)
        assert (
            sorted_scores[min_rank - 1] - 1e-12
            <= estimate
            <= sorted_scores[max_rank - 1] + 1e-12
        )


def test_heavy_hitter_estimates_are_within_tolerance(spark, tables):
    data_dir, sql = tables
    total = len(sql["derive_dimensions"])
    cells = sql.query(
        """
        SELECT col_1, col_2, val_1, val_2, n_rows
        FROM all_cells JOIN build_pair_table USING (col_1, col_2)
        WHERE NOT kept AND val_1 IS NOT NULL AND val_2 IS NOT NULL
        """,
        "build_pair_table",
    )
    exact = {tuple(cell): n_rows for *cell, n_rows in zip(*cells.to_pydict().values())}
    estimates = collect_by_key(
        dimensions.heavy_cells_of_dropped_pairs(spark, data_dir), 4
    )
    assert estimates.keys() >= {cell for cell, n in exact.items() if n >= 0.005 * total}
    for cell, (estimate,) in estimates.items():
        assert exact[cell] >= 0.004 * total
        assert estimate == pytest.approx(exact[cell], abs=0.001 * total)


def test_frequent_cells_handle_delimiters_empty_strings_and_unicode(spark):
    cells = [("1:", "2"), ("1", ":2"), ("", "é:"), ("é:", ""), ("😀", "x")]
    facts = spark.createDataFrame([*cells, ("a", None)], "a string, b string")
    estimates = estimate_frequent_cells(facts, [DimensionPair(0, "a", "b")]).select(
        "val_1", "val_2", "estimate"
    )
    assert collect_by_key(estimates, 2) == dict.fromkeys(cells, (1,))
    assert estimate_frequent_cells(facts, []).count() == 0


def test_score_quantiles_when_input_exceeds_sketch_capacity(spark):
    scores_df = spark.range(0, 10**6, 1, 12).selectExpr(
        "struct('a' AS k) AS series", "double(id)"
    )
    for row in estimate_score_quantiles(
        scores_df.toDF("series", "mse_auto"), "k"
    ).collect():
        assert row.estimate == pytest.approx(row.per_mille * 1000, abs=500)


def test_frequent_cells_when_input_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 256 = 1 THEN 'out' ELSE string(id) END"
    facts = spark.range(0, 10**6, 1, 12).selectExpr(f"{value_expr} AS a", "'x' AS b")
    (row,) = estimate_frequent_cells(facts, [DimensionPair(0, "a", "b")]).collect()
    assert row.val_1 == "in" and 5000 <= row.estimate <= 6000


def test_sketches_handle_empty_input(odd):
    empty_df = odd.facts.where("order_id < 0")
    estimates = estimate_pair_cardinalities(empty_df, odd.dimensions)
    assert estimates.select("estimate", "verdict").collect() == [(0, "keep")] * 45
    assert estimate_frequent_cells(empty_df, PANEL_PAIRS).isEmpty()
    assert estimate_active_counts(empty_df).isEmpty()
