from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

import pytest

from cellwatch.layout import PANEL_PAIRS, DimensionPair
from cellwatch.operators import cells, series
from cellwatch.operators.risk import summarize_accounts
from tests.support import assert_same_rows, values

PAIR = [DimensionPair(1, "a", "b")]


def make_facts(spark, orders):
    """Build a fact DataFrame from (cell value, account, price) order tuples."""
    rows = [
        (a, "x", account, price and Decimal(price), dt.datetime(2021, 1, 2))
        for a, account, price in orders
    ]
    return spark.createDataFrame(
        rows,
        "a string, b string, idnt_comp_fact string, total_price_ttc decimal(18, 2), "
        "loaded_at timestamp_ntz",
    )


def compute_pair_stats(spark, orders, risks=()):
    risk_df = spark.createDataFrame(
        list(risks), "idnt_comp_fact string, mtt_rk_12 double"
    )
    return cells.compute_cell_stats(
        make_facts(spark, orders), summarize_accounts(risk_df), PAIR
    )


def make_account_summary(spark, weights):
    """Build an account summary from a mapping of account to risk row count."""
    return spark.createDataFrame(
        [(account, weight, weight, 0.0, 0.0) for account, weight in weights.items()],
        "idnt_comp_fact string, matches long, n_risks long, risk_neg double, risk_pos double",
    )


def test_price_statistics_use_population_stddev(spark):
    row = compute_pair_stats(
        spark, [("p", None, "10"), ("p", None, "30"), ("p", None, None)]
    ).first()
    assert row[3:10] == (3, 40, 20, 10, 0.5, 10, 30)


def test_stddev_is_exact_for_large_nearly_equal_prices(spark):
    prices = ["9999999999999999.99", "9999999999999999.98"]
    assert (
        compute_pair_stats(spark, [("p", None, price) for price in prices])
        .first()
        .price_std
        == 0.005
    )


def test_stddev_avoids_decimal_overflow_in_sum_of_squares(spark):
    max_price = "9999999999999999.99"
    orders = [
        ("same", "many", max_price),
        *[("apart", None, max_price), ("apart", None, f"-{max_price}")] * 200,
    ]
    stats = compute_pair_stats(spark, orders, [("many", 1.0)] * 300)
    assert values(stats, "price_std", order="val_1") == [pytest.approx(1e16), 0]


def test_stddev_is_exact_across_price_magnitudes_and_spreads(spark):
    rng = random.Random(0)
    weights = {None: 1, "many": 300}
    midpoints = [factor * 10**n for n in range(18) for factor in (1, -1, 5, -7)]
    cents_by_cell = {
        f"{midpoint} {spread}": [
            (a, midpoint + rng.randint(-spread, spread)) for a in [*weights] * 3
        ]
        for midpoint in midpoints
        for spread in (0, 2, 10**9, 10**17)
    }
    orders = [
        (cell, a, f"{price}e-2")
        for cell, prices in cents_by_cell.items()
        for a, price in prices
    ]
    for row in compute_pair_stats(spark, orders, [("many", 1.0)] * 300).collect():
        prices = [
            price
            for account, price in cents_by_cell[row.val_1]
            for _ in range(weights[account])
        ]
        assert row.price_std == pytest.approx(
            statistics.pstdev(prices) / 100, rel=1e-13, abs=0
        )


def test_sum_and_stddev_are_exact_for_a_trillion_orders_per_cell(spark):
    rng = random.Random(1)
    weights = {"one": 1, "third": 10**12 // 3, "rest": 2 * 10**12 // 3}
    max_cents = 10**18 - 1
    # Cover prices on both sides of a carry boundary, mixed signs and maximum digit values.
    cases = [(10**n - 1, 10**n, 10**n + 1) for n in (0, 6, 12)]
    cases += [
        (max_cents, max_cents, max_cents),
        (max_cents - 1, max_cents, max_cents),
        (0, -max_cents, -max_cents),
        (1, max_cents, -max_cents),
        (max_cents, 0, 0),
    ]
    cases += [tuple(rng.randint(-(10**n), 10**n) for _ in weights) for n in range(18)]
    cases += [
        (price - 1, price, price)
        for price in (rng.randint(0, max_cents) for _ in range(200))
    ]
    orders = [
        (str(cell), account, f"{price}e-2")
        for cell, prices in enumerate(cases)
        for account, price in zip(weights, prices)
    ]
    stats = cells.compute_cell_stats(
        make_facts(spark, orders), make_account_summary(spark, weights), PAIR
    )
    stats_by_cell = {int(row.val_1): row for row in stats.collect()}
    n = sum(weights.values())
    for cell, prices in enumerate(cases):
        total, sum_squares = (
            sum(w * p**k for w, p in zip(weights.values(), prices)) for k in (1, 2)
        )
        stddev = math.sqrt((n * sum_squares - total**2) / n**2) / 100
        assert stats_by_cell[cell].price_sum == Decimal(f"{total}e-2")
        assert stats_by_cell[cell].price_std == pytest.approx(stddev, rel=1e-13, abs=0)


def test_merged_daily_moments_match_single_pass_statistics(spark):
    prices = ["9999.99", "0.01", "-10000.00", "123456789012.34", None, "-0.01"]
    facts = make_facts(
        spark, [*(("p", "two", price) for price in prices), ("unpriced", None, None)]
    )
    dated_facts = facts.selectExpr(
        "*", "date_from_unix_date(hash(total_price_ttc) % 3) AS day"
    )
    accounts = make_account_summary(spark, {"two": 2})
    daily_moments = cells.merge_moments(
        cells.compute_order_moments(dated_facts, accounts, PAIR)
    )
    merged = cells.with_statistics(cells.merge_moments(daily_moments, daily=False))
    single_pass = cells.compute_cell_stats(facts, accounts, PAIR)
    assert sorted(merged.select(single_pass.columns).collect()) == sorted(
        single_pass.collect()
    )
    unpriced = merged.where("val_1 = 'unpriced'").first()
    assert (unpriced.count_tot, unpriced.price_sum, unpriced.price_std) == (
        1,
        None,
        None,
    )


def test_risk_averages_use_separate_denominators(spark):
    orders = [("p", "up", "1"), ("p", "down", "1"), ("p", "unknown", "1")]
    row = compute_pair_stats(spark, orders, [("up", 10.0), ("down", -4.0)]).first()
    assert row[10:] == pytest.approx((6, -4, 10, 3, -2, 10 / 3))


def test_duplicate_risk_rows_are_weighted_without_join_fanout(spark):
    row = compute_pair_stats(
        spark, [("p", "hot", "2")] * 50_000, [("hot", 1.0)] * 50_000
    ).first()
    assert (row.count_tot, row.price_sum, row.frisk_tot_sum) == (2.5e9, 5e9, 2.5e9)


def test_widen_stats_zero_fills_unmatched_cells_and_preserves_null_statistics(spark):
    stats = compute_pair_stats(
        spark, [("p", None, "-5"), ("p", None, "5"), (None, None, "5")]
    )
    keys = spark.createDataFrame(
        [(None, "x"), ("p", "x"), ("q", "x")], "a string, b string"
    )
    wide = series.widen_stats(keys, stats, PAIR)
    assert values(wide, "p1_count_tot", "p1_price_rsd", order="a") == [
        (0, 0),
        (2, None),
        (0, 0),
    ]


def test_coverage_averages_over_active_cells(spark):
    pairs = [
        DimensionPair(1, "a", "b"),
        DimensionPair(2, "a", "c"),
        DimensionPair(3, "b", "c"),
    ]
    rows = [("p", "q", "r"), (None, None, "r")]
    keys = spark.createDataFrame(rows, "a string, b string, c string")
    active_days = spark.createDataFrame(
        [(1, "p", "q", 10), (3, "q", "r", 20), (3, None, "r", 30)],
        "pair_id int, val_1 string, val_2 string, active_days int",
    )
    coverage = series.compute_series_coverage(keys, active_days, pairs, n_days=30)
    assert values(coverage, "st_0", "st_1", "st_2", order="a") == [
        (0, 0, 0),
        (10, 0, 20),
    ]
    assert values(coverage, "bst_0", "bst_1", "bst_2", order="a") == [
        (0, 0, 0),
        (1, 0, 1),
    ]
    summary = values(
        coverage, "somme_bool", "avg_steps", "avg_steps_percent", order="a"
    )
    assert summary == [(0, None, None), (2, 15, 0.5)]


@pytest.mark.parametrize(
    ("coverages", "counts"),
    [
        ([0.0, 0.1, 0.3 - 1e-13, 0.3 - 1e-9, 0.4, None], [1, 1, 1, 2]),
        ([0.5, 0.5], [0, 0, 0, 2]),
        ([None], []),
    ],
)
def test_histogram_bin_edges(spark, coverages, counts):
    df = spark.createDataFrame(list(zip(coverages)), "avg_steps_percent double")
    assert (
        values(series.compute_coverage_histogram(df, bins=4), "n_series", order="bin")
        == counts
    )


def test_active_days_from_facts_and_volumes_match(odd):
    facts_near_epoch = odd.facts.selectExpr("* EXCEPT (day)", "day - 18790 AS day")
    assert_same_rows(
        cells.compute_cell_active_days(facts_near_epoch, PANEL_PAIRS),
        cells.count_active_days(cells.compute_cell_volumes(odd.facts, PANEL_PAIRS)),
    )


def test_shares_sum_to_one_per_pair_and_day(odd):
    volumes = cells.compute_cell_volumes(odd.facts, PANEL_PAIRS)
    shares = cells.with_shares(volumes, cells.daily_totals(odd.facts))
    for row in (
        shares.groupBy("pair_id", "day").sum("count_share", "price_share").collect()
    ):
        assert row[2] == pytest.approx(1)
        assert row[3] is None or row[3] == pytest.approx(1)
