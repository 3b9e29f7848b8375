from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch import functions as fn


def evaluate_column(spark, column, inputs, schema="v string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_bank_code(spark):
    # Synthetic account numbers.
    ibans = ["FR0012345678900000000000000", "FR0012", "FR", None]
    assert evaluate_column(spark, fn.bank_code("v"), ibans) == ["12345", "12", "", None]
    assert evaluate_column(spark, fn.bank_code("v", with_branch=True), ibans[:1]) == [
        "1234567890"
    ]


def test_postcode_and_department(spark):
    codes = [" 1000 ", "75001", "97400-12", "", None]
    assert evaluate_column(spark, fn.postcode("v"), codes) == [
        "01000",
        "75001",
        "97400",
        "00000",
        None,
    ]
    assert evaluate_column(spark, fn.department("v"), codes) == [
        "01",
        "75",
        "97",
        "00",
        None,
    ]


def test_email_domain(spark):
    # Synthetic email addresses.
    emails = ["a@b.test", "a@@b.test", "a@b@c", "@b.test", "a@", "ab", None]
    assert evaluate_column(spark, fn.email_domain("v"), emails) == [
        "B.TEST",
        "B.TEST",
        "B",
        *[None] * 4,
    ]


def test_fold_key_normalizes_only_case_and_trailing_spaces(spark):
    raw_keys = ["web", "Web  ", " web", "télé\xa0", "a\t", "  ", None]
    expected = ["WEB", "WEB", " WEB", "TÉLÉ\xa0", "A\t", "", None]
    assert evaluate_column(spark, fn.fold_key("v"), raw_keys) == expected


def test_to_day(spark):
    end_of_day = dt.datetime(2021, 8, 2, 23, 59, 59)
    assert evaluate_column(spark, fn.to_day("v"), [end_of_day], "v timestamp_ntz") == [
        end_of_day.date()
    ]
    assert evaluate_column(spark, fn.to_day("v", "dd/MM/yyyy"), ["02/08/2021"]) == [
        end_of_day.date()
    ]


def test_parse_day_accepts_two_exact_formats(spark):
    valid = ["02/08/2021", " 02/08/2021  ", "2021-08-02"]
    invalid = [
        "31/06/2021",
        "08/23/2021",
        "2/8/2021",
        "2021-08-02T",
        "2021-08-02\n",
        "2021",
        "",
        None,
    ]
    assert evaluate_column(spark, fn.parse_day("v"), valid) == [
        dt.date(2021, 8, 2)
    ] * len(valid)
    assert evaluate_column(spark, fn.parse_day("v"), invalid) == [None] * len(invalid)


def test_finite(spark):
    numbers = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_column(spark, fn.finite("v"), numbers, "v double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_safe_ratio(spark):
    ratio = fn.safe_ratio("a", "b")
    assert evaluate_column(
        spark, ratio, [(1, 2), (1, 0), (None, 2)], "a int, b int"
    ) == [0.5, None, None]


def test_negative_and_positive_parts_handle_null_differently(spark):
    risks = [10.0, -4.0, None]
    assert evaluate_column(spark, fn.negative_part("v"), risks, "v double") == [
        0,
        -4,
        None,
    ]
    assert evaluate_column(spark, fn.positive_part("v"), risks, "v double") == [
        10,
        0,
        0,
    ]


def test_channel_mean_divides_by_active_cell_count(spark):
    rows = [
        (1.0, None, 3.0, 2),
        (None, None, None, 4),
        (1.0, 1.0, 1.0, 0),
        (1.0, 1.0, 1.0, None),
    ]
    mean = fn.channel_mean(["a", "b", "c"], "n")
    assert evaluate_column(
        spark, mean, rows, "a double, b double, c double, n int"
    ) == [2, 0, None, None]


def test_fingerprint_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    assert (
        len(
            set(
                evaluate_column(
                    spark, fn.fingerprint(["a", "b"]), rows, "a string, b string"
                )
            )
        )
        == 5
    )


@pytest.mark.parametrize(
    ("metric", "expected"),
    [
        (fn.mse, [2.5, 0.125, 0]),
        (fn.median_ae, [1.5, 0.25, 0]),
        (fn.mae, [1.5, 0.25, 0]),
        (fn.r2, [-1.5, 0, 1]),
        (fn.mape, [5 / 6, 2**50, 0]),
    ],
)
def test_metrics_for_two_signals(spark, metric, expected):
    rows = [(1.0, 3.0, 2.0, 1.0), (0.0, 0.0, 0.5, 0.0), (0.0, 0.0, 0.0, 0.0)]
    schema = "a double, b double, p double, q double"
    assert evaluate_column(
        spark, metric(["a", "b"], ["p", "q"]), rows, schema
    ) == pytest.approx(expected)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1, max_size=5)
)
def test_median_absolute_error_for_any_number_of_signals(spark, signals):
    actual, predicted = (
        [f"double({value})" for value in vector] for vector in zip(*signals)
    )
    expected = np.median([abs(a - p) for a, p in signals])
    assert spark.range(1).select(fn.median_ae(actual, predicted)).first()[0] == expected


def test_ensemble_mean_ignores_null_model_scores(spark):
    mean = fn.ensemble_mean("mse", ["a", "b", "c"])
    rows = [(1.0, None, 3.0), (None, None, None)]
    assert evaluate_column(
        spark, mean, rows, "mse_a double, mse_b double, mse_c double"
    ) == [2, None]
