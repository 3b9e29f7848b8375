"""Row-wise error metrics between actual and predicted signals.

Each metric is computed across the given columns of a single row, not over time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def mse(actual: Sequence[str], predicted: Sequence[str]) -> Column:
    """Mean squared error."""
    return F.expr(_mean_square_expr(_abs_error_exprs(actual, predicted)))


def mae(actual: Sequence[str], predicted: Sequence[str]) -> Column:
    """Mean absolute error."""
    return F.expr(_mean_expr(_abs_error_exprs(actual, predicted)))


def median_ae(actual: Sequence[str], predicted: Sequence[str]) -> Column:
    """Median absolute error, which equals the mean for up to two signals."""
    errors = _abs_error_exprs(actual, predicted)
    if len(errors) > 2:
        sorted_errors = f"sort_array(array({', '.join(errors)}))"
        errors = [
            f"{sorted_errors}[{(len(errors) - 1) // 2}]",
            f"{sorted_errors}[{len(errors) // 2}]",
        ]
    return F.expr(_mean_expr(errors))


def r2(actual: Sequence[str], predicted: Sequence[str]) -> Column:
    """Coefficient of determination. For constant actual values: 1 for a perfect fit, else 0."""
    errors = _abs_error_exprs(actual, predicted)
    variance = _mean_square_expr(
        f"({y_true} - {_mean_expr(actual)})" for y_true in actual
    )
    r2_expr = f"1 - try_divide({_mean_square_expr(errors)}, {variance})"
    return F.expr(f"coalesce({r2_expr}, double({' + '.join(errors)} = 0))")


def mape(actual: Sequence[str], predicted: Sequence[str]) -> Column:
    """Mean absolute percentage error as a fraction. Denominators are at least machine epsilon."""
    relative_errors = (
        f"{error} / greatest(abs({y_true}), {sys.float_info.epsilon}D)"
        for y_true, error in zip(actual, _abs_error_exprs(actual, predicted))
    )
    return F.expr(_mean_expr(relative_errors))


def ensemble_mean(metric: str, models: Sequence[str]) -> Column:
    """Mean of the ``<metric>_<model>`` columns across models, ignoring nulls."""
    columns = [f"{metric}_{model}" for model in models]
    total = " + ".join(f"coalesce({column}, 0D)" for column in columns)
    non_null_count = " + ".join(f"int(isnotnull({column}))" for column in columns)
    return F.expr(f"try_divide({total}, {non_null_count})")


def _abs_error_exprs(actual: Sequence[str], predicted: Sequence[str]) -> list[str]:
    return [
        f"abs({y_true} - {y_pred})"
        for y_true, y_pred in zip(actual, predicted, strict=True)
    ]


def _mean_expr(terms: Iterable[str]) -> str:
    terms = list(terms)
    return f"(({' + '.join(terms)}) * {1 / len(terms)}D)"


def _mean_square_expr(terms: Iterable[str]) -> str:
    return _mean_expr(f"{term} * {term}" for term in terms)
