"""Supervised financial risk models, built as Spark ML pipelines that include feature extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from cellwatch.layout import PRICE_COL

# Precision of the Gaussian prior (L2 penalty) on coefficients. Shrinks rare categories toward zero.
_PRIOR_PRECISION = 5.0


def build_order_risk_classifier(dimensions: Sequence[str], n_examples: int) -> Pipeline:
    """Build a logistic regression of a boolean ``label`` on order dimensions, price and weekday.

    Feature hashing avoids collecting a vocabulary and handles null or unseen categories.
    """
    derived_features = {
        "price_band": f"string(floor(2 * signum({PRICE_COL}) * log2(1 + abs(double({PRICE_COL})))))",
        "weekday": "string(weekday(day))",
        "ships_elsewhere": "string(departement <> departement_livraison)",
        **{f"{name}_is_missing": f"double(isnull({name}))" for name in dimensions},
    }
    return Pipeline(
        stages=[
            _build_sql_transformer({**derived_features, "outcome": "double(label)"}),
            FeatureHasher(
                inputCols=[*dimensions, *derived_features],
                outputCol="features",
                numFeatures=2**16,
            ),
            LogisticRegression(
                labelCol="outcome",
                probabilityCol="probabilities",
                regParam=_PRIOR_PRECISION / n_examples,
                standardization=False,
                maxIter=40,
            ),
        ]
    )


def build_series_risk_regressor(
    key_cols: Sequence[str], ratio_cols: Sequence[str]
) -> Pipeline:
    """Build a single-pass ridge regression of ``label`` on the series key, weekday and ratios.

    Ratios are asinh-transformed (a signed log scale), since order returns make some of them very
    large or negative.
    """
    scaled_ratios = {
        f"{ratio}_damped": f"asinh(coalesce({ratio}, 0D))" for ratio in ratio_cols
    }
    return Pipeline(
        stages=[
            _build_sql_transformer(
                {**scaled_ratios, "weekday": "string(weekday(day))"}
            ),
            FeatureHasher(
                inputCols=[*key_cols, "weekday"],
                outputCol="categories",
                numFeatures=2**10,
            ),
            VectorAssembler(
                inputCols=[*scaled_ratios, "categories"], outputCol="features"
            ),
            # LinearRegression solves the same equations, but rescans the data for its summary.
            GeneralizedLinearRegression(
                family="gaussian", link="identity", regParam=1.0
            ),
        ]
    )


def _build_sql_transformer(column_exprs: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
