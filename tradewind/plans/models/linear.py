"""Linear models, fitted by MLlib and handed back as column expressions so that scoring stays in generated code."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from tradewind.runtime import cached

# Just enough ridge penalty to keep a fit defined when features repeat each other.
_REG_PARAM = 1e-4


def _fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    labelled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    with cached(
        labelled.select("features", label.cast("double").alias("label"))
    ) as training:
        if training.isEmpty():
            return lit(0.0)
        model = estimator.fit(training)
    terms = (
        float(weight) * col(feature)
        for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(float(model.intercept)))


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """The prediction of `label` from the feature columns; 0 if there are no examples."""
    return _fit(
        LinearRegression(solver="normal", regParam=_REG_PARAM),
        examples,
        features,
        label,
    )


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """The probability of `label` given the feature columns; one half if there are no examples."""
    return 1 / (
        1
        + exp(
            -_fit(
                LogisticRegression(regParam=_REG_PARAM, tol=1e-4),
                examples,
                features,
                label,
            )
        )
    )
