"""Linear and logistic models, fitted by MLlib and applied as plain column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column, on that column's original scale."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


def fit_linear(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    reg_param: float = 1e-4,
) -> LinearModel:
    """Fit ridge regression in a single pass. With no training rows, the model always predicts 0."""
    if train_df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(feature_cols, 0.0))
    return _fit(
        LinearRegression(solver="normal", regParam=reg_param),
        train_df,
        feature_cols,
        target,
    )


def fit_huber(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    delta: float,
    num_iterations: int = 2,
) -> LinearModel:
    """Approximate Huber regression from a least-squares fit, capping the influence of residuals at ``delta``.

    Each iteration refits on the previous predictions plus their clipped residuals, so no rows are dropped.
    """
    model = fit_linear(train_df, feature_cols, target)
    for _ in range(num_iterations):
        model = fit_linear(
            train_df, feature_cols, model.value() + clip(target - model.value(), delta)
        )
    return model


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return F.when(F.abs(value) > limit, F.signum(value) * limit).otherwise(value)


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    reg_param: float = 1e-3,
) -> LinearModel:
    """Fit logistic regression. If either class is missing, the model predicts the smoothed positive rate."""
    positives, negatives = train_df.agg(F.count_if(target), F.count_if(~target)).first()
    if not (positives and negatives):
        return LinearModel(
            math.log((positives + 1) / (negatives + 1)),
            dict.fromkeys(feature_cols, 0.0),
        )
    return _fit(
        LogisticRegression(regParam=reg_param, tol=1e-4), train_df, feature_cols, target
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
) -> LinearModel:
    features = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    model = estimator.fit(
        train_df.select(
            features.alias("features"), target.cast("double").alias("label")
        )
    )
    return LinearModel(
        model.intercept,
        dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
    )
