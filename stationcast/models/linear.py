"""Lightly regularised linear models. They train in few passes and, unlike trees, can extrapolate."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.models.boosting import to_labelled_vectors

_RIDGE_PENALTY = 0.01
_LOGISTIC_PENALTY = 0.001
_LOGISTIC_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model that scores rows with native column expressions."""

    intercept: float
    coefficients: dict[str, float]

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = [
            f"double('{weight!r}') * `{name}`"
            for name, weight in self.coefficients.items()
        ]
        return F.expr(" + ".join([f"double('{self.intercept!r}')", *terms]))

    def probability(self) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


def fit_ridge(df: DataFrame, features: Sequence[str], label_col: str) -> LinearModel:
    """Fit a ridge regression in a single pass using the normal equations."""
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    return _to_linear_model(
        estimator.fit(to_labelled_vectors(df, features, label_col)), features
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label_col: str) -> LinearModel:
    """Fit a logistic regression to a boolean label."""
    estimator = LogisticRegression(
        family="binomial", regParam=_LOGISTIC_PENALTY, tol=_LOGISTIC_TOLERANCE
    )
    return _to_linear_model(
        estimator.fit(to_labelled_vectors(df, features, label_col)), features
    )


def _to_linear_model(mllib_model, features: Sequence[str]) -> LinearModel:
    return LinearModel(
        mllib_model.intercept,
        dict(zip(features, mllib_model.coefficients.toArray().tolist())),
    )
