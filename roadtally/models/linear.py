"""Linear and logistic models, fitted with MLlib, saved as tables and applied as SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from roadtally.session import create_small_df
from roadtally.sources.schemas import REAL, TEXT, TableSpec, columns
from roadtally.sources.warehouse import Table, Warehouse

_INTERCEPT = "(intercept)"


class Term(NamedTuple):
    """A feature's coefficient and its training mean, which is used to impute nulls."""

    feature: str
    coefficient: float
    mean: float


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a weighted sum of feature columns, which must be finite or null."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def value(self) -> Column:
        """Return the linear prediction, which is never null."""
        term_exprs = (
            f" + {t.coefficient}D * coalesce({t.feature}, {t.mean}D)"
            for t in self.terms
        )
        return expr(f"{self.intercept}D{''.join(term_exprs)}")

    def probability(self) -> Column:
        """Return the logistic model's predicted probability, which is never null."""
        return 1 / (1 + exp(-self.value()))

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Overwrite the table `name` with this model, one row per term."""
        table = _model_table(warehouse, name)
        terms = [Term(_INTERCEPT, self.intercept, 1.0), *self.terms]
        table.overwrite(create_small_df(warehouse.spark, terms, table.spec.schema))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> LinearModel:
        """Load the model saved under `name`."""
        terms = {
            row.feature: Term(*row)
            for row in _model_table(warehouse, name).read().collect()
        }
        if _INTERCEPT not in terms:
            raise LookupError(f"No model has been saved as {name}.")
        return cls(terms.pop(_INTERCEPT).coefficient, tuple(sorted(terms.values())))


def fit_linear_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, prior: float
) -> LinearModel:
    """Fit a least-squares model in two passes. With no examples, the model predicts `prior`."""
    count, _, means = _compute_training_stats(examples, feature_cols, label_col)
    if not count:
        return LinearModel(float(prior))
    # A small L2 penalty keeps the equations solvable with few examples or collinear features.
    return _fit(
        LinearRegression(solver="normal", regParam=1e-3), examples, means, label_col
    )


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, prior_weight: int
) -> LinearModel:
    """Fit a logistic regression with non-negative coefficients.

    L2 regularisation carries the weight of about `prior_weight` examples, which stabilises the fit
    for a small fleet and has little effect on a large one. Unless both classes are present, the
    model predicts the smoothed base rate.
    """
    count, positive_rate, means = _compute_training_stats(
        examples, feature_cols, label_col
    )
    if positive_rate in (None, 0, 1):
        positives = (positive_rate or 0) * count
        return LinearModel(math.log((positives + 1) / (count - positives + 1)))
    estimator = LogisticRegression(
        regParam=prior_weight / count,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(feature_cols), [0] * len(feature_cols)
        ),
        tol=1e-4,
    )
    return _fit(estimator, examples, means, label_col)


def _compute_training_stats(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> tuple[int, float | None, dict[str, float]]:
    mean_exprs = (f"coalesce(avg(double({name})), 0D)" for name in sorted(feature_cols))
    stats_df = examples.selectExpr("count(*)", f"avg(double({label_col}))", *mean_exprs)
    count, label_mean, *means = stats_df.first()
    return count, label_mean, dict(zip(sorted(feature_cols), means))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    means: dict[str, float],
    label_col: str,
) -> LinearModel:
    # Centring speeds up convergence and makes filling nulls with 0 equivalent to mean imputation.
    centred = ", ".join(
        f"coalesce({name} - {mean}D, 0D)" for name, mean in means.items()
    )
    vector = array_to_vector(expr(f"array({centred})"))
    train_df = examples.select(
        vector.alias("features"), expr(f"double({label_col}) AS label")
    )
    model = estimator.fit(train_df)
    terms = tuple(
        map(Term, means, model.coefficients.toArray().tolist(), means.values())
    )
    return LinearModel(
        model.intercept - sum(t.coefficient * t.mean for t in terms), terms
    )


def _model_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(
        TableSpec(name, columns(feature=TEXT, coefficient=REAL, mean=REAL))
    )
