"""Linear models that are trained on all rows and applied as plain column expressions.

Null features are imputed with 0, so 0 must be a neutral value for every feature.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, lit

from skyledger.functions.numbers import total

# L2 penalty, just large enough to make the fit unique when features are constant or collinear.
RIDGE = 0.001

LOGISTIC_TOLERANCE = 0.0001


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit ``label`` by least squares and return the prediction column, or 0 without training rows.

    The normal equations are built from a single aggregation. MLlib would scan the training data
    again to compute its training summary, recomputing any upstream joins.
    """
    terms = [lit(1.0), *map(_or_zero, features), label]
    terms_df = train_df.select(
        *(term.alias(f"term_{index}") for index, term in enumerate(terms))
    )
    pairs = combinations_with_replacement(terms_df.columns, 2)
    sums = terms_df.agg(
        *(total(col(left) * col(right)) for left, right in pairs)
    ).first()

    gram_matrix = np.zeros((len(terms), len(terms)))
    upper_indices = np.triu_indices(len(terms))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = sums
    ridge = RIDGE * max(gram_matrix[0, 0], 1) * np.eye(len(terms) - 1)
    intercept, *weights = np.linalg.solve(
        gram_matrix[:-1, :-1] + ridge, gram_matrix[:-1, -1]
    )
    return _linear_predictor(features, weights, intercept)


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit an MLlib logistic regression and return the probability that ``label`` is true.

    Falls back to Laplace's rule of succession if the training data lacks either class.
    """
    row_count, positive_count = train_df.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    vector = array_to_vector(array(*map(_or_zero, features)))
    examples_df = train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    model = LogisticRegression(regParam=RIDGE, tol=LOGISTIC_TOLERANCE).fit(examples_df)
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def _linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        _or_zero(feature) * float(weight) for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(float(intercept)))


def _or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))
