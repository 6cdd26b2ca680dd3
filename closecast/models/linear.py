"""Ridge regression, a lightweight baseline for the random forest."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from closecast.models.training import NoTrainingRows
from closecast.schemas import FEATURES

L2_PENALTY = 0.01


def fit_ridge(train_df: DataFrame, penalty: float = L2_PENALTY) -> Column:
    """Fit a closed-form ridge regression to ``label`` and return its prediction as an expression over the features.

    Minimises the mean squared error plus ``penalty`` times the squared weights of the standardised features. Spark
    computes the means and then the covariances, and the driver solves a linear system with one equation per feature.
    """
    columns = [*FEATURES, "label"]
    # Use a constant column's value as its mean, so its variance is exactly 0 rather than floating-point noise.
    mean_exprs = [
        f"IF(min({name}) = max({name}), min({name}), avg({name}))" for name in columns
    ]
    means = train_df.selectExpr(*mean_exprs).collect()[0]
    if means[-1] is None:
        raise NoTrainingRows("no complete, labelled bars to train on")
    centred = [f"({name} - {mean!r}D)" for name, mean in zip(columns, means)]

    row_idx, col_idx = np.triu_indices(len(columns))
    upper_triangle = train_df.selectExpr(
        *(f"avg({centred[i]} * {centred[j]})" for i, j in zip(row_idx, col_idx))
    ).collect()[0]
    covariance = np.zeros((len(columns), len(columns)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = list(upper_triangle)

    stddev = np.sqrt(np.diag(covariance)[:-1])
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    weights = scale * np.linalg.solve(
        correlation + penalty * np.eye(len(FEATURES)), covariance[:-1, -1] * scale
    )
    return (
        expr(
            " + ".join(
                f"{term} * {weight!r}D"
                for term, weight in zip(centred, weights.tolist())
            )
        )
        + means[-1]
    )
