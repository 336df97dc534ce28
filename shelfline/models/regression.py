"""Least absolute deviations (LAD) regression, which MLlib does not provide."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floor on the absolute residual, in units, so that exactly fitted examples do not dominate the sample weights.
MIN_RESIDUAL = 0.5
# Strength of the L2 regularisation towards the prior; it only matters when there are few examples.
PRIOR_STRENGTH = 50.0
WEIGHT_TOLERANCE = 1e-3


def weighted_sum(weights: Mapping[str, float]) -> Column:
    return F.expr(
        " + ".join(f"{name} * {weight!r}D" for name, weight in weights.items())
    )


def fit_lad_regression(
    examples: DataFrame,
    label_col: str,
    prior: Mapping[str, float],
    tolerance: float = WEIGHT_TOLERANCE,
) -> dict[str, float]:
    """Fit weights for the features named in ``prior`` that minimise the absolute error on ``label_col``.

    Uses iteratively reweighted least squares (IRLS). Each iteration is one scan that aggregates the
    examples into a matrix with one row per feature. Iteration stops once no weight changes by more than
    ``tolerance``; it converges because each step decreases a strictly convex loss. Returns the prior
    if there are no examples.
    """
    features = list(prior)
    prior_weights = np.array(list(prior.values()))
    sums_sql = ", ".join(
        f"zeroifnull(sum(weight * {row} * {column}))"
        for row in features
        for column in [*features, label_col]
    )
    weights, max_delta = dict(prior), np.inf
    while max_delta > tolerance:
        residual = F.greatest(
            F.abs(F.col(label_col) - weighted_sum(weights)), F.lit(MIN_RESIDUAL)
        )
        sums = (
            examples.withColumn("weight", 1 / residual)
            .selectExpr(f"array({sums_sql})")
            .first()[0]
        )
        system = np.reshape(sums, (len(features), -1))
        solution = np.linalg.lstsq(
            system[:, :-1] + PRIOR_STRENGTH * np.eye(len(features)),
            system[:, -1] + PRIOR_STRENGTH * prior_weights,
            rcond=None,
        )[0]
        max_delta = np.abs(solution - list(weights.values())).max()
        weights = dict(zip(features, solution.tolist()))
    return weights
