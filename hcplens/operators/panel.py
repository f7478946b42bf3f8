"""Least squares regression on a balanced panel with unit and period fixed effects."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import total
from hcplens.functions.linear import dot
from hcplens.workspace import materialise


class PanelFit(NamedTuple):
    """Coefficients in predictor order, their covariance, and a mask of the predictors that vary."""

    coefficients: np.ndarray
    covariance: np.ndarray
    varies: np.ndarray


def fit_panel(
    panel: DataFrame,
    unit_col: str,
    period_col: str,
    outcome_col: str,
    predictors: Sequence[str],
    weight: Column | None = None,
) -> PanelFit:
    """Regress ``outcome_col`` on ``predictors`` after demeaning by unit and by period.

    ``panel`` must have exactly one row per unit and period, and ``weight`` must be positive and
    constant within a unit. The covariance is cluster-robust, clustered by unit. Only cross-product
    sums and one row of means per period are collected to the driver.
    """
    variables = [*predictors, outcome_col]
    weighted_df = panel.withColumn("_weight", F.lit(1.0) if weight is None else weight)
    demeaned_df = _remove_fixed_effects(weighted_df, unit_col, period_col, variables)

    gram_matrix = _compute_gram_matrix(demeaned_df, variables)
    norms = np.sqrt(np.diag(gram_matrix)[:-1])
    has_variance = norms > 1e-6
    # Scale to unit norm before inverting so that the result is insensitive to predictor magnitude.
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=has_variance)
    rescale = np.outer(scale, scale)
    inverse = (
        np.linalg.pinv(gram_matrix[:-1, :-1] * rescale, 1e-10, hermitian=True) * rescale
    )
    coefficients = inverse @ gram_matrix[:-1, -1]

    residual = F.col(outcome_col) - dot(map(F.col, predictors), coefficients.tolist())
    scores = (
        demeaned_df.withColumn("_residual", residual)
        .groupBy(unit_col)
        .agg(
            *(
                F.sum(F.col(name) * F.col("_residual")).alias(name)
                for name in predictors
            )
        )
    )
    return PanelFit(
        coefficients,
        inverse @ _compute_gram_matrix(scores, predictors) @ inverse,
        has_variance,
    )


def _remove_fixed_effects(
    panel: DataFrame, unit_col: str, period_col: str, variables: Sequence[str]
) -> DataFrame:
    """Demean by unit and period, then scale by ``sqrt(weight)`` so OLS gives the weighted fit."""
    unit_window = Window.partitionBy(unit_col)
    weight = F.col("_weight")
    demeaned_df = materialise(
        panel.select(unit_col, period_col, weight, *variables).withColumns(
            {name: F.col(name) - F.avg(name).over(unit_window) for name in variables}
        )
    )
    period_means = demeaned_df.groupBy(period_col).agg(
        *(
            (F.sum(weight * F.col(x)) / F.sum(weight)).alias(f"_mean_{x}")
            for x in variables
        )
    )
    return demeaned_df.join(F.broadcast(period_means), period_col).select(
        unit_col,
        *(
            ((F.col(x) - F.col(f"_mean_{x}")) * F.sqrt(weight)).alias(x)
            for x in variables
        ),
    )


def _compute_gram_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    pairs = combinations_with_replacement(map(F.col, columns), 2)
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = df.agg(
        *(total(x * y) for x, y in pairs)
    ).first()
    return upper + np.triu(upper, 1).T
