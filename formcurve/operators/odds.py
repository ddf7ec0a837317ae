"""Logistic regression with standard errors, for a few predictors and any number of rows.

Each Newton step runs one aggregation to compute the gradient and the Fisher information matrix.
Spark ML's solvers return arbitrarily large coefficients under separation or collinearity; this
module detects that no maximum likelihood estimate exists and returns null. A fit that only reaches
the iteration limit raises an error instead.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from formcurve.functions.expressions import inline_rows, literal, aliased_columns
from formcurve.operators.cleaning import drop_incomplete_rows
from formcurve.session import cached

MAX_STEPS = 60
STEP_TOLERANCE = 1e-9

# An information matrix with a larger condition number is treated as singular.
MAX_CONDITION_NUMBER = 1e12


def fit_logistic_regression(
    df: DataFrame, outcome: str, predictors: Sequence[str]
) -> DataFrame:
    """Return the sample size, odds ratio and coefficient standard error for each term.

    Rows are pre-aggregated by predictor values, so each iteration scans only the grouped counts.
    """
    counts = (
        drop_incomplete_rows(df, [outcome, *predictors])
        .groupBy(*predictors)
        .agg(*aliased_columns(trials="count(*)", successes=f"count_if({outcome})"))
    )
    predictor_exprs = [f"double({name})" for name in predictors]
    with cached(counts) as cached_counts:
        summary = cached_counts.agg(
            *aliased_columns(
                n="coalesce(sum(trials), 0)",
                successes="coalesce(sum(successes), 0)",
                lows=f"array({', '.join(f'min({expr})' for expr in predictor_exprs)})",
                highs=f"array({', '.join(f'max({expr})' for expr in predictor_exprs)})",
            )
        ).first()
        fit = None
        if 0 < summary.successes < summary.n and all(
            np.less(summary.lows, summary.highs)
        ):
            base_odds = summary.successes / (summary.n - summary.successes)
            fit = _fit_coefficients(
                cached_counts,
                predictor_exprs,
                np.array(summary.lows),
                np.array(summary.highs),
                base_odds,
            )

    terms = ["intercept", *predictors]
    estimates = [
        {
            "term": literal(term),
            "n": f"{summary.n}L",
            "odds_ratio": f"exp(double({literal(coefficient)}))",
            "std_error": f"double({literal(std_error)})",
        }
        for term, (coefficient, std_error) in zip(
            terms, fit or [(None, None)] * len(terms)
        )
    ]
    return df.sparkSession.sql(f"SELECT {inline_rows(*estimates)}")


def _fit_coefficients(
    counts: DataFrame,
    predictor_exprs: Sequence[str],
    mins: np.ndarray,
    maxs: np.ndarray,
    base_odds: float,
) -> list[tuple[float, float]] | None:
    """Return coefficients and standard errors on the original scale, or None if no maximum exists.

    Predictors are scaled to [-1, 1] during fitting so the tolerances do not depend on their units.
    """
    centers = (mins + maxs) / 2
    scales = (maxs - mins) / 2
    design_exprs = ["1D"] + [
        f"(({expr} - {literal(center)}) / {literal(scale)})"
        for expr, center, scale in zip(predictor_exprs, centers, scales)
    ]
    unscale_matrix = np.diag([1, *(1 / scales)])
    unscale_matrix[0, 1:] = -centers / scales

    weights = np.array([np.log(base_odds), *np.zeros(len(predictor_exprs))])
    step = np.zeros_like(weights)
    best_log_likelihood = -np.inf
    for _ in range(MAX_STEPS):
        log_likelihood, gradient, information = _log_likelihood_derivatives(
            counts, design_exprs, weights + step
        )
        if log_likelihood < best_log_likelihood * (1 + STEP_TOLERANCE):
            step /= 2
            continue
        weights = weights + step
        best_log_likelihood = log_likelihood
        is_separable = log_likelihood > -np.log(2)
        if is_separable or not np.linalg.cond(information) < MAX_CONDITION_NUMBER:
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < STEP_TOLERANCE * max(1, np.abs(weights).max()):
            covariance = unscale_matrix @ np.linalg.inv(information) @ unscale_matrix.T
            return list(
                zip(unscale_matrix @ (weights + step), np.sqrt(np.diag(covariance)))
            )
    raise ArithmeticError(
        f"The fit of the odds has not converged after {MAX_STEPS} steps"
    )


def _log_likelihood_derivatives(
    counts: DataFrame, design_exprs: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log-likelihood, its gradient and the information matrix at the given weights."""
    logit_expr = " + ".join(
        f"{literal(weight)} * {term}" for weight, term in zip(weights, design_exprs)
    )
    index_pairs = list(combinations_with_replacement(range(len(design_exprs)), 2))
    gradient_sql = ", ".join(f"sum(residual * {term})" for term in design_exprs)
    information_sql = ", ".join(
        f"sum(variance * {design_exprs[i]} * {design_exprs[j]})" for i, j in index_pairs
    )
    totals = (
        counts.select(
            "*",
            *aliased_columns(
                score=logit_expr,
                chance="1 / (1 + exp(-score))",
                miss="1 / (1 + exp(score))",
                residual="successes * miss - (trials - successes) * chance",
                variance="trials * chance * miss",
            ),
        )
        .selectExpr(
            "sum(successes * score - trials * (greatest(score, 0) + log1p(exp(-abs(score)))))",
            f"array({gradient_sql})",
            f"array({information_sql})",
        )
        .first()
    )
    information = np.zeros((len(design_exprs), len(design_exprs)))
    for (i, j), value in zip(index_pairs, totals[2]):
        information[i, j] = information[j, i] = value
    return totals[0], np.array(totals[1]), information
