"""In-memory reference implementations of statistics, used to verify Spark's one-pass aggregates."""

import math
import statistics

import numpy as np

from tests.support import Row


def columns(rows: list[Row], *names: str) -> list[np.ndarray]:
    """Return the named columns as float arrays, dropping rows where any of them is null."""
    complete_rows = [
        row for row in rows if all(row[name] is not None for name in names)
    ]
    return [
        np.array([row[name] for row in complete_rows], dtype=float) for name in names
    ]


def is_constant(values) -> bool:
    return len(set(values)) < 2


def integrate_simpson(integrand, start: float, end: float) -> float:
    """Integrate from ``start`` to ``end`` using Simpson's rule on a fine grid."""
    points = np.linspace(start, end, 40_001)
    values = integrand(points)
    interior_sum = 4 * values[1:-1:2].sum() + 2 * values[2:-1:2].sum()
    return float((values[0] + interior_sum + values[-1]) * (points[1] - points[0]) / 3)


def zero_tiny_p_value(p_value: float) -> float:
    return p_value if p_value >= 1e-12 else 0.0


def student_t_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value by integrating the t density over the angle atan(sqrt(dof) / |t|)."""
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    sqrt_angle = math.sqrt(math.atan2(math.sqrt(dof), abs(t)))
    return zero_tiny_p_value(
        scale
        * integrate_simpson(lambda u: 2 * u * np.sin(u * u) ** (dof - 1), 0, sqrt_angle)
    )


def correlation_test(x: np.ndarray, y: np.ndarray, controls: int = 0) -> Row:
    dof = len(x) - 2 - controls
    if dof < 1 or is_constant(x) or is_constant(y):
        return {"n": len(x), "dof": None, "r": None, "p": None}
    r = float(np.corrcoef(x, y)[0, 1])
    p = (
        0.0
        if 1 - r * r < 1e-12
        else student_t_p_value(r * math.sqrt(dof / (1 - r * r)), dof)
    )
    return {"n": len(x), "dof": dof, "r": r, "p": p}


def compute_residuals(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the OLS residuals of ``y`` on ``x``, or zeros if ``x`` is constant or the fit is exact."""
    if is_constant(x):
        return np.zeros(len(y))
    residuals = y - np.polyval(np.polyfit(x, y, 1), x)
    return residuals if np.abs(residuals).max() > 1e-9 else np.zeros(len(y))


def partial_test(x: np.ndarray, y: np.ndarray, control: np.ndarray) -> Row:
    return correlation_test(
        compute_residuals(x, control), compute_residuals(y, control), controls=1
    )


def chi_square_test(x: list, y: list) -> Row:
    pairs = list(zip(x, y))
    observed = np.array([[pairs.count((a, b)) for b in set(y)] for a in set(x)])
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(pairs)
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    if dof == 0:
        return {"n": len(pairs), "chi2": 0.0, "dof": 0, "p": 1.0}
    deviation = np.maximum(np.abs(observed - expected) - (0.5 if dof == 1 else 0), 0)
    chi2 = float((deviation**2 / expected).sum())
    tail = integrate_simpson(
        lambda u: u ** (dof - 1) * np.exp(-u * u / 2), chi2**0.5, chi2**0.5 + 12
    )
    p = tail / (2 ** (dof / 2 - 1) * math.gamma(dof / 2))
    return {"n": len(pairs), "chi2": chi2, "dof": dof, "p": zero_tiny_p_value(p)}


def welch_test(pre: np.ndarray, post: np.ndarray) -> Row:
    mean_pre, mean_post = (
        statistics.fmean(sample) if len(sample) else None for sample in (pre, post)
    )
    pct_change = (
        100 * (mean_post - mean_pre) / mean_pre if mean_pre and len(post) else None
    )
    t = dof = p = None
    if min(len(pre), len(post)) >= 2 and not (is_constant(pre) and is_constant(post)):
        a, b = (
            statistics.variance(sample.tolist()) / len(sample) for sample in (pre, post)
        )
        t = (mean_pre - mean_post) / math.sqrt(a + b)
        dof = (a + b) ** 2 / (a * a / (len(pre) - 1) + b * b / (len(post) - 1))
        p = student_t_p_value(t, dof)
    counts = {"n_pre": len(pre), "n_post": len(post)}
    means = {"mean_pre": mean_pre, "mean_post": mean_post, "pct_change": pct_change}
    return counts | means | {"t": t, "dof": dof, "p": p}


def fit_logistic_regression(
    design: np.ndarray, outcome: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by iteratively reweighted least squares and return coefficients and standard errors."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        covariance = np.linalg.inv(
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        )
        coefficients += covariance @ design.T @ (outcome - probabilities)
    return coefficients, np.sqrt(np.diag(covariance))
