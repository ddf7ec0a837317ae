"""Aggregate expressions for test statistics, and their p-values.

Every statistic is built from moments that Spark merges across partitions, so groups of any size
are partially aggregated before the shuffle. Undefined statistics return null, never NaN or an
error. The p-values are computed with Commons Math, which ships with Spark.
"""

from formcurve.functions.expressions import all_not_null, only_if, record

# Probabilities and unexplained variance ratios below this threshold are treated as zero.
EPSILON = "1e-12"

SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def is_non_constant(value: str) -> str:
    """Aggregate: true if the values are not all equal. Unlike a variance check, this is exact."""
    return f"coalesce(min({value}) < max({value}), false)"


def sample_variance(value: str) -> str:
    """Aggregate: sample variance, exactly 0 for constant values."""
    return f"(var_samp({value}) * int({is_non_constant(value)}))"


def jointly(*values: str) -> list[str]:
    """Cast the values to double with listwise deletion: all are null in a row where any is null."""
    return [
        only_if(all_not_null(*values), f"cast({value} AS double)") for value in values
    ]


def normalize_covariance(covariance: str, scale: str) -> str:
    """Divide a covariance by the stddev product, clamping to [-1, 1] to absorb rounding error."""
    return f"try_divide({covariance}, greatest({scale}, abs({covariance})))"


def correlation(x: str, y: str) -> str:
    """Aggregate: Pearson's r over the complete pairs; null if either variable is constant."""
    x, y = jointly(x, y)
    r = normalize_covariance(
        f"covar_pop({x}, {y})", f"stddev_pop({x}) * stddev_pop({y})"
    )
    return only_if(f"{is_non_constant(x)} AND {is_non_constant(y)}", r)


def linear_fit(x: str, y: str) -> str:
    """Aggregate: least-squares fit, as a struct of the means ``x`` and ``y`` and the ``slope``.

    The result is null if there are fewer than three points or ``x`` is constant.
    """
    x, y = jointly(x, y)
    slope = f"try_divide(covar_pop({x}, {y}), var_pop({x}))"
    fit = record({"x": f"avg({x})", "y": f"avg({y})", "slope": slope})
    return only_if(f"count({x}) >= 3 AND {is_non_constant(x)}", fit)


def unexplained_variance_ratio(r: str) -> str:
    """Compute the fraction of variance unexplained, 1 - r^2; null for a perfect correlation."""
    return only_if(f"1 - {r} * {r} >= {EPSILON}", f"1 - {r} * {r}")


def partial_correlation(r_xy: str, r_xz: str, r_yz: str) -> str:
    """Compute the partial correlation of x and y, controlling for z."""
    scale = (
        f"sqrt({unexplained_variance_ratio(r_xz)} * {unexplained_variance_ratio(r_yz)})"
    )
    return only_if(
        all_not_null(scale), normalize_covariance(f"{r_xy} - {r_xz} * {r_yz}", scale)
    )


def yates_chi_square(x: str, y: str) -> str:
    """Aggregate: continuity-corrected chi-square of two flags; null if either is constant."""
    x, y = jointly(x, y)
    return yates_from_margins(
        f"sum({x} * {y})", f"sum({x})", f"sum({y})", f"double(count({x}))"
    )


def yates_from_margins(
    observed: str, row_total: str, col_total: str, total: str
) -> str:
    """Compute Yates' chi-square for a 2x2 contingency table from one cell and its marginal totals.

    One cell is enough because all four have the same absolute deviation from their expected counts.
    """
    deviation = f"abs({observed} - try_divide({row_total} * {col_total}, {total}))"
    margins = (
        f"{row_total} * ({total} - {row_total}) * {col_total} * ({total} - {col_total})"
    )
    return f"try_divide(pow(greatest({deviation} - 0.5D, 0D), 2) * pow({total}, 3), {margins})"


def student_t_p_value(t: str, dof: str) -> str:
    """Compute the two-sided p-value of a Student's t statistic."""
    return _student_tail(f"try_divide({t} * {t}, {dof} + {t} * {t})", dof)


def correlation_p_value(r: str, dof: str) -> str:
    """Compute the two-sided p-value of the correlation coefficient ``r``."""
    return f"if(1 - {r} * {r} < {EPSILON}, 0D, {_student_tail(f'({r} * {r})', dof)})"


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Compute the upper-tail chi-square p-value; 1 for zero degrees of freedom."""
    tail = _call_special_function(
        "Gamma", "regularizedGammaQ", f"{dof} / 2D", f"{statistic} / 2D"
    )
    return f"if({dof} = 0, 1D, {only_if(all_not_null(statistic, dof), _zero_if_negligible(tail))})"


def _student_tail(r_squared: str, dof: str) -> str:
    """Compute the two-sided p-value from t^2 / (dof + t^2), using the numerically stable form."""
    small_t_tail = "1 - " + _call_special_function(
        "Beta", "regularizedBeta", r_squared, "0.5", f"{dof} / 2D"
    )
    large_t_tail = _call_special_function(
        "Beta", "regularizedBeta", f"1 - {r_squared}", f"{dof} / 2D", "0.5"
    )
    tail = f"if({r_squared} * {dof} < 0.5, {small_t_tail}, {_zero_if_negligible(large_t_tail)})"
    return only_if(all_not_null(r_squared, dof), tail)


def _zero_if_negligible(probability: str) -> str:
    return f"if({probability} < {EPSILON}, 0D, {probability})"


def _call_special_function(class_name: str, method: str, *args: str) -> str:
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(reflect('{SPECIAL_FUNCTIONS_PACKAGE}.{class_name}', '{method}', {double_args}))"
