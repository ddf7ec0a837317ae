"""Hypothesis tests as grouped aggregations: one result per group, or a global one without keys."""

from collections.abc import Iterable, Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from formcurve.functions import statistics as stats
from formcurve.functions.expressions import (
    all_not_null,
    inline_rows,
    literal,
    aliased_columns,
    only_if,
    window_clause,
)
from formcurve.functions.numeric import percent_change
from formcurve.operators.cleaning import drop_incomplete_rows
from formcurve.operators.days import ATHLETE_KEY
from formcurve.operators.skew import with_group_aggregates

# Residuals and correlations below this magnitude are treated as floating-point error.
NOISE_TOLERANCE = "1e-9"

ALPHA = 0.05

SEGMENTS = ("pre", "post")

Metrics = Iterable[str] | Mapping[str, str]


def zero_if_negligible(value: str) -> str:
    """Build a SQL expression that replaces values within ``NOISE_TOLERANCE`` of zero with 0."""
    return f"if(abs({value}) < {NOISE_TOLERANCE}, 0D, {value})"


def unpivot_metrics(df: DataFrame, metrics: Metrics) -> DataFrame:
    """Unpivot metrics (column names or a name-to-SQL mapping) into ``metric`` and ``value``."""
    exprs = (
        metrics if isinstance(metrics, Mapping) else {name: name for name in metrics}
    )
    pairs = [
        {"metric": literal(name), "value": f"double({exprs[name]})"} for name in exprs
    ]
    return df.selectExpr("*", inline_rows(*pairs))


def with_significance(correlations: DataFrame, controls: str = "0") -> DataFrame:
    """Add degrees of freedom and a p-value to rows with sample size ``n`` and correlation ``r``.

    ``controls`` is the number of control variables. ``dof``, ``r`` and ``p`` are all null when
    the input ``r`` is null or there is less than one degree of freedom.
    """
    dof = f"n - 2 - ({controls})"
    is_testable = f"{dof} >= 1 AND r IS NOT NULL"
    return correlations.selectExpr(
        "* EXCEPT (r)",
        inline_rows({"dof": only_if(is_testable, dof), "r": only_if(is_testable, "r")}),
    ).selectExpr("*", f"{stats.correlation_p_value('r', 'dof')} AS p")


def pairwise_correlations(x: str, y: str, z: str) -> dict[str, str]:
    """Build ``r_xy``, ``r_xz`` and ``r_yz`` aggregates over rows where all inputs are non-null."""
    x, y, z = stats.jointly(x, y, z)
    return {
        "r_xy": stats.correlation(x, y),
        "r_xz": stats.correlation(x, z),
        "r_yz": stats.correlation(y, z),
    }


def pearson_test(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Compute Pearson's ``r`` over non-null pairs, with ``n``, ``dof`` and two-sided ``p``."""
    agg_exprs = aliased_columns(
        n=f"count_if({all_not_null(x, y)})", r=stats.correlation(x, y)
    )
    return with_significance(df.groupBy(*keys).agg(*agg_exprs))


def partial_corr_test(
    df: DataFrame, y: str, x: str, control: str, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Test the partial correlation given ``control``. The output matches :func:`pearson_test`."""
    n = f"count_if({all_not_null(x, y, control)})"
    agg_exprs = aliased_columns(n=n, **pairwise_correlations(x, y, control))
    r = stats.partial_correlation("r_xy", "r_xz", "r_yz")
    partial_corr_df = (
        df.groupBy(*keys).agg(*agg_exprs).selectExpr(*keys, "n", f"{r} AS r")
    )
    return with_significance(partial_corr_df, controls="1")


def point_biserial_test(
    df: DataFrame, flag: str, metrics: Metrics, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Test the point-biserial correlation between a 0/1 flag and each metric."""
    return pearson_test(unpivot_metrics(df, metrics), flag, "value", [*keys, "metric"])


def trend_test(
    diary: DataFrame, metrics: Metrics, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Test the correlation with time for each metric that has at least three values.

    Correlation is shift-invariant, so dates need no offset. The group's start date is computed in
    the same pass, for reporting only.
    """
    agg_exprs = aliased_columns(
        segment_start="min(activity_date)",
        n="count(value)",
        dof="count(value) - 2",
        r=stats.correlation("unix_date(activity_date)", "value"),
    )
    trends_df = (
        unpivot_metrics(diary, metrics)
        .groupBy(*keys, "metric")
        .agg(*agg_exprs)
        .filter("n >= 3")
    )
    return trends_df.selectExpr("*", f"{stats.correlation_p_value('r', 'dof')} AS p")


def fit_trend_lines(
    diary: DataFrame, metrics: Metrics, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Test for trends as in :func:`trend_test`, reporting ``slope_per_day`` and the direction."""
    epoch_day = "unix_date(activity_date)"
    agg_exprs = aliased_columns(
        n="count(value)",
        slope=f"{stats.linear_fit(epoch_day, 'value')}.slope",
        r=zero_if_negligible(stats.correlation(epoch_day, "value")),
    )
    trend = f"""CASE WHEN p < {literal(ALPHA)} THEN if(r > 0, 'rising', 'falling')
                     WHEN p IS NOT NULL THEN 'no_trend' END AS trend"""
    slope = "CASE WHEN r = 0 THEN 0D WHEN r IS NOT NULL THEN slope END AS slope_per_day"
    fits_df = (
        unpivot_metrics(diary, metrics)
        .groupBy(*keys, "metric")
        .agg(*agg_exprs)
        .filter("n >= 3")
    )
    return (
        fits_df.selectExpr(*keys, "metric", "n", "n - 2 AS dof", slope, "r")
        .selectExpr("*", f"{stats.correlation_p_value('r', 'dof')} AS p")
        .selectExpr("*", trend)
    )


def residualize(
    df: DataFrame,
    residual_cols: Mapping[str, str],
    x: str,
    keys: Sequence[str] = ATHLETE_KEY,
    id_col: str = "activity_id",
) -> DataFrame:
    """Add the residuals of per-group linear regressions on ``x``.

    ``residual_cols`` maps each output column to its dependent variable. Residuals are null in
    groups with fewer than three observations or a constant ``x``.
    """
    fit_exprs, residual_exprs = {}, {}
    for name, y in residual_cols.items():
        fit_col = f"{name}_line"
        fit_exprs[fit_col] = stats.linear_fit(x, y)
        residual = f"({y} - {fit_col}.y - {fit_col}.slope * ({x} - {fit_col}.x))"
        residual_exprs[name] = zero_if_negligible(residual)
    fitted_df = with_group_aggregates(df, keys, id_col, **fit_exprs)
    return fitted_df.select(*df.columns, *aliased_columns(**residual_exprs))


def contingency_table(
    df: DataFrame,
    row_var: str,
    conditions: Mapping[str, str],
    keys: Sequence[str] = ATHLETE_KEY,
) -> DataFrame:
    """Compute observed and expected counts of each named condition per value of ``row_var``.

    Expected counts assume independence and are named ``expected_<name>``.
    """
    count_exprs = aliased_columns(
        **{name: f"count_if({condition})" for name, condition in conditions.items()}
    )
    row_total = f"({' + '.join(conditions)})"
    window = window_clause(keys)
    expected_exprs = {
        f"expected_{name}": f"{row_total} * try_divide(sum({name}) {window}, sum({row_total}) {window})"
        for name in conditions
    }
    return (
        df.groupBy(*keys, row_var)
        .agg(*count_exprs)
        .select("*", *aliased_columns(**expected_exprs))
    )


def chi_square_test(
    df: DataFrame, row_var: str, column_var: str, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Test two categorical columns for independence, returning ``n``, ``chi2``, ``dof`` and ``p``.

    Yates' correction is applied to 2x2 tables. Empty cells need not be materialized, because
    chi-square is computed as ``sum(observed^2 / expected) - n``.
    """
    counts_df = (
        drop_incomplete_rows(df, [row_var, column_var])
        .groupBy(*keys, row_var, column_var)
        .count()
    )
    cells_df = counts_df.withColumnRenamed("count", "observed").selectExpr(
        "*",
        f"sum(double(observed)) {window_clause(keys)} AS total",
        f"sum(double(observed)) {window_clause([*keys, row_var])} AS row_total",
        f"sum(double(observed)) {window_clause([*keys, column_var])} AS column_total",
    )
    yates_chi2 = stats.yates_from_margins(
        "observed", "row_total", "column_total", "total"
    )
    agg_exprs = aliased_columns(
        n="sum(observed)",
        dof=f"(count(DISTINCT {row_var}) - 1) * (count(DISTINCT {column_var}) - 1)",
        plain="sum(observed * (observed / row_total) * (total / column_total)) - sum(observed)",
        corrected=f"max({yates_chi2})",
    )
    chi2 = "CASE dof WHEN 0 THEN 0D WHEN 1 THEN corrected ELSE greatest(plain, 0D) END"
    results_df = (
        cells_df.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(*keys, "n", f"{chi2} AS chi2", "dof")
    )
    return results_df.selectExpr("*", f"{stats.chi_square_p_value('chi2', 'dof')} AS p")


def segment_means(
    segmented_df: DataFrame, metrics: Metrics, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Compute each metric's count and mean per ``segment`` ('pre', 'post') and percent change."""
    return _segment_moments(segmented_df, metrics, keys).drop("error_pre", "error_post")


def welch_t_test(
    segmented_df: DataFrame, metrics: Metrics, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Return :func:`segment_means` with Welch's ``t``, ``dof`` and two-sided ``p``.

    The test results are null if either segment has fewer than two values or both are constant.
    """
    diff_variance = "(error_pre + error_post)"
    dof_denominator = " + ".join(
        f"try_divide(pow(error_{segment}, 2), n_{segment} - 1)" for segment in SEGMENTS
    )
    test_exprs = {
        "t": f"try_divide(mean_pre - mean_post, sqrt({diff_variance}))",
        "dof": f"try_divide(pow({diff_variance}, 2), {dof_denominator})",
    }
    return (
        _segment_moments(segmented_df, metrics, keys)
        .selectExpr("* EXCEPT (error_pre, error_post)", inline_rows(test_exprs))
        .selectExpr("*", f"{stats.student_t_p_value('t', 'dof')} AS p")
    )


def required_n(r: str, alpha: float = ALPHA, power: float = 0.8) -> str:
    """Build SQL for the sample size needed to detect ``r`` (Fisher's z); null if ``r`` is ~0."""
    z = sum(round(NormalDist().inv_cdf(level), 6) for level in (1 - alpha / 2, power))
    sample_size = (
        f"double(greatest(ceil(pow({literal(z)} / atanh(abs({r})), 2) + 3), 4))"
    )
    return only_if(f"abs({r}) >= {NOISE_TOLERANCE}", sample_size)


def with_power_analysis(
    results_df: DataFrame, alpha: float = ALPHA, power: float = 0.8
) -> DataFrame:
    """Add :func:`required_n` and an ``underpowered`` flag; drop rows with null ``r``."""
    power_exprs = aliased_columns(
        required_n=required_n("r", alpha, power),
        underpowered="coalesce(n < required_n, true)",
    )
    return results_df.filter("r IS NOT NULL").select("*", *power_exprs)


def _segment_moments(
    segmented_df: DataFrame, metrics: Metrics, keys: Sequence[str]
) -> DataFrame:
    """Compute per-segment counts, means and squared standard errors, and the percent change."""
    segment_values = {
        segment: only_if(f"segment = '{segment}'", "value") for segment in SEGMENTS
    }
    counts = {
        f"n_{segment}": f"count({value})" for segment, value in segment_values.items()
    }
    means = {
        f"mean_{segment}": f"avg({value})" for segment, value in segment_values.items()
    }
    squared_std_errors = {
        f"error_{segment}": f"try_divide({stats.sample_variance(value)}, count({value}))"
        for segment, value in segment_values.items()
    }
    return (
        unpivot_metrics(segmented_df.filter("segment IS NOT NULL"), metrics)
        .groupBy(*keys, "metric")
        .agg(
            *aliased_columns(
                **counts,
                **means,
                pct_change=percent_change(*means.values()),
                **squared_std_errors,
            )
        )
    )
