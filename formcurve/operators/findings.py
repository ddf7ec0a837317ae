"""Combine each athlete's statistical tests and backtests into a single findings table."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from formcurve.functions.expressions import literal
from formcurve.operators import forecasts
from formcurve.operators.behavior import weather_tests
from formcurve.operators.breaks import PERFORMANCE_METRICS, Segments, label_segments
from formcurve.operators.cleaning import drop_incomplete_rows, filter_activities
from formcurve.operators.performance import join_diary_with_form, run_form_tests
from formcurve.operators.significance import (
    ALPHA,
    zero_if_negligible,
    required_n,
    trend_test,
    welch_t_test,
)

# Target number of daily rows per sort task.
DAYS_PER_TASK = 500_000


def build_athlete_findings(
    diary_df: DataFrame,
    series_df: DataFrame,
    daily_df: DataFrame,
    as_of: date,
    segments: Segments,
) -> DataFrame:
    """Return ``n``, ``statistic``, ``p`` and ``finding`` per athlete, ``study`` and ``test_name``.

    Each test is classified as not testable, significant, underpowered (form tests only) or not
    significant. Backtests report a score and a null finding.
    """
    valid_df = drop_incomplete_rows(diary_df, ("athlete_id", "activity_date"))
    break_tests_df = welch_t_test(
        label_segments(valid_df, segments), PERFORMANCE_METRICS
    )
    trend_tests_df = trend_test(
        filter_activities(valid_df, start=segments.post_start), PERFORMANCE_METRICS
    )
    num_partitions = _estimate_sort_partitions(daily_df)
    partitioned_df = daily_df.repartition(num_partitions, "athlete_id")
    series_df = series_df.repartition(num_partitions, "athlete_id", "calendar_date")
    activity_forecasts_df = forecasts.with_holdout_flag(
        forecasts.with_activity_baselines(partitioned_df), as_of
    )
    is_underpowered = f"coalesce(n < {required_n('r')}, true)"
    study_dfs = [
        _classify_test_results(
            "form",
            run_form_tests(join_diary_with_form(valid_df, series_df)),
            "test_name",
            "n",
            "r",
            is_underpowered,
        ),
        _classify_test_results(
            "weather",
            weather_tests(daily_df, "is_active_day"),
            "factor",
            "n",
            "statistic",
        ),
        _classify_test_results(
            "break", break_tests_df, "metric", "n_pre + n_post", "t"
        ),
        _classify_test_results("trend", trend_tests_df, "metric", "n", "r"),
        _rows(
            "load_backtest",
            forecasts.backtest_load_baselines(partitioned_df, as_of),
            "baseline",
            "n",
            "mae_all",
        ),
        _rows(
            "active_backtest",
            forecasts.backtest_activity_baselines(activity_forecasts_df),
            *("baseline", "tp + fp + fn + tn", "accuracy"),
        ),
    ]
    return reduce(DataFrame.unionByName, study_dfs)


def _estimate_sort_partitions(calendar_df: DataFrame) -> int:
    """Size partitions by row count; Spark uses shuffle bytes, which greatly understate memory use."""
    default_parallelism = calendar_df.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, calendar_df.count() // DAYS_PER_TASK + 1)


def _classify_test_results(
    study: str,
    results_df: DataFrame,
    test_name: str,
    sample_size: str,
    statistic: str,
    is_underpowered: str = "false",
) -> DataFrame:
    finding = f"""CASE WHEN p IS NULL OR dof = 0 THEN 'not_testable'
                       WHEN p < {literal(ALPHA)} THEN 'significant'
                       WHEN {is_underpowered} THEN 'underpowered'
                       ELSE 'not_significant' END"""
    return _rows(study, results_df, test_name, sample_size, statistic, "p", finding)


def _rows(
    study: str,
    results_df: DataFrame,
    test_name: str,
    sample_size: str,
    statistic: str,
    p_value: str = "NULL",
    finding: str = "NULL",
) -> DataFrame:
    return results_df.selectExpr(
        "athlete_id",
        f"{literal(study)} AS study",
        f"{test_name} AS test_name",
        f"{sample_size} AS n",
        f"{zero_if_negligible(statistic)} AS statistic",
        f"double({p_value}) AS p",
        f"string({finding}) AS finding",
    )
