"""Detect training breaks and compare the sparse performance metrics before and after them."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from formcurve.functions.expressions import (
    literal,
    aliased_columns,
    only_if,
    window_clause,
)
from formcurve.operators.days import ATHLETE_KEY
from formcurve.operators.significance import unpivot_metrics, welch_t_test
from formcurve.operators.skew import salted_join, with_group_aggregates

PERFORMANCE_METRICS = ("efficiency_factor", "decoupling", "weighted_avg_watts")
EFFORT_METRICS = ("moving_time_min", "intensity", "training_load")

HAS_POWER = "weighted_avg_watts IS NOT NULL"
MIN_BREAK_DAYS = 28


class Segments(NamedTuple):
    """The inclusive date range before a break, and the first date after it."""

    pre_start: date
    pre_end: date
    post_start: date


def label_segments(activities: DataFrame, segments: Segments) -> DataFrame:
    """Add ``segment``: 'pre', 'post', or null for a row that belongs to neither."""
    pre_start, pre_end, post_start = map(literal, segments)
    return activities.selectExpr(
        "*",
        f"""CASE WHEN activity_date BETWEEN {pre_start} AND {pre_end} THEN 'pre'
                 WHEN activity_date >= {post_start} THEN 'post' END AS segment""",
    )


def with_days_since_start(activities: DataFrame) -> DataFrame:
    """Add ``days_since_start``, counted from the athlete's first activity in the input."""
    with_first_date = with_group_aggregates(
        activities, ATHLETE_KEY, "activity_id", first_date="min(activity_date)"
    )
    return with_first_date.selectExpr(
        "* EXCEPT (first_date)",
        "datediff(activity_date, first_date) AS days_since_start",
    )


def find_training_breaks(
    active_days: DataFrame, min_days: int = MIN_BREAK_DAYS
) -> DataFrame:
    """Find gaps of at least ``min_days`` rest days between an athlete's consecutive active days."""
    previous_date = f"lag(calendar_date) {window_clause(ATHLETE_KEY, 'calendar_date')}"
    return (
        active_days.selectExpr(
            "athlete_id",
            f"date_add({previous_date}, 1) AS gap_start",
            "date_sub(calendar_date, 1) AS gap_end",
        )
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS gap_days")
        .filter(f"gap_days >= {min_days}")
    )


def longest_break_tests(activities: DataFrame, breaks: DataFrame) -> DataFrame:
    """Run Welch's t-test on performance and effort before and after each athlete's longest break.

    Ties go to the latest break. Effort is compared only on sessions with power data, since it is
    used to explain the performance in those sessions.
    """
    longest_breaks = (
        breaks.groupBy("athlete_id")
        .agg(*aliased_columns(gap="max(struct(gap_days, gap_start, gap_end))"))
        .select("athlete_id", "gap.gap_start", "gap.gap_end")
    )
    activity_metrics = activities.select(
        "activity_id",
        "athlete_id",
        "activity_date",
        *PERFORMANCE_METRICS,
        *EFFORT_METRICS,
    )
    labelled = salted_join(
        activity_metrics, longest_breaks, ATHLETE_KEY, "activity_id"
    ).selectExpr(
        "*",
        """CASE WHEN activity_date < gap_start THEN 'pre'
                WHEN activity_date > gap_end THEN 'post' END AS segment""",
    )
    metrics = {name: name for name in PERFORMANCE_METRICS}
    metrics |= {name: only_if(HAS_POWER, name) for name in EFFORT_METRICS}
    results = welch_t_test(labelled, metrics, ("athlete_id", "gap_start", "gap_end"))
    return results.selectExpr("athlete_id", "metric", "* EXCEPT (athlete_id, metric)")


def coverage_by_month(
    activities: DataFrame, metrics: Sequence[str] = PERFORMANCE_METRICS
) -> DataFrame:
    """Count each metric's non-null values per athlete, by month and over their full history."""
    metric_window = window_clause(["athlete_id", "metric"])
    aggregations = aliased_columns(
        month_count="count(*)",
        earliest="min(activity_date)",
        latest="max(activity_date)",
    )
    return (
        unpivot_metrics(activities, metrics)
        .filter("value IS NOT NULL")
        .groupBy(
            "athlete_id",
            "metric",
            *aliased_columns(month="trunc(activity_date, 'month')"),
        )
        .agg(*aggregations)
        .selectExpr(
            "* EXCEPT (earliest, latest)",
            f"sum(month_count) {metric_window} AS total_count",
            f"min(earliest) {metric_window} AS first_date",
            f"max(latest) {metric_window} AS last_date",
        )
    )


def means_by_month(
    activities: DataFrame, metrics: Sequence[str] = PERFORMANCE_METRICS
) -> DataFrame:
    """Average each metric per athlete and month, for months with at least one activity."""
    return activities.groupBy(
        "athlete_id", *aliased_columns(month="trunc(activity_date, 'month')")
    ).agg(*aliased_columns(**{f"mean_{name}": f"avg({name})" for name in metrics}))
