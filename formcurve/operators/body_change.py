"""Correlate exercise between consecutive weigh-ins with changes in body measurements."""

from datetime import date

from pyspark.sql import DataFrame

from formcurve.functions import statistics as stats
from formcurve.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    literal,
    aliased_columns,
    only_if,
    window_clause,
)
from formcurve.operators.body import daily_body_readings
from formcurve.operators.days import (
    ATHLETE_KEY,
    ATHLETE_DAY_KEY,
    aggregate_daily_activities,
)
from formcurve.operators.significance import (
    NOISE_TOLERANCE,
    unpivot_metrics,
    zero_if_negligible,
)
from formcurve.schemas import BODY_READINGS

ATHLETE_METRIC_KEYS = (*ATHLETE_KEY, "metric")


def weigh_in_intervals(
    activities: DataFrame, body_log: DataFrame, as_of: date
) -> DataFrame:
    """Compute ``exercise`` and ``change`` between a metric's consecutive readings on tracked days.

    Both are daily averages. Rest days add no calories, so only days with an activity or a log
    entry need rows.
    """
    event_days = (
        aggregate_daily_activities(activities, as_of)
        .select(*ATHLETE_DAY_KEY, "total_calories")
        .join(daily_body_readings(body_log), list(ATHLETE_DAY_KEY), "full")
        .filter(f"calendar_date <= {literal(as_of)}")
    )
    is_tracked = f"count(total_calories) {window_clause(ATHLETE_KEY, 'calendar_date', FRAME_THROUGH_CURRENT_ROW)} > 0"
    reading_number = f"count(value) {window_clause(ATHLETE_METRIC_KEYS, 'calendar_date', FRAME_THROUGH_CURRENT_ROW)}"
    reading_window = window_clause(ATHLETE_METRIC_KEYS, "reading")
    aggregations = aliased_columns(
        first_day="min(calendar_date)",
        value="max(value)",
        calories="coalesce(sum(total_calories), 0D)",
    )
    tracked_days = event_days.selectExpr("*", f"{is_tracked} AS is_tracked").filter(
        "is_tracked"
    )
    return (
        unpivot_metrics(tracked_days, list(BODY_READINGS))
        .selectExpr("*", f"{reading_number} AS reading")
        .filter("reading > 0")
        .groupBy(*ATHLETE_METRIC_KEYS, "reading")
        .agg(*aggregations)
        .selectExpr(
            "*",
            f"datediff(lead(first_day) {reading_window}, first_day) AS days",
            f"cast(lead(value) {reading_window} - value AS decimal(6,2)) AS difference",
        )
        .filter("days IS NOT NULL")
        .selectExpr(
            "*", "calories / days AS exercise", "double(difference) / days AS change"
        )
    )


def body_change_tests(intervals: DataFrame) -> DataFrame:
    """Correlate change with exercise for each athlete and metric with at least three intervals."""
    both_vary = " AND ".join(
        f"max({x}) - min({x}) >= {NOISE_TOLERANCE}" for x in ("exercise", "change")
    )
    aggregations = aliased_columns(
        n="count(*)",
        total_change="double(sum(difference))",
        dof="count(*) - 2",
        r=only_if(
            both_vary, zero_if_negligible(stats.correlation("exercise", "change"))
        ),
    )
    results = (
        intervals.groupBy(*ATHLETE_METRIC_KEYS).agg(*aggregations).filter("n >= 3")
    )
    return results.selectExpr("*", f"{stats.correlation_p_value('r', 'dof')} AS p")
