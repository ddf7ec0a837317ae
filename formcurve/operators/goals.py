"""Evaluate daily, weekly and monthly totals against calorie and exercise-minute goals."""

from collections.abc import Container
from typing import NamedTuple

from pyspark.sql import DataFrame

from formcurve.functions.expressions import literal, aliased_columns, is_in
from formcurve.functions.numeric import target_status

# Goal metrics used by the marts, mapped to their column prefixes, and the supported periods.
GOAL_COLUMNS = {
    "exercise_calories": "exercise_calorie_target",
    "exercise_minutes": "exercise_minutes_target",
}
GOAL_PERIODS = ("day", "week", "month")


class Band(NamedTuple):
    """Lower and upper bounds of a goal. ``None`` means unbounded."""

    minimum: int | None = None
    maximum: int | None = None


Goals = dict[tuple[str, str], Band]


def build_target_bands(goals_df: DataFrame) -> DataFrame:
    """Merge rows into the widest band per metric and period, counting them in ``line_count``."""
    return (
        goals_df.filter("metric <> '' AND period <> ''")
        .groupBy("metric", "period")
        .agg(
            *aliased_columns(
                target_min="min(target_min)",
                target_max="max(target_max)",
                line_count="count(*)",
            )
        )
    )


def collect_mart_goals(goals_df: DataFrame) -> Goals:
    """Collect the marts' bands to the driver: at most six rows (two metrics, three periods)."""
    mart_goals_df = goals_df.filter(
        f"{is_in('metric', GOAL_COLUMNS)} AND {is_in('period', GOAL_PERIODS)}"
    )
    return {
        (row.metric, row.period): Band(row.target_min, row.target_max)
        for row in build_target_bands(mart_goals_df).collect()
    }


def find_missing_goals(goals: Container[tuple[str, str]]) -> list[tuple[str, str]]:
    """Return the (metric, period) keys required by the marts but missing from ``goals``."""
    required_keys = [
        (metric, period) for metric in GOAL_COLUMNS for period in GOAL_PERIODS
    ]
    return [key for key in required_keys if key not in goals]


def serialize_goals(goals: Goals) -> dict[str, list[int | None]]:
    """Convert goals to JSON-serializable values for change detection."""
    return {
        f"{metric} per {period}": list(band) for (metric, period), band in goals.items()
    }


def target_columns(metric: str) -> tuple[str, ...]:
    """Return the names of a goal's minimum, maximum and status columns."""
    return tuple(
        f"{GOAL_COLUMNS[metric]}_{suffix}" for suffix in ("min", "max", "status")
    )


def goal_exprs(goals: Goals, metric: str, period: str) -> tuple[str, str, str]:
    """Return SQL expressions for a goal's minimum, maximum and status for a day, week or month.

    Daily status uses exact minutes. Longer periods use the rounded hours shown to the athlete,
    and goals are not prorated for incomplete periods.
    """
    minutes_expr = (
        "total_moving_time_min"
        if period == "day"
        else "rint(total_moving_time_hours * 60)"
    )
    actual_expr = minutes_expr if metric == "exercise_minutes" else "total_calories"
    lower_bound, upper_bound = (
        f"int({literal(bound)})" for bound in goals.get((metric, period), Band())
    )
    return (
        lower_bound,
        upper_bound,
        target_status(actual_expr, lower_bound, upper_bound),
    )


def attach_targets(df: DataFrame, goals: Goals, period: str) -> DataFrame:
    """Add both goals' bounds and statuses for a day, week or month."""
    target_exprs = {}
    for metric in GOAL_COLUMNS:
        target_exprs |= dict(
            zip(target_columns(metric), goal_exprs(goals, metric, period))
        )
    return df.select("*", *aliased_columns(**target_exprs))
