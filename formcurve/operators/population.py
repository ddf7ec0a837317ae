"""Aggregate statistics across all athletes."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from formcurve.functions.expressions import inline_rows, literal, aliased_columns
from formcurve.operators.days import with_calendar_date
from formcurve.operators.goals import GOAL_COLUMNS, GOAL_PERIODS, Goals, goal_exprs
from formcurve.operators.rollups import (
    EFFORT_MEASURES,
    PERIOD_STARTS,
    period_start_expr,
)

# Quantile rank error is at most 1 / accuracy; distinct count error is about 0.8%.
QUANTILE_ACCURACY = 1000
SKETCH_BITS = 14


def aggregate_goal_attainment(calendar: DataFrame, goals: Goals) -> DataFrame:
    """Count the athletes below, within and above each goal per day, week and month."""
    aggregations = aliased_columns(
        athlete_count="count(*)",
        below_count="count_if(status = 'below_target')",
        within_count="count_if(status = 'within_target')",
        above_count="count_if(status = 'above_target')",
        reached_rate="count_if(status <> 'below_target') / count(*)",
    )
    return (
        _goal_statuses(calendar, goals)
        .groupBy("period", "period_start", "metric")
        .agg(*aggregations)
    )


def approximate_quantiles(
    value_expr: str, quantiles: Mapping[str, float]
) -> dict[str, str]:
    """Build aggregate expressions for the named quantiles, all sharing one mergeable sketch."""
    probabilities = ", ".join(map(literal, quantiles.values()))
    percentiles_expr = (
        f"percentile_approx({value_expr}, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(quantiles)
    }


def profile_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact count, mean and range and approximate quartiles of ``value`` per group."""
    aggregations = aliased_columns(
        n="count(*)",
        mean_value="avg(value)",
        min_value="min(value)",
        **approximate_quantiles("value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}),
        max_value="max(value)",
    )
    return df.filter("value IS NOT NULL").groupBy(*keys).agg(*aggregations)


def compute_fitness_percentiles(load_series: DataFrame) -> DataFrame:
    """Compute the mean and approximate p10, p50 and p90 of fitness across athletes per date."""
    percentiles = approximate_quantiles(
        "ctl", {"ctl_p10": 0.1, "ctl_p50": 0.5, "ctl_p90": 0.9}
    )
    aggregations = aliased_columns(n="count(*)", mean_ctl="avg(ctl)", **percentiles)
    return (
        load_series.filter("ctl IS NOT NULL")
        .groupBy("calendar_date")
        .agg(*aggregations)
    )


def active_athletes(activities: DataFrame, as_of: date) -> DataFrame:
    """Count activities and estimate distinct athletes per week, month and year.

    Each activity is added to one daily HyperLogLog sketch; these are then merged per period.
    """
    sketch_expr = f"hll_sketch_agg(xxhash64(athlete_id), {SKETCH_BITS})"
    period_rows = [
        {"period": literal(name), "period_start": period_start_expr(name)}
        for name in PERIOD_STARTS
    ]
    return (
        with_calendar_date(activities, as_of)
        .groupBy("calendar_date")
        .agg(*aliased_columns(activities="count(*)", athletes=sketch_expr))
        .selectExpr("*", inline_rows(*period_rows))
        .groupBy("period", "period_start")
        .agg(
            *aliased_columns(
                activity_count="sum(activities)",
                active_athletes="hll_sketch_estimate(hll_union_agg(athletes))",
            )
        )
    )


def _goal_statuses(calendar: DataFrame, goals: Goals) -> DataFrame:
    """Compute each athlete's goal statuses per day, week and month in one pass over the calendar."""
    start_exprs = {
        name: "calendar_date" if name == "day" else period_start_expr(name)
        for name in GOAL_PERIODS
    }
    period_rows = [
        {"period": literal(name), "period_start": start}
        for name, start in start_exprs.items()
    ]
    status_rows = []
    for metric in GOAL_COLUMNS:
        when_clauses = (
            f"WHEN '{name}' THEN {goal_exprs(goals, metric, name)[-1]}"
            for name in start_exprs
        )
        status_rows.append(
            {
                "metric": literal(metric),
                "status": f"CASE period {' '.join(when_clauses)} END",
            }
        )
    return (
        calendar.selectExpr("*", inline_rows(*period_rows))
        .groupBy("athlete_id", "period", "period_start")
        .agg(
            *aliased_columns(
                **EFFORT_MEASURES, total_moving_time_min="sum(total_moving_time_min)"
            )
        )
        .selectExpr("period", "period_start", inline_rows(*status_rows))
    )
