"""Weekly, monthly and yearly rollups, all built from daily rows as rounded values are not additive."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, GroupedData

from formcurve.functions.expressions import all_not_null, aliased_columns, only_if
from formcurve.functions.numeric import round_half_away, true_fraction, weighted_mean
from formcurve.operators.days import with_calendar_date
from formcurve.operators.goals import Goals, attach_targets
from formcurve.schemas import BODY_READINGS

# The column that holds each period's start date. Weeks start on Monday.
PERIOD_STARTS = {"week": "week_start", "month": "month", "year": "year_start"}

# The stored columns that summarize_activities_by_year reads.
YEARLY_INPUT_COLUMNS = (
    "athlete_id",
    "start_date_local",
    "activity_type",
    "elevation_gain_m",
    "moving_time_secs",
    "distance_m",
    "training_load",
)

CONSISTENCY_MEASURES = {
    "active_days": "count_if(is_active_day)",
    "active_day_rate": round_half_away(true_fraction("is_active_day"), 3),
}
EFFORT_MEASURES = {
    "total_calories": "sum(total_calories)",
    "total_moving_time_hours": round_half_away("sum(total_moving_time_min) / 60", 1),
}


def period_start_expr(period: str) -> str:
    """Build an expression that truncates ``calendar_date`` to its week, month or year."""
    return f"trunc(calendar_date, '{period}')"


def group_by_period(df: DataFrame, period: str) -> GroupedData:
    """Group rows by athlete and period."""
    return df.groupBy(
        "athlete_id",
        *aliased_columns(**{PERIOD_STARTS[period]: period_start_expr(period)}),
    )


def build_weekly_training(daily_mart: DataFrame, goals: Goals) -> DataFrame:
    """Aggregate the daily mart by week (starting Monday) and compare it with the weekly goals."""
    return _build_period_training(daily_mart, goals, "week")


def build_monthly_training(daily_mart: DataFrame, goals: Goals) -> DataFrame:
    """Aggregate the daily mart by calendar month and compare it with the monthly goals."""
    return _build_period_training(daily_mart, goals, "month")


def build_weekly_progress(
    activities: DataFrame, goals: Goals, as_of: date
) -> DataFrame:
    """Compute calories, hours and goal statuses for each active week, directly from activities."""
    weekly_totals = group_by_period(with_calendar_date(activities, as_of), "week").agg(
        *aliased_columns(
            activity_count="count(*)",
            total_calories="coalesce(sum(calories), 0D)",
            total_moving_time_hours=round_half_away(
                "coalesce(sum(moving_time_secs), 0) / 3600", 1
            ),
        )
    )
    return attach_targets(weekly_totals, goals, "week").select(
        *weekly_totals.columns,
        "exercise_calorie_target_status",
        "exercise_minutes_target_status",
    )


def build_live_weeks(
    load_series: DataFrame, weekly_progress: DataFrame, rides: DataFrame
) -> DataFrame:
    """Full outer join weekly load, progress and rides, with nulls where a source lacks the week."""
    latest_values = {
        name: f"max_by({name}, calendar_date)" for name in ("ctl", "atl", "tsb")
    }
    weekly_load = group_by_period(load_series, "week").agg(
        *aliased_columns(
            days_tracked="count(*)",
            total_load="sum(daily_training_load)",
            **latest_values,
        )
    )
    weekly_rides = group_by_period(
        rides.withColumnRenamed("activity_date", "calendar_date"), "week"
    ).agg(
        *aliased_columns(
            ride_count="count(*)",
            outdoor_ride_count="count_if(went_outside)",
            ride_temp_max_c="max(temp_max_c)",
            ride_precipitation_mm="sum(precipitation_mm)",
        )
    )
    join_keys = ["athlete_id", "week_start"]
    return weekly_load.join(weekly_progress, join_keys, "full").join(
        weekly_rides, join_keys, "full"
    )


def get_first_last_readings(
    daily_mart: DataFrame, columns: Iterable[str], period: str
) -> DataFrame:
    """Return the first and last non-null value of each reading per athlete and period."""
    return group_by_period(daily_mart, period).agg(
        *aliased_columns(**_first_last_measures(columns))
    )


def summarize_activities_by_year(activities: DataFrame) -> DataFrame:
    """Aggregate activity and type counts, elevation, longest efforts and load per athlete and year."""
    return group_by_period(with_calendar_date(activities), "year").agg(
        *aliased_columns(
            total_activities="count(*)",
            distinct_activity_types="count(DISTINCT activity_type)",
            total_elevation_gain_m=round_half_away("sum(elevation_gain_m)", 0),
            longest_activity_hours=round_half_away("max(moving_time_secs) / 3600", 2),
            longest_distance_km=round_half_away("max(distance_m) / 1000", 1),
            total_training_load=round_half_away("sum(nullif(training_load, 0))", 0),
        )
    )


def summarize_days_by_year(daily_mart: DataFrame) -> DataFrame:
    """Aggregate tracked days per athlete and year: consistency, totals, fitness and body change."""
    return group_by_period(daily_mart, "year").agg(
        *aliased_columns(
            days_tracked="count(*)",
            first_tracked_date="min(calendar_date)",
            last_tracked_date="max(calendar_date)",
            **CONSISTENCY_MEASURES,
            total_distance_km=round_half_away("sum(total_distance_km)", 1),
            **EFFORT_MEASURES,
            avg_ctl=round_half_away("avg(ctl)", 1),
            peak_ctl=round_half_away("max(ctl)", 1),
            **_first_last_measures(BODY_READINGS),
        )
    )


def build_yearly_training(daily_mart: DataFrame, activities: DataFrame) -> DataFrame:
    """Build a summary of each tracked year. Activity measures include future-dated activities."""
    return (
        summarize_days_by_year(daily_mart)
        .join(
            summarize_activities_by_year(activities),
            ["athlete_id", "year_start"],
            "left",
        )
        .fillna({"total_activities": 0})
        .selectExpr("athlete_id", "year(year_start) AS year", "* EXCEPT (athlete_id)")
    )


def _build_period_training(
    daily_mart: DataFrame, goals: Goals, period: str
) -> DataFrame:
    measures = {
        f"days_in_{period}": "count(*)",
        **CONSISTENCY_MEASURES,
        "total_distance_km": "sum(total_distance_km)",
        "active_days_missing_distance": "count_if(is_active_day AND total_distance_km IS NULL)",
        **EFFORT_MEASURES,
        "avg_heartrate_weighted": weighted_mean(
            "avg_heartrate_weighted", "total_moving_time_min"
        ),
        **_mean_measures(("ctl", "atl", "tsb"), places=2),
        **_mean_measures(
            (*BODY_READINGS, "location_temp_max_c", "location_temp_min_c"), places=1
        ),
        "total_precipitation_mm": round_half_away("sum(precipitation_mm)", 1),
    }
    return attach_targets(
        group_by_period(daily_mart, period).agg(*aliased_columns(**measures)),
        goals,
        period,
    )


def _mean_measures(columns: Iterable[str], places: int) -> dict[str, str]:
    return {
        f"avg_{name}": round_half_away(f"avg(double({name}))", places)
        for name in columns
    }


def _first_last_measures(columns: Iterable[str]) -> dict[str, str]:
    return {
        f"{prefix}_{name}": f"{agg_func}({name}, {only_if(all_not_null(name), 'calendar_date')})"
        for name in columns
        for prefix, agg_func in (("start", "min_by"), ("end", "max_by"))
    }
