"""Aggregate activities to one row per athlete and local date.

This step removes data skew from large accounts. Activities are partially aggregated before the
shuffle and partitioned by athlete and date, so downstream each athlete has at most one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from formcurve.functions.expressions import (
    all_not_null,
    literal,
    aliased_columns,
    is_in,
    only_if,
)
from formcurve.functions.numeric import weighted_mean

ATHLETE_KEY = ("athlete_id",)
ATHLETE_DAY_KEY = ("athlete_id", "calendar_date")

# Activity types that the marts treat as outdoor, and the outdoor and indoor ride types.
OUTDOOR_TYPES = ("Ride", "Run", "TrailRun")
OUTDOOR_RIDE = "Ride"
INDOOR_RIDE = "VirtualRide"
CYCLING_TYPES = (OUTDOOR_RIDE, INDOOR_RIDE)

# Source columns read by aggregate_daily_activities.
DAILY_INPUT_COLUMNS = (
    "activity_id",
    "athlete_id",
    "start_date_local",
    "training_load",
    "ctl",
    "atl",
    "activity_type",
    "calories",
    "distance_m",
    "moving_time_secs",
    "avg_heartrate",
    "avg_temp_c",
    "min_temp_c",
    "max_temp_c",
)

TOTAL_COLUMNS = (
    "activity_count",
    "is_active_day",
    "total_calories",
    "total_distance_km",
    "total_moving_time_min",
    "avg_heartrate_weighted",
)
OUTDOOR_COLUMNS = (
    "garmin_avg_temp_c",
    "garmin_min_temp_c",
    "garmin_max_temp_c",
    "outdoor_activity_count",
)


def with_calendar_date(activities: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add the local date as ``calendar_date``, dropping rows with a null athlete or start time."""
    dated_df = activities.filter(
        all_not_null("athlete_id", "start_date_local")
    ).selectExpr("*", "date(start_date_local) AS calendar_date")
    return dated_df.filter(f"calendar_date <= {literal(as_of)}") if as_of else dated_df


def daily_load(activities: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return total load, activity count and the provider's latest values for each active day."""
    return _aggregate_by_day(with_calendar_date(activities, as_of), _load_measures())


def aggregate_daily_activities(
    activities: DataFrame,
    as_of: date | None = None,
    outdoor_types: Sequence[str] = OUTDOOR_TYPES,
) -> DataFrame:
    """Compute :func:`daily_load` plus totals and outdoor temperatures in one shuffle."""
    total_exprs = {
        "total_calories": "coalesce(sum(calories), 0D)",
        "total_distance_km": "sum(distance_m) / 1000D",
        "total_moving_time_min": "coalesce(sum(moving_time_secs), 0) / 60D",
        "avg_heartrate_weighted": weighted_mean("avg_heartrate", "moving_time_secs"),
    }
    agg_exprs = _load_measures() | total_exprs | _outdoor_measures(outdoor_types)
    return _aggregate_by_day(with_calendar_date(activities, as_of), agg_exprs)


def aggregate_daily_outdoor_temperature(
    activities: DataFrame, outdoor_types: Sequence[str] = OUTDOOR_TYPES
) -> DataFrame:
    """Aggregate device temperatures for each day with an outdoor activity."""
    outdoor_df = with_calendar_date(activities).filter(
        is_in("activity_type", outdoor_types)
    )
    return _aggregate_by_day(outdoor_df, _outdoor_measures(outdoor_types))


def classify_cycling_days(
    activities: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each day with a ride, flagging whether any of its rides was outdoors."""
    rides_df = with_calendar_date(activities, as_of).filter(
        is_in("activity_type", CYCLING_TYPES)
    )
    return _aggregate_by_day(
        rides_df, {"went_outside": f"bool_or(activity_type = {literal(OUTDOOR_RIDE)})"}
    )


def _aggregate_by_day(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    return df.groupBy(*ATHLETE_DAY_KEY).agg(*aliased_columns(**agg_exprs))


def _load_measures() -> dict[str, str]:
    latest_activity = "max(struct(start_date_local, activity_id, ctl, atl))"
    return {
        "daily_training_load": "coalesce(sum(training_load), 0D)",
        "activity_count": "count(*)",
        "is_active_day": "count(*) > 0",
        "provider_ctl": f"{latest_activity}.ctl",
        "provider_atl": f"{latest_activity}.atl",
    }


def _outdoor_measures(outdoor_types: Sequence[str]) -> dict[str, str]:
    is_outdoor = is_in("activity_type", outdoor_types)
    return {
        "garmin_avg_temp_c": f"avg({only_if(is_outdoor, 'avg_temp_c')})",
        "garmin_min_temp_c": f"min({only_if(is_outdoor, 'min_temp_c')})",
        "garmin_max_temp_c": f"max({only_if(is_outdoor, 'max_temp_c')})",
        "outdoor_activity_count": f"sum({only_if(is_outdoor, '1L')})",
    }
