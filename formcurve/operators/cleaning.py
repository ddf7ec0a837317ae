"""Staging transformations that convert units and drop the provider's raw JSON."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from formcurve.functions.expressions import (
    all_not_null,
    inline_rows,
    literal,
    is_in,
    only_if,
)
from formcurve.schemas import LAYOUTS

# Expressions for renamed or derived activity columns. Devices send 0 for "not measured" in the
# five columns wrapped in nullif; everywhere else 0 is a valid value.
CONVERSIONS = {
    "activity_name": "name",
    "moving_time_min": "moving_time_secs / 60D",
    "elapsed_time_min": "elapsed_time_secs / 60D",
    "distance_km": "distance_m / 1000D",
    "avg_speed_kph": "nullif(avg_speed_mps, 0) * 3.6D",
    "avg_cadence": "nullif(avg_cadence, 0)",
    "weighted_avg_watts": "nullif(weighted_avg_watts, 0)",
    "training_load": "nullif(training_load, 0)",
    "ctl_intervals": "ctl",
    "atl_intervals": "atl",
    "calories": "nullif(calories, 0)",
}

IDENTITY_COLUMNS = (
    "activity_id",
    "athlete_id",
    "activity_name",
    "activity_type",
    "trainer",
    "start_date_local",
)
MEASURE_COLUMNS = (
    "moving_time_min",
    "elapsed_time_min",
    "distance_km",
    "elevation_gain_m",
    "avg_speed_kph",
    "avg_cadence",
    "avg_heartrate",
    "max_heartrate",
    "avg_watts",
    "weighted_avg_watts",
    "ftp_at_activity",
    "intensity",
    "efficiency_factor",
    "decoupling",
    "trimp",
    "training_load",
    "ctl_intervals",
    "atl_intervals",
    "calories",
    "avg_temp_c",
    "min_temp_c",
    "max_temp_c",
)
PROVENANCE_COLUMNS = ("source", "start_date_utc", "pulled_at")

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def clean_activities(activities: DataFrame) -> DataFrame:
    """Convert raw activities to minutes, kilometres and km/h, and replace sentinel zeros with null."""
    columns = (*IDENTITY_COLUMNS, *MEASURE_COLUMNS, *PROVENANCE_COLUMNS)
    return activities.selectExpr(
        *(f"{CONVERSIONS.get(name, name)} AS {name}" for name in columns)
    )


def clean_weather(weather: DataFrame) -> DataFrame:
    """Select the weather columns, excluding the raw JSON."""
    return weather.selectExpr(
        *(name for name in LAYOUTS["weather_raw"] if name != "raw_json")
    )


def clean_body_log(body_log: DataFrame) -> DataFrame:
    """Select the date, the three readings and the entry time from the raw body log."""
    return body_log.selectExpr(*LAYOUTS["body_log_raw"])


def activity_diary(activities: DataFrame) -> DataFrame:
    """Return one cleaned row per activity, with its local date and space-padded weekday name."""
    weekday_literals = ", ".join(literal(name.ljust(9)) for name in WEEKDAYS)
    return clean_activities(activities).selectExpr(
        *IDENTITY_COLUMNS,
        "date(start_date_local) AS activity_date",
        f"get(array({weekday_literals}), weekday(date(start_date_local))) AS day_of_week",
        *MEASURE_COLUMNS,
    )


def build_activity_condition(
    types: Sequence[str] = (),
    on: date | None = None,
    start: date | None = None,
    end: date | None = None,
    present: Sequence[str] = (),
) -> str:
    """Build a diary predicate on activity type, exact date, half-open range and non-null metrics."""
    conditions = [
        f"activity_date {operator} {literal(day)}"
        for operator, day in (("=", on), (">=", start), ("<", end))
        if day
    ]
    if types:
        conditions.append(is_in("activity_type", types))
    if present:
        conditions.append(all_not_null(*present))
    return " AND ".join(conditions) or "true"


def filter_activities(diary_df: DataFrame, **criteria) -> DataFrame:
    """Return the diary rows that match all criteria; see :func:`build_activity_condition`."""
    return diary_df.filter(build_activity_condition(**criteria))


def tag_selections(diary_df: DataFrame, selections: dict[str, str]) -> DataFrame:
    """Emit each diary row once per named condition it matches, in a single scan."""
    tags = [
        {"selection": only_if(condition, literal(name))}
        for name, condition in selections.items()
    ]
    return diary_df.selectExpr(inline_rows(*tags), "*").filter("selection IS NOT NULL")


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_not_null(*columns))
