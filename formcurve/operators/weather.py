"""Enrich daily athlete records with location and weather, and find gaps in weather coverage."""

from datetime import date

from pyspark.sql import DataFrame

from formcurve.functions.expressions import (
    all_not_null,
    literal,
    aliased_columns,
    window_clause,
)
from formcurve.operators.days import with_calendar_date
from formcurve.schemas import WEATHER_MEASURES

LOCATION_DAY_KEY = ("location_id", "calendar_date")

# Maps each weather column in the daily mart to its source column.
WEATHER_COLUMNS = {
    "location_temp_max_c": "temp_max_c",
    "location_temp_min_c": "temp_min_c",
    "precipitation_mm": "precipitation_mm",
    "wind_speed_max_kmh": "wind_speed_max_kmh",
}

# Days with no weather data are treated as dry.
IS_RAINY = "coalesce(precipitation_mm > 0, false)"


def with_location(df: DataFrame, athletes: DataFrame) -> DataFrame:
    """Add ``location_id`` to rows of daily or coarser grain. It is null for unknown athletes."""
    return df.join(athletes.select("athlete_id", "location_id"), "athlete_id", "left")


def select_weather_columns(weather: DataFrame) -> DataFrame:
    """Select the weather columns and rename them to match the daily mart's schema."""
    return weather.select(
        "location_id", *aliased_columns(calendar_date="weather_date", **WEATHER_COLUMNS)
    )


def with_weather(daily_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add weather columns for each row's location and date, with nulls where data is missing.

    The join key is location and week. This spreads a hot location across tasks but keeps each
    athlete's week in one partition, so downstream partial aggregation still reduces shuffle size.
    The week number is derived after the aggregation because Spark's skew join optimization only
    applies when both sides are shuffled for the join.
    """
    week_start = "trunc(calendar_date, 'week')"
    map_entries = (
        f"collect_set(struct(calendar_date, struct({', '.join(WEATHER_COLUMNS)})))"
    )
    weekly_weather_df = (
        select_weather_columns(weather)
        .groupBy("location_id", *aliased_columns(monday=week_start))
        .agg(*aliased_columns(seven_days=f"map_from_entries({map_entries})"))
        .selectExpr("location_id", "unix_date(monday) AS week_number", "seven_days")
    )
    return (
        daily_df.selectExpr("*", f"unix_date({week_start}) AS week_number")
        .join(weekly_weather_df, ["location_id", "week_number"], "left")
        .selectExpr("*", "try_element_at(seven_days, calendar_date) AS measures")
        .selectExpr("* EXCEPT (week_number, seven_days, measures)", "measures.*")
    )


def get_weather_date_ranges(
    activities: DataFrame, athletes: DataFrame, as_of: date
) -> DataFrame:
    """Return the date range to fetch per location, from its earliest activity through ``as_of``."""
    first_activity_df = (
        with_calendar_date(activities, as_of)
        .groupBy("athlete_id")
        .agg(*aliased_columns(first_day="min(calendar_date)"))
    )
    return (
        with_location(first_activity_df, athletes)
        .filter("location_id IS NOT NULL")
        .groupBy("location_id")
        .agg(
            *aliased_columns(
                start_date="min(first_day)",
                end_date=literal(as_of),
                days_needed=f"datediff({literal(as_of)}, min(first_day)) + 1",
            )
        )
    )


def find_coverage_gaps(date_ranges: DataFrame, weather: DataFrame) -> DataFrame:
    """Find contiguous spans of missing or incomplete weather in :func:`get_weather_date_ranges`."""
    date_spine_df = date_ranges.selectExpr(
        "location_id", "explode(sequence(start_date, end_date)) AS weather_date"
    )
    coverage_df = weather.selectExpr(
        "location_id",
        "weather_date",
        f"{all_not_null(*WEATHER_MEASURES)} AS is_complete",
    )
    row_number = f"row_number() {window_clause(['location_id'], 'weather_date')}"
    return (
        date_spine_df.join(coverage_df, ["location_id", "weather_date"], "left")
        .filter("is_complete IS NOT TRUE")
        .selectExpr("*", f"unix_date(weather_date) - {row_number} AS run")
        .groupBy("location_id", "run")
        .agg(
            *aliased_columns(
                gap_start="min(weather_date)",
                gap_end="max(weather_date)",
                gap_days="int(count(*))",
                absent_days="int(count_if(is_complete IS NULL))",
            )
        )
        .drop("run")
    )
