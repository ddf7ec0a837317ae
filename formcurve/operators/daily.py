"""Build the daily mart, with one row per athlete and day."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from formcurve.operators.body import forward_fill_body
from formcurve.operators.days import (
    ATHLETE_DAY_KEY,
    OUTDOOR_COLUMNS,
    TOTAL_COLUMNS,
    aggregate_daily_activities,
)
from formcurve.operators.fitness import SERIES_COLUMNS, compute_fitness_fatigue
from formcurve.operators.goals import Goals, attach_targets, target_columns
from formcurve.operators.weather import WEATHER_COLUMNS, with_location, with_weather
from formcurve.schemas import BODY_READINGS

DAILY_COLUMNS = (
    *ATHLETE_DAY_KEY,
    *SERIES_COLUMNS,
    *TOTAL_COLUMNS,
    *WEATHER_COLUMNS,
    *OUTDOOR_COLUMNS,
    *target_columns("exercise_calories"),
    *BODY_READINGS,
    *target_columns("exercise_minutes"),
)


@dataclass(frozen=True)
class MartInputs:
    """Source tables and goals used to build all marts."""

    activities: DataFrame
    weather: DataFrame
    body_log: DataFrame
    athletes: DataFrame
    goals: Goals


def build_daily_training(inputs: MartInputs, as_of: date) -> DataFrame:
    """Return one row per athlete and day, from their first activity through ``as_of``."""
    daily_df = forward_fill_body(
        aggregate_daily_activities(inputs.activities, as_of), inputs.body_log
    )
    return enrich_days(daily_df, inputs, as_of).selectExpr(*DAILY_COLUMNS)


def enrich_days(daily_df: DataFrame, inputs: MartInputs, as_of: date) -> DataFrame:
    """Expand daily totals and body readings into a dense calendar with fitness, weather and goals.

    Only weather is joined to the dense calendar; other inputs are resolved before gap filling.
    """
    calendar_df = compute_fitness_fatigue(
        with_location(daily_df, inputs.athletes), as_of
    )
    return attach_targets(
        with_weather(calendar_df, inputs.weather), inputs.goals, "day"
    )


def build_training_calendar(
    activities: DataFrame,
    body_log: DataFrame,
    as_of: date,
    rest_from: str | None = None,
) -> DataFrame:
    """Build the daily mart without weather and goals, for summaries that need neither."""
    daily_df = forward_fill_body(
        aggregate_daily_activities(activities, as_of), body_log
    )
    return compute_fitness_fatigue(daily_df, as_of, rest_from=rest_from)
