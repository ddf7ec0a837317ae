"""Queries for the load series, activity diary, calendar marts and their components."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators import cleaning, days, rollups
from formcurve.operators.body import forward_fill_body
from formcurve.operators.calendars import fill_calendar
from formcurve.operators.daily import build_daily_training, build_training_calendar
from formcurve.operators.fitness import build_load_series
from formcurve.queries.dates import STORED_THROUGH
from formcurve.schemas import BODY_READINGS
from formcurve.sources.inputs import scan_activities, scan_mart_inputs, scan_table
from formcurve.sources.warehouse import Warehouse


def fitness_fatigue_form(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Compute each athlete's daily load, fitness, fatigue and form since their first activity."""
    return build_load_series(scan_activities(spark, folder), as_of)


def activity_diary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each activity in human-readable units, with its local date and weekday."""
    return cleaning.activity_diary(scan_activities(spark, folder))


def daily_activity_totals(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Aggregate activity totals by athlete and tracked day, including rest days."""
    active_days = days.aggregate_daily_activities(scan_activities(spark, folder))
    return fill_calendar(
        active_days.select(*days.ATHLETE_DAY_KEY, *days.TOTAL_COLUMNS), as_of
    )


def daily_outdoor_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate device temperatures from outdoor rides and runs by athlete and day."""
    return days.aggregate_daily_outdoor_temperature(scan_activities(spark, folder))


def body_readings_filled(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Forward-fill each athlete's weight, body fat and muscle mass across all tracked days."""
    active_days = days.daily_load(scan_activities(spark, folder), as_of)
    filled = forward_fill_body(active_days, scan_table(spark, folder, "body_log_raw"))
    return fill_calendar(filled.select(*days.ATHLETE_DAY_KEY, *BODY_READINGS), as_of)


def first_last_reading(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Return each athlete's first and last body readings per month."""
    readings = body_readings_filled(spark, folder, as_of)
    return rollups.get_first_last_readings(readings, BODY_READINGS, "month")


def yearly_daily_summary(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Summarize tracked days by athlete and year: consistency, totals, fitness and body change."""
    body_log = scan_table(spark, folder, "body_log_raw")
    calendar = build_training_calendar(scan_activities(spark, folder), body_log, as_of)
    return rollups.summarize_days_by_year(calendar)


def yearly_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize activity count, variety, elevation, longest efforts and load per athlete-year."""
    return rollups.summarize_activities_by_year(scan_activities(spark, folder))


def daily_training_mart(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Write the daily mart: each athlete's load, fitness, totals, weather, body data and goals."""
    return _store_mart(
        "daily", build_daily_training(scan_mart_inputs(spark, folder), as_of)
    )


def weekly_training_mart(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Write the weekly mart, which compares each athlete's totals with the weekly goals."""
    inputs = scan_mart_inputs(spark, folder)
    return _store_mart(
        "weekly",
        rollups.build_weekly_training(
            build_daily_training(inputs, as_of), inputs.goals
        ),
    )


def monthly_training_mart(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Write the monthly mart, which compares each athlete's totals with the monthly goals."""
    inputs = scan_mart_inputs(spark, folder)
    return _store_mart(
        "monthly",
        rollups.build_monthly_training(
            build_daily_training(inputs, as_of), inputs.goals
        ),
    )


def yearly_training_mart(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Write the yearly mart, which summarizes training by athlete and year."""
    activities = scan_activities(spark, folder)
    calendar = build_training_calendar(
        activities, scan_table(spark, folder, "body_log_raw"), as_of
    )
    return _store_mart("yearly", rollups.build_yearly_training(calendar, activities))


def _store_mart(name: str, mart: DataFrame) -> DataFrame:
    return Warehouse.scratch(mart.sparkSession, name).store(name, mart)
