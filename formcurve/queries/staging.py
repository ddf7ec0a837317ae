"""Intermediate steps between the stored tables and the marts, exposed for debugging builds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators import calendars, cleaning, days, fitness
from formcurve.queries.dates import STORED_THROUGH
from formcurve.sources.inputs import scan_activities, scan_table


def clean_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored activities in human-readable units, with upload source and load time."""
    return cleaning.clean_activities(scan_activities(spark, folder))


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored weather without its raw JSON."""
    return cleaning.clean_weather(scan_table(spark, folder, "weather_raw"))


def clean_body_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned body log."""
    return cleaning.clean_body_log(scan_table(spark, folder, "body_log_raw"))


def daily_load(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Return each active day's training load and the provider's end-of-day fitness and fatigue."""
    return days.daily_load(scan_activities(spark, folder), as_of)


def load_seed(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Return the start date and seed values of each athlete's load series."""
    return fitness.get_series_seeds(daily_load(spark, folder, as_of))


def date_spine(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Build a date spine with one row per athlete and tracked day."""
    return calendars.date_spine(daily_load(spark, folder, as_of), as_of)
