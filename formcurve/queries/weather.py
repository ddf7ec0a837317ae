"""Queries on the relationship between weather and training behaviour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators import behavior, days, significance
from formcurve.operators.odds import fit_logistic_regression
from formcurve.operators.profiling import describe_numeric
from formcurve.operators.weather import (
    IS_RAINY,
    WEATHER_COLUMNS,
    with_location,
    with_weather,
)
from formcurve.queries.dates import STORED_THROUGH
from formcurve.sources.inputs import (
    scan_activities,
    scan_current_daily_mart,
    scan_table,
)


def weather_behavior_study(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Test whether temperature and rain affect each athlete's likelihood of training."""
    test_results = behavior.weather_tests(
        _build_weather_calendar(spark, folder, as_of), "is_active_day"
    )
    return test_results.drop("outcome_days")


def rain_contingency_table(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Cross-tabulate rainy and dry days against active and rest days for each athlete."""
    return behavior.rain_table(_build_weather_calendar(spark, folder, as_of))


def active_rate_by(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Compute each athlete's active rate on rainy versus dry days and weekdays versus weekends."""
    return behavior.active_rate_by(
        _build_weather_calendar(spark, folder, as_of),
        rain_day=IS_RAINY,
        weekend="weekday(calendar_date) >= 5",
    )


def point_biserial_test(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Correlate the active-day flag with each of the four weather metrics, per athlete."""
    calendar = _build_weather_calendar(spark, folder, as_of)
    return significance.point_biserial_test(
        calendar, "is_active_day", list(WEATHER_COLUMNS)
    )


def season_adjusted_temperature_effect(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Estimate the effect of temperature on each athlete's training, controlling for season."""
    return behavior.temperature_effect_within_months(
        _build_weather_calendar(spark, folder, as_of)
    )


def precipitation_summary(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Summarize the distribution of daily precipitation per athlete, with exact quartiles."""
    return describe_numeric(
        _build_weather_calendar(spark, folder, as_of), "precipitation_mm", unit="mm"
    )


def training_odds_weather_fit(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Fit a logistic regression of active days on temperature, rain and wind, pooling athletes."""
    calendar = _build_weather_calendar(spark, folder, as_of).selectExpr(
        "*", "location_temp_max_c AS temp_max_c", "precipitation_mm > 0 AS rain_day"
    )
    return fit_logistic_regression(
        calendar, "is_active_day", ("temp_max_c", "rain_day", "wind_speed_max_kmh")
    )


def cycling_day_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether the athlete rode outdoors on each cycling day."""
    return days.classify_cycling_days(scan_activities(spark, folder))


def cycling_day_weather(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Return each cycling day, indoor or outdoor, with its load, form and weather."""
    return behavior.cycling_weather(*_scan_sources(spark, folder), as_of)


def venue_choice_weather_test(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Test per location whether temperature and rain affect indoor versus outdoor riding."""
    activities, athletes, weather = _scan_sources(spark, folder)
    cycling_days = with_location(
        days.classify_cycling_days(activities, as_of), athletes
    )
    cycling_weather = with_weather(
        cycling_days.filter("location_id IS NOT NULL"), weather
    )
    test_results = behavior.weather_tests(
        cycling_weather, "went_outside", ["location_id"]
    )
    return test_results.withColumnRenamed("outcome_days", "outdoor_days")


def _scan_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    tables = ("activities_raw", "athletes", "weather_raw")
    return [scan_table(spark, folder, name) for name in tables]


def _build_weather_calendar(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    if daily_mart := scan_current_daily_mart(spark, folder, as_of):
        return daily_mart
    return behavior.weather_calendar(*_scan_sources(spark, folder), as_of)
