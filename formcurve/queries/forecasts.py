"""Next-day forecasts of training load and active days, and their backtests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.functions.expressions import literal
from formcurve.operators import forecasts, significance
from formcurve.operators.calendars import fill_calendar
from formcurve.operators.days import ATHLETE_DAY_KEY, daily_load
from formcurve.operators.fitness import compute_fitness_fatigue
from formcurve.operators.standing import HABIT_DAYS, project_fitness
from formcurve.plans import learning
from formcurve.queries.dates import STORED_THROUGH
from formcurve.sources.inputs import scan_activities, scan_current_daily_mart
from formcurve.sources.warehouse import Warehouse


def holdout_summary(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Summarize each athlete's 90-day holdout, comparing its active rate with the overall rate."""
    return forecasts.describe_holdout(_build_active_flags(spark, folder, as_of), as_of)


def chi_square_test(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Test per athlete whether training depends on the weekday, as the weekday forecast assumes."""
    days = _build_active_flags(spark, folder, as_of).selectExpr(
        "*", "weekday(calendar_date) AS weekday"
    )
    return significance.chi_square_test(days, "weekday", "is_active_day")


def load_baseline_forecasts(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Compute four baseline forecasts of training load for each athlete and day."""
    predictions = forecasts.with_load_baselines(_build_series(spark, folder, as_of))
    columns = (*ATHLETE_DAY_KEY, "daily_training_load", *forecasts.LOAD_BASELINES)
    return forecasts.with_holdout_flag(predictions.select(*columns), as_of)


def load_forecast_backtest(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Compute error metrics for the four load baselines on each athlete's last 90 days."""
    series = _build_series(
        spark, folder, as_of, forecasts.HOLDOUT_DAYS + forecasts.TRAILING_DAYS
    )
    return forecasts.backtest_load_baselines(series, as_of).drop("n")


def rolling_baseline_comparison(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Compare the four load baselines across all athletes over consecutive 90-day folds."""
    return forecasts.compare_over_folds(
        load_baseline_forecasts(spark, folder, as_of), as_of
    )


def active_day_baseline_forecasts(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Compute four baseline forecasts of whether each athlete trains on each day."""
    predictions = forecasts.with_activity_baselines(
        _build_active_flags(spark, folder, as_of)
    )
    return forecasts.with_holdout_flag(predictions, as_of)


def active_day_backtest(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Evaluate the four active-day baselines on each athlete's last 90 days."""
    return forecasts.backtest_activity_baselines(
        active_day_baseline_forecasts(spark, folder, as_of)
    )


def fitness_outlook(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Project each athlete's fitness four weeks ahead, assuming rest or their usual weekly load."""
    return project_fitness(_build_series(spark, folder, as_of, HABIT_DAYS), as_of)


def learned_load_forecast(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Train a load model on pre-holdout data and forecast the holdout period."""
    warehouse = Warehouse.scratch(spark, "load-model")
    return learning.forecast_load(warehouse, scan_activities(spark, folder), as_of)


def learned_active_day_forecast(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Train a model of active-day probability and forecast the holdout period."""
    warehouse = Warehouse.scratch(spark, "active-day-model")
    return learning.forecast_active_days(
        warehouse, scan_activities(spark, folder), as_of
    )


def _build_series(
    spark: SparkSession, folder: str, as_of: date, days: int | None = None
) -> DataFrame:
    """Return the load series. With ``days``, only that trailing window is guaranteed gap-free."""
    if daily_mart := scan_current_daily_mart(spark, folder, as_of):
        return daily_mart
    rest_from = f"date_sub({literal(as_of)}, {days - 1})" if days else None
    return compute_fitness_fatigue(
        daily_load(scan_activities(spark, folder)), as_of, rest_from=rest_from
    )


def _build_active_flags(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    if daily_mart := scan_current_daily_mart(spark, folder, as_of):
        return daily_mart.select(*ATHLETE_DAY_KEY, "is_active_day")
    active_days = daily_load(scan_activities(spark, folder)).select(
        *ATHLETE_DAY_KEY, "is_active_day"
    )
    return fill_calendar(active_days, as_of)
