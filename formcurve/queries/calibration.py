"""Queries that compare computed fitness and fatigue with the provider's values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators import calibration
from formcurve.operators.days import daily_load
from formcurve.queries.dates import STORED_THROUGH
from formcurve.sources.inputs import scan_activities


def reconcile_provider_fitness(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Measure each athlete's deviation from provider values on single- and multi-activity days."""
    return calibration.reconcile_load(daily_load(scan_activities(spark, folder)), as_of)


def per_activity_fitness(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Compare fitness and fatigue updated once per day versus once per activity."""
    return calibration.stepwise_fitness(scan_activities(spark, folder), as_of)


def fit_time_constants(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Find the time constants that best reproduce the provider's series for each athlete."""
    return calibration.best_time_constants(
        daily_load(scan_activities(spark, folder), as_of)
    )
