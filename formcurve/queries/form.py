"""Queries on the relationship between form and performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators import performance, significance
from formcurve.operators.cleaning import activity_diary
from formcurve.queries.dates import STORED_THROUGH
from formcurve.sources.inputs import scan_activities, scan_current_daily_mart


def activity_form(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Return each activity with the athlete's form, fitness and fatigue on that day."""
    activities = scan_activities(spark, folder)
    if daily_mart := scan_current_daily_mart(spark, folder, as_of):
        return performance.join_diary_with_form(
            activity_diary(activities), daily_mart.filter("is_active_day")
        )
    return performance.build_activity_form(activities, as_of)


def form_performance_study(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Correlate each athlete's form with efficiency, speed and elevation-adjusted speed."""
    return performance.run_form_tests(activity_form(spark, folder, as_of))


def pooled_form_performance(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Run the three form tests per sport, pooling all athletes for a larger sample."""
    with_sport = activity_form(spark, folder, as_of).filter("activity_type IS NOT NULL")
    return performance.run_form_tests(with_sport, keys=["activity_type"])


def pearson_test(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Correlate each athlete's form with heart-rate drift, the least effort-dependent metric."""
    return significance.pearson_test(
        activity_form(spark, folder, as_of), "tsb", "decoupling"
    )


def partial_corr_test(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Correlate each athlete's form with power, controlling for heart rate."""
    form = activity_form(spark, folder, as_of)
    return significance.partial_corr_test(
        form, "weighted_avg_watts", "tsb", "avg_heartrate"
    )


def correlation_power(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Compute required sample sizes for each athlete's form tests and flag underpowered tests."""
    test_results = form_performance_study(spark, folder, as_of).drop("dof", "p")
    return significance.with_power_analysis(test_results)


def elevation_residuals(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Return each activity's speed and form residuals from per-athlete fits on elevation gain."""
    return performance.compute_elevation_residuals(activity_form(spark, folder, as_of))


def speed_model_fit(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Regress speed on form and elevation gain for each sport."""
    return performance.fit_speed_models(activity_form(spark, folder, as_of))
