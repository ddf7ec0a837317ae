"""Queries for per-athlete status and population-level statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators import population
from formcurve.operators.goals import collect_mart_goals
from formcurve.operators.significance import unpivot_metrics
from formcurve.operators.standing import build_athlete_status
from formcurve.queries.dates import STORED_THROUGH
from formcurve.queries.marts import (
    activity_diary,
    daily_activity_totals,
    fitness_fatigue_form,
)
from formcurve.sources.inputs import scan_activities, scan_table, scan_targets

PROFILED_METRICS = (
    "moving_time_min",
    "distance_km",
    "avg_speed_kph",
    "avg_heartrate",
    "weighted_avg_watts",
    "efficiency_factor",
    "training_load",
)


def athlete_status_today(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Return each athlete's latest fitness, fatigue, form, peak, activity and body readings."""
    body_log = scan_table(spark, folder, "body_log_raw")
    return build_athlete_status(scan_activities(spark, folder), body_log, as_of)


def target_attainment_rates(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Count athletes below, within and above each goal per day, week and month."""
    goals = collect_mart_goals(scan_targets(spark, folder))
    return population.aggregate_goal_attainment(
        daily_activity_totals(spark, folder, as_of), goals
    )


def approx_metric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the main activity metrics per sport, with approximate quartiles."""
    with_sport = activity_diary(spark, folder).filter("activity_type IS NOT NULL")
    metric_values = unpivot_metrics(with_sport, PROFILED_METRICS)
    return population.profile_values(metric_values, ["activity_type", "metric"])


def approx_fitness_percentiles(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Estimate daily fitness percentiles across all athletes, as a benchmark for individuals."""
    return population.compute_fitness_percentiles(
        fitness_fatigue_form(spark, folder, as_of)
    )


def approx_active_athletes(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Estimate the number of distinct active athletes per week, month and year."""
    return population.active_athletes(scan_activities(spark, folder), as_of)
