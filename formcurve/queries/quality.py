"""Data quality queries: profiles and spot checks of the stored data."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators import profiling, quality
from formcurve.operators.cleaning import build_activity_condition, tag_selections
from formcurve.operators.daily import build_daily_training
from formcurve.operators.days import (
    CYCLING_TYPES,
    aggregate_daily_activities,
    classify_cycling_days,
)
from formcurve.queries.dates import (
    DELIVERED_THROUGH,
    SPOT_CHECK_DAY,
    SPOT_CHECK_RANGE,
    STORED_THROUGH,
)
from formcurve.queries.loads import DELIVERED_KEY, parse_activity_payloads
from formcurve.queries.marts import activity_diary, daily_activity_totals
from formcurve.sources.inputs import scan_activities, scan_mart_inputs, scan_table

SPOT_CHECK_COLUMNS = (
    "activity_id",
    "athlete_id",
    "activity_date",
    "activity_name",
    "activity_type",
    "trainer",
    "distance_km",
    "moving_time_min",
    "avg_watts",
    "weighted_avg_watts",
    "efficiency_factor",
    "intensity",
    "training_load",
)


def source_freshness(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Report each source table's last load time and its age at the end of ``as_of`` (UTC)."""
    sources = {
        name: scan_table(spark, folder, name) for name in quality.LOAD_TIME_EXPRS
    }
    return quality.compute_freshness(
        sources, datetime.combine(as_of + timedelta(days=1), time(), UTC)
    )


def check_unique(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Find duplicate (athlete, activity) keys in the activity payloads."""
    return quality.check_unique(
        parse_activity_payloads(spark, folder, as_of), DELIVERED_KEY
    )


def check_not_null(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Return the payload ID and position of each incoming activity with a null athlete ID."""
    violations = quality.check_not_null(
        parse_activity_payloads(spark, folder, as_of), DELIVERED_KEY
    )
    return violations.select("payload_id", "position", *DELIVERED_KEY)


def daily_null_profile(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Count nulls in each column of the daily mart."""
    return profiling.profile_nulls(
        build_daily_training(scan_mart_inputs(spark, folder), as_of)
    )


def value_frequencies(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Compute value frequencies for sport, upload source, active-day flag and cycling venue."""
    activities = scan_activities(spark, folder)
    calendar = daily_activity_totals(spark, folder, as_of)
    return profiling.rank_frequencies(
        profiling.value_counts(activities, ["activity_type", "source"])
        .unionByName(profiling.value_counts(calendar, ["is_active_day"]))
        .unionByName(
            profiling.value_counts(classify_cycling_days(activities), ["went_outside"])
        )
    )


def diary_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Select diary rows for four spot checks: by date, cycling type, date range and power data."""
    start, end = SPOT_CHECK_RANGE
    conditions = {
        "on_date": build_activity_condition(on=SPOT_CHECK_DAY),
        "cycling": build_activity_condition(types=CYCLING_TYPES),
        "date_range": build_activity_condition(start=start, end=end),
        "with_power": build_activity_condition(present=["weighted_avg_watts"]),
    }
    return tag_selections(
        activity_diary(spark, folder).selectExpr(*SPOT_CHECK_COLUMNS), conditions
    )


def active_days_without_outdoor(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Find active days with no outdoor activity, to check how sports are classified."""
    return quality.find_active_days_without_outdoor(
        aggregate_daily_activities(scan_activities(spark, folder), as_of)
    )


def unplaced_activities(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Find stored activities that cannot be matched to the daily mart or weather, with reasons."""
    athletes = scan_table(spark, folder, "athletes")
    return quality.find_unmatched_activities(
        scan_activities(spark, folder), athletes, as_of
    )


def double_recorded_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Find workouts stored under multiple IDs, which are double-counted in load and fitness."""
    return quality.find_duplicate_recordings(scan_activities(spark, folder))


def unmapped_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find provider fields that exist only in the raw JSON, as candidates for new columns."""
    return quality.find_unmapped_fields(scan_activities(spark, folder))
