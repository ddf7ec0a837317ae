"""Data quality checks for rows that are invalid, duplicated, stale or missing from the marts."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame

from formcurve.functions.expressions import (
    all_not_null,
    inline_rows,
    literal,
    aliased_columns,
)
from formcurve.functions.text import timestamp_at_offset
from formcurve.functions.variants import has_value, with_members
from formcurve.operators.days import ATHLETE_KEY, ATHLETE_DAY_KEY, with_calendar_date
from formcurve.operators.skew import broadcast_or_salted_join
from formcurve.schemas import ACTIVITY_FIELDS

# Load timestamp expression for each stored table. The body log's naive timestamps are read as UTC.
LOAD_TIME_EXPRS = {
    "activities_raw": "pulled_at",
    "weather_raw": "pulled_at",
    "body_log_raw": timestamp_at_offset("logged_at"),
}


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain nulls."""
    return _count_by_key(df, keys).filter(f"{all_not_null(*keys)} AND row_count > 1")


def check_not_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any key column."""
    return df.filter(f"NOT {all_not_null(*keys)}")


def count_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the :func:`check_not_null` and :func:`check_unique` failures in a single scan."""
    totals = _count_by_key(df, keys).agg(
        *aliased_columns(
            total="coalesce(sum(row_count), 0)",
            incomplete=f"coalesce(sum(row_count) FILTER (WHERE NOT {all_not_null(*keys)}), 0)",
            repeated=f"count_if({all_not_null(*keys)} AND row_count > 1)",
        )
    )
    test_rows = inline_rows(
        {"test_name": "'not_null'", "rows_checked": "total", "failures": "incomplete"},
        {"test_name": "'unique'", "rows_checked": "total", "failures": "repeated"},
    )
    return totals.selectExpr(test_rows).selectExpr("*", "failures = 0 AS passed")


def compute_freshness(sources: Mapping[str, DataFrame], now: datetime) -> DataFrame:
    """Return each stored table's row count, latest load time and hours since that load."""
    now_expr = f"TIMESTAMP_LTZ '{now.astimezone(UTC).isoformat()}'"
    table_stats = (
        df.agg(
            *aliased_columns(
                source_table=literal(name),
                row_count="count(*)",
                latest_loaded_at=f"max({LOAD_TIME_EXPRS[name]})",
            )
        )
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, table_stats).selectExpr(
        "*",
        f"(unix_micros({now_expr}) - unix_micros(latest_loaded_at)) / 3600e6 AS age_hours",
    )


def find_active_days_without_outdoor(days: DataFrame) -> DataFrame:
    """Return the active days with no outdoor activity."""
    indoor_days = days.filter("is_active_day AND outdoor_activity_count IS NULL")
    return indoor_days.select(*ATHLETE_DAY_KEY, "activity_count")


def find_unmatched_activities(
    activities: DataFrame, athletes: DataFrame, as_of: date
) -> DataFrame:
    """Return activities excluded from the daily mart or its weather join, with the first reason."""
    athlete_lookup = athletes.selectExpr(
        "athlete_id", "location_id IS NOT NULL AS has_location"
    )
    activity_starts = activities.select("activity_id", "athlete_id", "start_date_local")
    return (
        broadcast_or_salted_join(
            activity_starts,
            athlete_lookup,
            athlete_lookup.count(),
            ATHLETE_KEY,
            "activity_id",
        )
        .selectExpr(
            *activity_starts.columns,
            f"""CASE WHEN athlete_id IS NULL THEN 'no_athlete'
                     WHEN start_date_local IS NULL THEN 'no_start'
                     WHEN date(start_date_local) > {literal(as_of)} THEN 'future_date'
                     WHEN has_location IS NULL THEN 'unlisted_athlete'
                     WHEN NOT has_location THEN 'no_location'
                END AS problem""",
        )
        .filter("problem IS NOT NULL")
    )


def find_duplicate_recordings(activities: DataFrame) -> DataFrame:
    """Find activities that share an athlete and start time, and report the excess load they add."""
    load_expr = "coalesce(training_load, 0D)"
    aggregations = aliased_columns(
        recording_count="count(*)",
        first_activity_id="min(activity_id)",
        last_activity_id="max(activity_id)",
        source_count="count(DISTINCT source)",
        total_load=f"sum({load_expr})",
        excess_load=f"sum({load_expr}) - max({load_expr})",
    )
    grouped = with_calendar_date(activities).groupBy("athlete_id", "start_date_local")
    return grouped.agg(*aggregations).filter("recording_count > 1")


def find_unmapped_fields(activities: DataFrame) -> DataFrame:
    """Return usage statistics for top-level ``raw_json`` fields that are not mapped to a column.

    Listing an object's keys is cheap, so only objects with an unmapped key are fully parsed.
    """
    mapped_fields = (
        f"array({', '.join(literal(field.member) for field in ACTIVITY_FIELDS)})"
    )
    unmapped_count = (
        f"array_size(array_except(json_object_keys(raw_json), {mapped_fields}))"
    )
    candidates = activities.filter(f"NOT {unmapped_count} <=> 0")
    aggregations = aliased_columns(
        activity_count="count(*)",
        non_null_count=f"count_if({has_value('value')})",
        first_date="min(date(start_date_local))",
        last_date="max(date(start_date_local))",
    )
    return (
        with_members(candidates, "raw_json", members=("", "map<string, variant>"))
        .selectExpr("start_date_local", "explode(members) AS (field_name, value)")
        .filter(f"NOT array_contains({mapped_fields}, field_name)")
        .groupBy("field_name")
        .agg(*aggregations)
    )


def _count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*aliased_columns(row_count="count(*)"))
