"""Build dense daily calendars by filling the date gaps in sparse daily data.

Most days are rest days. Instead of joining a full calendar to the facts, window functions run on
the sparse rows, and each row is then exploded to cover the missing dates that follow it.
The full calendar is never shuffled, and the output is partitioned by athlete.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import literal, window_clause
from formcurve.operators.days import ATHLETE_KEY, OUTDOOR_COLUMNS

# Default values for the activity columns on rest days, as SQL literals.
REST_DAY_VALUES = {
    "daily_training_load": "0D",
    "activity_count": "0L",
    "is_active_day": "false",
    "provider_ctl": "NULL",
    "provider_atl": "NULL",
    "total_calories": "0D",
    "total_distance_km": "0D",
    "total_moving_time_min": "0D",
    "avg_heartrate_weighted": "NULL",
    **dict.fromkeys(OUTDOOR_COLUMNS, "NULL"),
}


def apply_rest_day_defaults(daily_df: DataFrame, is_rest_day: str) -> DataFrame:
    """Reset the activity columns to their defaults where ``is_rest_day`` is true.

    Active days are unchanged, so a missing distance stays null on an active day but is 0 on a rest day.
    """
    existing_columns = set(daily_df.columns)
    return daily_df.withColumns(
        {
            name: F.expr(f"if({is_rest_day}, {value}, {name})")
            for name, value in REST_DAY_VALUES.items()
            if name in existing_columns
        }
    )


def with_gap_days(
    daily_df: DataFrame, as_of: date, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Keep rows through ``as_of`` and add ``quiet_days``, the number of missing dates after each."""
    next_date = f"lead(calendar_date) {window_clause(keys, 'calendar_date')}"
    gap_end = f"coalesce(date_sub({next_date}, 1), {literal(as_of)})"
    return daily_df.filter(f"calendar_date <= {literal(as_of)}").selectExpr(
        "*", f"datediff({gap_end}, calendar_date) AS quiet_days"
    )


def explode_gap_days(daily_df: DataFrame, fill_start: str | None = None) -> DataFrame:
    """Explode each row into itself plus one rest-day row for each of its ``quiet_days``.

    ``days_later`` is the offset in days from the source row. Non-activity columns are copied
    unchanged. ``fill_start`` is an optional SQL expression for the earliest date on which rest
    days are generated.
    """
    offsets = "sequence(0, quiet_days)"
    if fill_start:
        first_offset = f"greatest(datediff({fill_start}, calendar_date), 1)"
        offsets = f"array(0) || if({first_offset} > quiet_days, array(), sequence({first_offset}, quiet_days))"
    exploded = daily_df.selectExpr(
        "* EXCEPT (quiet_days)", f"explode({offsets}) AS days_later"
    )
    exploded = exploded.withColumn(
        "calendar_date", F.expr("date_add(calendar_date, days_later)")
    )
    return apply_rest_day_defaults(exploded, "days_later > 0")


def fill_calendar(
    daily_df: DataFrame, as_of: date, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Return one row per date from each athlete's first day through ``as_of``, adding rest days."""
    return explode_gap_days(with_gap_days(daily_df, as_of, keys)).drop("days_later")


def date_spine(
    daily_df: DataFrame, as_of: date, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Return each athlete's tracked dates, with only the key columns and ``calendar_date``."""
    return fill_calendar(daily_df.select(*keys, "calendar_date"), as_of, keys)
