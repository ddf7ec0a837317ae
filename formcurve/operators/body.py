"""Body measurements: validate user input, merge legacy schemas and forward-fill readings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    inline_rows,
    aliased_columns,
    only_if,
    window_clause,
)
from formcurve.functions.text import blank_to_null, to_date, to_reading
from formcurve.operators.calendars import apply_rest_day_defaults
from formcurve.operators.days import ATHLETE_KEY, ATHLETE_DAY_KEY
from formcurve.schemas import BODY_READINGS, LAYOUTS

# Plausible ranges for readings, with inclusive bounds.
WEIGHT_RANGE_KG = (30, 300)
BODY_FAT_RANGE_PCT = (1, 90)
MUSCLE_MASS_RANGE_KG = (10, 150)

RAW_INPUT_FIELDS = ("date", "weight", "body_fat", "muscle_mass")


def normalize_body_fat(value: str) -> str:
    """Convert body fat to percent. Values below 1 are treated as fractions and rounded to 0.1%."""
    return (
        f"if({value} < 1, try_cast(round({value}, 3) * 100 AS decimal(4,1)), {value})"
    )


def validate_body_entries(entries: DataFrame) -> DataFrame:
    """Return one row per entry with its parsed date and readings, or its first rejection reason.

    The raw input is kept so that a rejected entry can be shown to the athlete again.
    """
    trimmed = entries.dropDuplicates(["entry_id"]).selectExpr(
        "*",
        inline_rows(
            {
                f"typed_{field}": blank_to_null(f"{field}_text")
                for field in RAW_INPUT_FIELDS
            }
        ),
    )
    parsed = trimmed.selectExpr(
        "*",
        inline_rows(
            {
                "day": f"if(typed_date IS NULL, date(entered_at), {to_date('typed_date')})",
                "weight_kg": to_reading("typed_weight"),
                "body_fat": to_reading("typed_body_fat"),
                "muscle_mass_kg": to_reading("typed_muscle_mass"),
            }
        ),
    )
    validated = parsed.select(
        "*",
        *aliased_columns(
            body_fat_pct=normalize_body_fat("body_fat"),
            reason=f"""CASE
                WHEN athlete_id IS NULL THEN 'no_athlete'
                WHEN day IS NULL THEN 'bad_date'
                WHEN {_is_out_of_range("weight_kg", WEIGHT_RANGE_KG)} THEN 'bad_weight'
                WHEN typed_body_fat IS NOT NULL
                     AND {_is_out_of_range("body_fat_pct", BODY_FAT_RANGE_PCT)} THEN 'bad_body_fat'
                WHEN typed_muscle_mass IS NOT NULL
                     AND {_is_out_of_range("muscle_mass_kg", MUSCLE_MASS_RANGE_KG)} THEN 'bad_muscle_mass'
                END""",
        ),
    )
    output_exprs = {"log_date": "day"} | {
        name: f"try_cast({name} AS {data_type})"
        for name, data_type in BODY_READINGS.items()
    }
    return validated.selectExpr(
        "entry_id",
        "athlete_id",
        *(
            f"{only_if('reason IS NULL', value)} AS {name}"
            for name, value in output_exprs.items()
        ),
        "entered_at AS logged_at",
        "reason",
        *(f"{field}_text" for field in RAW_INPUT_FIELDS),
    )


def merge_body_log_versions(*body_logs: DataFrame) -> DataFrame:
    """Merge body logs, ordered from oldest to newest schema version, into the latest schema.

    Deduplicates by athlete and day, keeping the entire row with the latest ``logged_at``. Ties are
    broken in favor of the newer schema version.
    """
    upgraded = [
        _upgrade_to_latest_schema(body_log, version)
        for version, body_log in enumerate(body_logs)
    ]
    latest_record = f"max(struct(logged_at, generation, {', '.join(BODY_READINGS)}))"
    return (
        reduce(DataFrame.unionByName, upgraded)
        .groupBy("athlete_id", "log_date")
        .agg(
            *aliased_columns(
                **{
                    name: f"{latest_record}.{name}"
                    for name in (*BODY_READINGS, "logged_at")
                }
            )
        )
    )


def daily_body_readings(body_log: DataFrame) -> DataFrame:
    """Select the readings keyed by athlete and ``calendar_date``, like the other daily DataFrames."""
    return body_log.selectExpr(
        "athlete_id", "log_date AS calendar_date", *BODY_READINGS
    )


def forward_fill_body(daily_df: DataFrame, body_log: DataFrame) -> DataFrame:
    """Add the athlete's latest weight, body fat and muscle mass to each active day.

    A log entry between active days adds a rest-day row, so that filling the calendar
    afterwards propagates the correct values to every date.
    """
    return forward_fill_readings(
        daily_df.join(daily_body_readings(body_log), list(ATHLETE_DAY_KEY), "full")
    )


def forward_fill_readings(daily_df: DataFrame) -> DataFrame:
    """Forward-fill each reading independently, so a weight-only entry does not reset the others.

    Rows with a null ``activity_count`` come only from the body log. They become rest days, or are
    dropped if they precede the athlete's first tracked day.
    """
    running_window = window_clause(
        ATHLETE_KEY, "calendar_date", FRAME_THROUGH_CURRENT_ROW
    )
    tracked_days = (
        daily_df.selectExpr(
            "*", f"count(activity_count) {running_window} > 0 AS is_tracked"
        )
        .filter("is_tracked")
        .drop("is_tracked")
    )
    filled_columns = {
        name: F.expr(f"last({name}) IGNORE NULLS {running_window}")
        for name in BODY_READINGS
    }
    return apply_rest_day_defaults(tracked_days, "activity_count IS NULL").withColumns(
        filled_columns
    )


def _is_out_of_range(value: str, bounds: tuple[int, int]) -> str:
    return f"({value} BETWEEN {bounds[0]} AND {bounds[1]}) IS NOT TRUE"


def _upgrade_to_latest_schema(body_log: DataFrame, version: int) -> DataFrame:
    """Cast a log to the latest schema. ``muscle_mass_pct`` always held kg, so it is only renamed."""
    renamed = body_log.withColumnRenamed("muscle_mass_pct", "muscle_mass_kg")
    return renamed.selectExpr(
        *(
            f"cast({name if name in renamed.columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in LAYOUTS["body_log_raw"].items()
        ),
        f"{version} AS generation",
    )
