"""Input table schemas, as ordered mappings from column name to Spark SQL type."""

from typing import NamedTuple

Layout = dict[str, str]


class ActivityField(NamedTuple):
    column: str
    member: str
    type: str


# Maps each activity column to its source field in the provider's JSON payload.
ACTIVITY_FIELDS = (
    ActivityField("activity_id", "id", "string"),
    ActivityField("athlete_id", "icu_athlete_id", "string"),
    ActivityField("name", "name", "string"),
    ActivityField("activity_type", "type", "string"),
    ActivityField("source", "source", "string"),
    ActivityField("trainer", "trainer", "boolean"),
    ActivityField("start_date_local", "start_date_local", "timestamp_ntz"),
    ActivityField("start_date_utc", "start_date", "timestamp"),
    ActivityField("moving_time_secs", "moving_time", "int"),
    ActivityField("elapsed_time_secs", "elapsed_time", "int"),
    ActivityField("training_load", "icu_training_load", "double"),
    ActivityField("ctl", "icu_ctl", "double"),
    ActivityField("atl", "icu_atl", "double"),
    ActivityField("trimp", "trimp", "double"),
    ActivityField("avg_heartrate", "average_heartrate", "double"),
    ActivityField("max_heartrate", "max_heartrate", "double"),
    ActivityField("efficiency_factor", "icu_efficiency_factor", "double"),
    ActivityField("decoupling", "decoupling", "double"),
    ActivityField("intensity", "icu_intensity", "double"),
    ActivityField("avg_watts", "icu_average_watts", "double"),
    ActivityField("weighted_avg_watts", "icu_weighted_avg_watts", "double"),
    ActivityField("ftp_at_activity", "icu_ftp", "double"),
    ActivityField("distance_m", "icu_distance", "double"),
    ActivityField("elevation_gain_m", "total_elevation_gain", "double"),
    ActivityField("avg_speed_mps", "average_speed", "double"),
    ActivityField("avg_cadence", "average_cadence", "double"),
    ActivityField("calories", "calories", "double"),
    ActivityField("avg_temp_c", "average_temp", "double"),
    ActivityField("min_temp_c", "min_temp", "double"),
    ActivityField("max_temp_c", "max_temp", "double"),
)

# Maps each weather column to its source array in the weather archive's response.
WEATHER_MEASURES = {
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "precipitation_mm": "precipitation_sum",
    "wind_speed_max_kmh": "wind_speed_10m_max",
}

BODY_READINGS: Layout = {
    "weight_kg": "decimal(5,2)",
    "body_fat_pct": "decimal(4,1)",
    "muscle_mass_kg": "decimal(5,2)",
}

LAYOUTS: dict[str, Layout] = {
    "activities_raw": {
        **{field.column: field.type for field in ACTIVITY_FIELDS},
        "raw_json": "string",
        "pulled_at": "timestamp",
    },
    "weather_raw": {
        "location_id": "bigint",
        "weather_date": "date",
        "latitude": "double",
        "longitude": "double",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
        "raw_json": "string",
        "pulled_at": "timestamp",
    },
    "body_log_raw": {
        "athlete_id": "string",
        "log_date": "date",
        **BODY_READINGS,
        "logged_at": "timestamp_ntz",
    },
    "body_log_v2": {
        "athlete_id": "string",
        "log_date": "date",
        "weight_kg": "decimal(5,2)",
        "body_fat_pct": "decimal(4,1)",
        "muscle_mass_pct": "decimal(4,1)",
        "logged_at": "timestamp_ntz",
    },
    "body_log_v1": {
        "athlete_id": "string",
        "log_date": "date",
        "weight_kg": "decimal(5,2)",
        "logged_at": "timestamp_ntz",
    },
    "activity_payloads": {
        "payload_id": "bigint",
        "polled_athlete_id": "string",
        "pulled_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "weather_payloads": {
        "payload_id": "bigint",
        "location_id": "bigint",
        "pulled_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "body_entries": {
        "entry_id": "bigint",
        "athlete_id": "string",
        "entered_at": "timestamp_ntz",
        "date_text": "string",
        "weight_text": "string",
        "body_fat_text": "string",
        "muscle_mass_text": "string",
    },
    "athletes": {"athlete_id": "string", "location_id": "bigint"},
    "targets": {
        "metric": "string",
        "period": "string",
        "target_min": "int",
        "target_max": "int",
    },
}


def schema_ddl(table_name: str) -> str:
    """Return an input table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in LAYOUTS[table_name].items()
    )
