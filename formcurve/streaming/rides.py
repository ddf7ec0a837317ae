"""Streaming join of rides with daily weather, regardless of which arrives first.

The weather archive lags by days and backfilled rides by months. A stream-stream outer join would
drop data that arrives after its watermark, so both sides are persisted as tables instead: a ride
is written immediately, then upserted when its weather arrives.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formcurve.functions.expressions import literal, is_in
from formcurve.operators.days import (
    ATHLETE_KEY,
    CYCLING_TYPES,
    OUTDOOR_RIDE,
    with_calendar_date,
)
from formcurve.operators.skew import salted_join, broadcast_or_salted_join
from formcurve.schemas import WEATHER_MEASURES
from formcurve.sources.files import staged
from formcurve.sources.table import Table
from formcurve.sources.warehouse import Warehouse
from formcurve.streaming.ledger import TrackedSnapshot, KeyedStateStore
from formcurve.streaming.runner import start_combined_stream

RIDES_TABLE = "ride_weather"
RIDE_COLUMNS = [
    "activity_id",
    "athlete_id",
    "activity_date",
    "went_outside",
    "location_id",
]
WEATHER_JOIN_KEYS = ["location_id", "activity_date"]
TRACKED_COLUMNS = {
    "activities_raw": ("athlete_id", "activity_type", "start_date_local"),
    "weather_raw": tuple(WEATHER_MEASURES),
}


def stream_ride_weather(
    warehouse: Warehouse, athletes_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per ride with the weather at its athlete's location, null until known."""
    state_stores = [
        KeyedStateStore(warehouse, RIDES_TABLE, *source_spec)
        for source_spec in TRACKED_COLUMNS.items()
    ]
    return start_combined_stream(
        [(store.arrivals(), store.record) for store in state_stores],
        warehouse,
        RIDES_TABLE,
        lambda: update_rides(
            warehouse, *(store.table for store in state_stores), athletes_df
        ),
        every,
    )


def update_rides(
    warehouse: Warehouse,
    activity_source: Table,
    weather_source: Table,
    athletes_df: DataFrame,
    athletes_version: int = 0,
) -> None:
    """Upsert new or updated rides, and existing rides whose weather has changed.

    Changing ``athletes_version`` triggers a full refresh, which reassigns every ride's location.
    """
    activities = TrackedSnapshot(activity_source, TRACKED_COLUMNS["activities_raw"])
    weather = TrackedSnapshot(weather_source, TRACKED_COLUMNS["weather_raw"])
    spark = warehouse.spark
    rides_table = warehouse.table(RIDES_TABLE)
    stored_metadata = rides_table.note
    dependencies = [activities.path, weather.path, athletes_version]
    metadata = {
        "basis": dependencies,
        "activities": activities.version,
        "weather": weather.version,
    }
    if stored_metadata.get("basis") != dependencies:
        rides_table.replace(
            join_ride_weather(
                _build_rides_with_locations(activities.read(), athletes_df),
                weather.read(),
            ),
            metadata,
        )
    elif stored_metadata != metadata:
        with (
            staged(
                spark, activities.changes_since(stored_metadata["activities"])
            ) as activity_changes_df,
            staged(
                spark,
                _prepare_weather_for_join(
                    weather.changes_since(stored_metadata["weather"])
                )[WEATHER_JOIN_KEYS],
            ) as weather_changes_df,
        ):
            stale_rides_df = rides_table.read(
                since=_get_min_activity_date(weather_changes_df)
            ).join(weather_changes_df, WEATHER_JOIN_KEYS, "left_semi")
            rides_df = _build_rides_with_locations(
                activity_changes_df.filter("change_type = 'added'"), athletes_df
            ).unionByName(
                stale_rides_df.join(activity_changes_df, rides_table.key, "left_anti")[
                    RIDE_COLUMNS
                ]
            )
            with staged(spark, rides_df) as staged_rides_df:
                rides_table.upsert(
                    join_ride_weather(
                        staged_rides_df,
                        weather.read(_get_min_activity_date(staged_rides_df)),
                    ),
                    activity_changes_df,
                    metadata,
                )


def join_ride_weather(rides_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add daily weather to rides. The join is salted, as rides can skew to one location and day."""
    joined_df = salted_join(
        rides_df,
        _prepare_weather_for_join(weather_df),
        WEATHER_JOIN_KEYS,
        "activity_id",
    )
    return joined_df.select(*RIDE_COLUMNS, *WEATHER_MEASURES)


def _build_rides_with_locations(
    activities_df: DataFrame, athletes_df: DataFrame
) -> DataFrame:
    rides_df = (
        with_calendar_date(activities_df)
        .filter(is_in("activity_type", CYCLING_TYPES))
        .selectExpr(
            "activity_id",
            "athlete_id",
            "calendar_date AS activity_date",
            f"activity_type = {literal(OUTDOOR_RIDE)} AS went_outside",
        )
    )
    locations_df = athletes_df.select("athlete_id", "location_id")
    return broadcast_or_salted_join(
        rides_df, locations_df, locations_df.count(), ATHLETE_KEY, "activity_id"
    )


def _prepare_weather_for_join(weather_df: DataFrame) -> DataFrame:
    return weather_df.selectExpr(
        "location_id", "weather_date AS activity_date", *WEATHER_MEASURES
    )


def _get_min_activity_date(df: DataFrame) -> date:
    return df.selectExpr("min(activity_date)").first()[0] or date.max
