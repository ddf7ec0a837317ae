"""Streaming queries backfilled from the input folder. Each returns its table once caught up."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators.goals import collect_mart_goals
from formcurve.plans import ingest
from formcurve.plans.daily import MART_SOURCES, build_daily
from formcurve.queries.dates import DELIVERED_THROUGH, STORED_THROUGH
from formcurve.sources.inputs import scan_table, scan_targets
from formcurve.sources.warehouse import Warehouse
from formcurve.streaming import fitness, live, progress, rides
from formcurve.streaming.ingest import stream_daily_mart, stream_upsert
from formcurve.streaming.runner import replay


def stream_activity_upsert(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Upsert activities as provider payloads arrive."""
    return _run_stream_upsert(
        spark, folder, ingest.ACTIVITIES, as_of, arrival="pulled_at"
    )


def stream_weather_upsert(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Upsert weather as archive payloads arrive, including revisions to earlier days."""
    return _run_stream_upsert(spark, folder, ingest.WEATHER, as_of, arrival="pulled_at")


def stream_body_log_upsert(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Validate and upsert body measurements as athletes enter them."""
    return _run_stream_upsert(
        spark, folder, ingest.BODY_LOG, as_of, arrival="entered_at"
    )


def stream_daily_mart_refresh(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Update the stored activities and the daily mart with each micro-batch of payloads."""
    warehouse = Warehouse.scratch(spark, "daily-stream")
    warehouse.start_from(folder, *MART_SOURCES)
    build_daily(warehouse, as_of)
    history = _scan_history(spark, folder, "activity_payloads")
    replay(warehouse, history, lambda: stream_daily_mart(warehouse, as_of))
    return warehouse.table("daily").read()


def stream_fitness_fatigue(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Update each athlete's daily fitness, fatigue and form as activities arrive."""
    warehouse = Warehouse.scratch(spark, "fitness-stream")
    history = _scan_history(spark, folder, "activities_raw")
    replay(warehouse, history, lambda: fitness.stream_load_series(warehouse, as_of))
    fitness.close_days(warehouse, as_of)
    return warehouse.table(fitness.SERIES_TABLE).read()


def stream_weekly_target_progress(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Update each athlete's weekly calories, hours and goal statuses as activities arrive."""
    warehouse = Warehouse.scratch(spark, "progress-stream")
    goals = collect_mart_goals(scan_targets(spark, folder))
    history = _scan_history(spark, folder, "activities_raw")
    replay(
        warehouse,
        history,
        lambda: progress.stream_weekly_progress(warehouse, goals, as_of),
    )
    return warehouse.table(progress.PROGRESS_TABLE).read()


def stream_cycling_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join each ride with that day's weather as records arrive on both streams."""
    warehouse = Warehouse.scratch(spark, "ride-stream")
    athletes = scan_table(spark, folder, "athletes")
    history = _scan_history(spark, folder, "activities_raw", "weather_raw")
    replay(warehouse, history, lambda: rides.stream_ride_weather(warehouse, athletes))
    return warehouse.table(rides.RIDES_TABLE).read()


def stream_responses_to_live_tables(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Stream payloads through the stored tables into the live series, weekly and ride tables."""
    warehouse = Warehouse.scratch(spark, "live-stream")
    warehouse.start_from(folder, *live.LIVE_SOURCES)
    history = _scan_history(spark, folder, "activity_payloads", "weather_payloads")
    replay(warehouse, history, lambda: live.stream_live_tables(warehouse, as_of))
    return live.read_live_weeks(warehouse)


def _scan_history(
    spark: SparkSession, folder: str, *tables: str
) -> dict[str, DataFrame]:
    return {name: scan_table(spark, folder, name) for name in tables}


def _run_stream_upsert(
    spark: SparkSession, folder: str, feed: ingest.Feed, as_of: date, arrival: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, f"{feed.table}-stream")
    warehouse.start_from(folder, feed.table)
    history = _scan_history(spark, folder, feed.deliveries)
    replay(warehouse, history, lambda: stream_upsert(warehouse, feed, as_of), arrival)
    return feed.stored(warehouse)
