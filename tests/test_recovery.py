"""Tests for recovery from replays, interruptions and out-of-order input."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from formcurve.operators.goals import Band, collect_mart_goals
from formcurve.operators.rollups import build_weekly_training
from formcurve.plans import ingest
from formcurve.plans.refresh import run_refresh
from formcurve.queries.dates import STORED_THROUGH
from formcurve.sources.inputs import scan_table
from formcurve.streaming import fitness, progress, rides
from tests.stops import write_to_landing, run_with_interruptions
from tests.support import (
    make_activity,
    assert_same_rows,
    create_df,
    payload,
    parse_utc,
)


def get_dashboard_file_mtimes(warehouse):
    files = Path(warehouse.root, "dashboard").rglob("*.json")
    return {(path, path.stat().st_mtime_ns) for path in files}


def test_replayed_entry_does_not_overwrite_newer_entry_after_migration(
    spark, awkward, warehouse
):
    def ingest_entry(entry_id, weight):
        entry = {"entry_id": entry_id, "athlete_id": "x", "weight_text": weight}
        entry["entered_at"] = datetime(2026, 10, 1, entry_id)
        entries_df = create_df(spark, "body_entries", [entry])
        ingest.load_deliveries(warehouse, ingest.BODY_LOG, entries_df, STORED_THROUGH)

    ingest_entry(2, "80")
    ingest.migrate_body_logs(warehouse, awkward.folder)
    ingest_entry(1, "70")
    assert (
        ingest.BODY_LOG.stored(warehouse).filter("athlete_id = 'x'").first().weight_kg
        == 80
    )


def make_out_of_order_batches(tables):
    """Return two shuffled, overlapping activity batches, each with some stale record versions."""
    rows = tables.rows("activities_raw")
    random.Random(3).shuffle(rows)
    stale_rows = [
        row
        | {"athlete_id": "someone else", "activity_type": "Ride"}
        | {
            "start_date_local": datetime(2025, 1, 1),
            "pulled_at": row["pulled_at"] - timedelta(1),
        }
        for row in rows
    ]
    midpoint = len(rows) // 2
    return [*rows[:midpoint], *stale_rows[-5:]], [
        *rows[midpoint - 20 :],
        *stale_rows[:5],
    ]


def ingest_with_interruption(warehouse, tables, start_stream, table_name):
    first_batch, second_batch = make_out_of_order_batches(tables)
    write_to_landing(warehouse, "activities_raw", first_batch)
    start_stream().awaitTermination()
    write_to_landing(warehouse, "activities_raw", second_batch)
    run_with_interruptions(start_stream, table_name)


def test_series_stream_handles_out_of_order_updates_and_restart(awkward, warehouse):
    def start_stream():
        return fitness.stream_load_series(warehouse, STORED_THROUGH)

    ingest_with_interruption(warehouse, awkward, start_stream, fitness.SERIES_TABLE)
    series_df = warehouse.table(fitness.SERIES_TABLE).read()
    assert_same_rows(series_df, awkward.defined("fitness_fatigue_form"))


def test_future_pulled_at_does_not_extend_series_past_today(warehouse):
    today = date.today()
    activity = make_activity(
        "1", str(today - timedelta(days=2)), pulled_at=parse_utc("2099-01-01")
    )
    write_to_landing(warehouse, "activities_raw", [activity])
    fitness.stream_load_series(warehouse).awaitTermination()
    rows = warehouse.table(fitness.SERIES_TABLE).read().collect()
    assert today <= max(row.calendar_date for row in rows) <= date.today()


def test_updated_goals_apply_to_weeks_outside_current_batch(warehouse):
    for day, target_min in ((1, 100), (15, 900)):
        activity = make_activity(str(day), f"2026-09-{day:02}", calories=500)
        write_to_landing(warehouse, "activities_raw", [activity])
        goals = {("exercise_calories", "week"): Band(target_min)}
        progress.stream_weekly_progress(warehouse, goals).awaitTermination()
    weeks = warehouse.table(progress.PROGRESS_TABLE).read().collect()
    assert [week.exercise_calorie_target_status for week in weeks] == [
        "below_target"
    ] * 2


def test_progress_stream_handles_out_of_order_updates_and_restart(
    spark, awkward, warehouse
):
    goals = collect_mart_goals(scan_table(spark, awkward.folder, "targets"))

    def start_stream():
        return progress.stream_weekly_progress(warehouse, goals, STORED_THROUGH)

    ingest_with_interruption(warehouse, awkward, start_stream, progress.PROGRESS_TABLE)
    progress_df = warehouse.table(progress.PROGRESS_TABLE).read()
    assert_same_rows(progress_df, awkward.defined("stream_weekly_target_progress"))


def test_ride_stream_joins_early_and_late_arriving_weather(spark, awkward, warehouse):
    def start_stream():
        return rides.stream_ride_weather(
            warehouse, scan_table(spark, awkward.folder, "athletes")
        )

    weather_rows = awkward.rows("weather_raw")
    write_to_landing(warehouse, "weather_raw", weather_rows[::2])
    ingest_with_interruption(warehouse, awkward, start_stream, rides.RIDES_TABLE)
    write_to_landing(warehouse, "weather_raw", weather_rows[1::2])
    start_stream().awaitTermination()
    joined_df = warehouse.table(rides.RIDES_TABLE).read()
    assert_same_rows(joined_df, awkward.defined("stream_cycling_weather"))
