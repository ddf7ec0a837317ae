"""Streaming job that incrementally updates the live training load series as activities arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formcurve.operators.days import with_calendar_date
from formcurve.operators.fitness import build_load_series
from formcurve.operators.incremental import (
    Restatement,
    find_earliest_changes,
    get_resume_date,
)
from formcurve.sources.files import staged
from formcurve.sources.table import Table
from formcurve.sources.warehouse import Warehouse
from formcurve.streaming.ledger import TrackedSnapshot, KeyedStateStore
from formcurve.streaming.runner import start

SERIES_TABLE = "live_load_series"
TRACKED_COLUMNS = ("athlete_id", "start_date_local", "training_load", "ctl", "atl")

DAY_BEFORE_LATEST_PULL_SQL = (
    "date_from_unix_date(int(floor(unix_seconds(max(pulled_at)) / 86400)) - 1)"
)


def stream_load_series(
    warehouse: Warehouse, max_date: date | None = None, every: str | None = None
) -> StreamingQuery:
    """Start a stream that writes a row per athlete as each day closes and applies late data.

    A day closes when an activity is pulled on a later UTC date, up to ``max_date`` (default:
    today). A late activity for a closed day restates that athlete's rows from that day onward.
    """
    state_store = _create_state_store(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        closed_through = batch_df.selectExpr(DAY_BEFORE_LATEST_PULL_SQL).first()[0]
        state_store.record(batch_df)
        if closed_through:
            update_series(
                warehouse,
                state_store.table,
                min(closed_through, max_date or date.today()),
            )

    return start(state_store.arrivals(), warehouse, SERIES_TABLE, process_batch, every)


def close_days(warehouse: Warehouse, end_date: date) -> None:
    """Close days with no new data through ``end_date``. Call only while the stream is stopped."""
    update_series(warehouse, _create_state_store(warehouse).table, end_date)


def update_series(warehouse: Warehouse, source: Table, end_date: date) -> None:
    """Sync the series with an activities table, extending it to ``end_date`` if that is later."""
    activities = TrackedSnapshot(source, TRACKED_COLUMNS)
    target = warehouse.table(SERIES_TABLE)
    prev_metadata = target.note
    prev_end_date = (
        date.fromisoformat(prev_metadata["through"]) if prev_metadata else end_date
    )
    end_date = max(end_date, prev_end_date)
    metadata = {
        "through": str(end_date),
        "source": activities.path,
        "version": activities.version,
    }
    if prev_metadata.get("source") != metadata["source"]:
        target.replace(build_load_series(activities.read(), end_date), metadata)
    elif prev_metadata != metadata:
        changes_df = with_calendar_date(
            activities.changes_since(prev_metadata["version"])
        )
        earliest_changes_df = find_earliest_changes(
            changes_df, stored_through=prev_end_date
        )
        with staged(warehouse.spark, earliest_changes_df) as affected_df:
            resume_date = get_resume_date(affected_df, prev_end_date)
            restatement = Restatement(
                target.read(since=resume_date), affected_df, prev_end_date, end_date
            )
            updates_df = restatement.series(activities.read(resume_date))
            target.upsert(updates_df, restatement.outdated_keys(), metadata)


def _create_state_store(warehouse: Warehouse) -> KeyedStateStore:
    return KeyedStateStore(warehouse, SERIES_TABLE, "activities_raw", TRACKED_COLUMNS)
