"""Streaming updates of each athlete's weekly totals and goal statuses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formcurve.functions.expressions import literal
from formcurve.operators.days import ATHLETE_DAY_KEY, with_calendar_date
from formcurve.operators.goals import Goals, serialize_goals
from formcurve.operators.rollups import period_start_expr, build_weekly_progress
from formcurve.sources.files import staged
from formcurve.sources.table import Table
from formcurve.sources.warehouse import Warehouse
from formcurve.streaming.ledger import TrackedSnapshot, KeyedStateStore
from formcurve.streaming.runner import start

PROGRESS_TABLE = "weekly_progress"
TRACKED_COLUMNS = ("athlete_id", "start_date_local", "calories", "moving_time_secs")


def stream_weekly_progress(
    warehouse: Warehouse,
    goals: Goals,
    last_day: date = date.max,
    every: str | None = None,
) -> StreamingQuery:
    """Recompute the weeks affected by each micro-batch, excluding activities after ``last_day``."""
    state_store = KeyedStateStore(
        warehouse, PROGRESS_TABLE, "activities_raw", TRACKED_COLUMNS
    )

    def process_batch(batch_df: DataFrame) -> None:
        state_store.record(batch_df)
        update_progress(warehouse, state_store.table, goals, last_day)

    return start(
        state_store.arrivals(), warehouse, PROGRESS_TABLE, process_batch, every
    )


def update_progress(
    warehouse: Warehouse, source: Table, goals: Goals, last_day: date
) -> None:
    """Recompute the weeks whose activities changed or lie between the old and new ``last_day``.

    Changing the goals triggers a full refresh.
    """
    activities = TrackedSnapshot(source, TRACKED_COLUMNS)
    progress_table = warehouse.table(PROGRESS_TABLE)
    stored_metadata = progress_table.note
    dependencies = [activities.path, serialize_goals(goals)]
    metadata = {
        "basis": dependencies,
        "version": activities.version,
        "last_day": last_day.isoformat(),
    }
    if stored_metadata.get("basis") != dependencies:
        progress_table.replace(
            build_weekly_progress(activities.read(), goals, last_day), metadata
        )
    elif stored_metadata != metadata:
        changed_days_df = with_calendar_date(
            activities.changes_since(stored_metadata["version"])
        ).select(*ATHLETE_DAY_KEY)
        min_cutoff, max_cutoff = sorted(
            [date.fromisoformat(stored_metadata["last_day"]), last_day]
        )
        if min_cutoff < max_cutoff:
            cutoff_range_df = with_calendar_date(
                activities.read(min_cutoff), max_cutoff
            ).select(*ATHLETE_DAY_KEY)
            changed_days_df = changed_days_df.union(
                cutoff_range_df.filter(f"calendar_date > {literal(min_cutoff)}")
            )
        changed_weeks_df = changed_days_df.selectExpr(
            "athlete_id", f"{period_start_expr('week')} AS week_start"
        )
        with staged(warehouse.spark, changed_weeks_df.distinct()) as affected_keys_df:
            since = (
                affected_keys_df.selectExpr("min(week_start)").first()[0] or date.max
            )
            totals_df = build_weekly_progress(activities.read(since), goals, last_day)
            # Spark pushes this join below the aggregation when the affected keys can be broadcast.
            progress_table.upsert(
                totals_df.join(affected_keys_df, progress_table.key, "left_semi"),
                affected_keys_df,
                metadata,
            )
