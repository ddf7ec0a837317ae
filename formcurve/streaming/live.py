"""A single streaming query that ingests landed API responses and updates all three live tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formcurve.operators.goals import collect_mart_goals
from formcurve.operators.rollups import build_live_weeks
from formcurve.plans.ingest import ACTIVITIES, WEATHER, Feed, load_deliveries
from formcurve.session import run_concurrently
from formcurve.sources.warehouse import Warehouse
from formcurve.streaming.fitness import SERIES_TABLE, update_series
from formcurve.streaming.progress import PROGRESS_TABLE, update_progress
from formcurve.streaming.rides import RIDES_TABLE, update_rides
from formcurve.streaming.runner import read_landing_stream, start_combined_stream

LIVE_SOURCES = ("activities_raw", "weather_raw", "athletes", "targets")


def stream_live_tables(
    warehouse: Warehouse, as_of: date | None = None, every: str | None = None
) -> StreamingQuery:
    """Merge activity and weather responses as they land, then refresh the live tables.

    The live tables are first refreshed from existing data. ``as_of`` defaults to the current date.
    """

    def load_batch(feed: Feed, batch_df: DataFrame) -> None:
        load_deliveries(warehouse, feed, batch_df, as_of or date.today())

    def refresh_live_tables() -> None:
        update_live_tables(warehouse, as_of or date.today())

    refresh_live_tables()
    streams = [
        (read_landing_stream(warehouse, feed.deliveries), partial(load_batch, feed))
        for feed in (ACTIVITIES, WEATHER)
    ]
    return start_combined_stream(
        streams, warehouse, "live_tables", refresh_live_tables, every
    )


def update_live_tables(warehouse: Warehouse, as_of: date) -> None:
    """Sync series, weekly progress and rides with their source tables, however those were loaded.

    Each live table records its source versions, so a failure between writes loses no data.
    """
    warehouse.create_missing(*LIVE_SOURCES)
    activities, weather, athletes, targets = map(warehouse.table, LIVE_SOURCES)
    updates = (
        lambda: update_series(warehouse, activities, as_of),
        lambda: update_progress(
            warehouse, activities, collect_mart_goals(targets.read()), as_of
        ),
        lambda: update_rides(
            warehouse, activities, weather, athletes.read(), athletes.version
        ),
    )
    run_concurrently(warehouse.spark, lambda update: update(), updates)


def read_live_weeks(warehouse: Warehouse) -> DataFrame:
    """Return the three live tables combined by athlete and week."""
    table_names = (SERIES_TABLE, PROGRESS_TABLE, RIDES_TABLE)
    return build_live_weeks(*(warehouse.table(name).read() for name in table_names))
