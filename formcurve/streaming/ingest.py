"""Streaming ingestion into the raw tables and the downstream daily mart.

No watermark is needed and late data is never dropped: the target table is the only state, and
the merge is order-independent.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formcurve.plans.daily import refresh_daily
from formcurve.plans.ingest import ACTIVITIES, Feed, load_deliveries
from formcurve.sources.warehouse import Warehouse
from formcurve.streaming.runner import read_landing_stream, start


def stream_upsert(
    warehouse: Warehouse,
    feed: Feed,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a feed's payloads as they land. ``as_of`` defaults to each batch's processing date."""

    def process_batch(batch_df: DataFrame) -> None:
        load_deliveries(warehouse, feed, batch_df, as_of or date.today())

    return start(
        read_landing_stream(warehouse, feed.deliveries),
        warehouse,
        feed.table,
        process_batch,
        every,
    )


def stream_daily_mart(
    warehouse: Warehouse, as_of: date | None = None, every: str | None = None
) -> StreamingQuery:
    """Ingest activity payloads as they land and refresh the daily mart for affected athletes."""

    def process_batch(batch_df: DataFrame) -> None:
        run_date = as_of or date.today()
        load_deliveries(warehouse, ACTIVITIES, batch_df, run_date)
        refresh_daily(warehouse, run_date)

    return start(
        read_landing_stream(warehouse, ACTIVITIES.deliveries),
        warehouse,
        "daily",
        process_batch,
        every,
    )
