"""Ingest raw batches into the activity, weather and body log tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from formcurve.operators import upsert
from formcurve.operators.body import (
    RAW_INPUT_FIELDS,
    merge_body_log_versions,
    validate_body_entries,
)
from formcurve.operators.changes import snapshot_changes
from formcurve.operators.payloads import (
    filter_accepted,
    explode_weather_daily,
    parse_activities,
    rejected,
)
from formcurve.session import run_concurrently
from formcurve.sources.files import staged
from formcurve.sources.inputs import scan_table
from formcurve.sources.landing import land, read_landed
from formcurve.sources.partitions import Partitioning
from formcurve.sources.table import Table
from formcurve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """Configuration for a source feed: parser, target table, merge rule and quarantine columns."""

    deliveries: str
    table: str
    parse: Callable[[DataFrame, date], DataFrame]
    rule: upsert.MergeRule
    reject_key: tuple[str, ...]
    reject_details: tuple[str, ...]

    def stored(self, warehouse: Warehouse) -> DataFrame:
        """Read the feed's target table without the internal rank columns."""
        return warehouse.table(self.table).read().drop(*upsert.RANK_COLUMNS)

    def quarantine(self, warehouse: Warehouse) -> Table:
        """Return the quarantine table, which is keyed to deduplicate redelivered records."""
        path = warehouse.path("quarantine", self.deliveries)
        return Table(
            warehouse.spark, path, Partitioning(self.reject_key, self.reject_key[0])
        )

    def keep_rejects(self, warehouse: Warehouse, parsed_df: DataFrame) -> None:
        """Upsert the rejected rows of a parsed batch into the quarantine table."""
        rejected_df = rejected(parsed_df).select(
            *self.reject_key, *self.reject_details, "reason"
        )
        self.quarantine(warehouse).upsert(rejected_df)


ACTIVITIES = Feed(
    deliveries="activity_payloads",
    table="activities_raw",
    parse=parse_activities,
    rule=upsert.ACTIVITY_RULE,
    reject_key=("payload_id", "position"),
    reject_details=("activity_id", "raw_json", "pulled_at"),
)
WEATHER = Feed(
    deliveries="weather_payloads",
    table="weather_raw",
    parse=lambda payloads, _as_of: explode_weather_daily(payloads),
    rule=upsert.WEATHER_RULE,
    reject_key=("payload_id",),
    reject_details=("location_id", "raw_json", "pulled_at"),
)
BODY_LOG = Feed(
    deliveries="body_entries",
    table="body_log_raw",
    parse=lambda entries, _as_of: validate_body_entries(entries),
    rule=upsert.BODY_LOG_RULE,
    reject_key=("entry_id",),
    reject_details=(
        "athlete_id",
        "logged_at",
        *(f"{field}_text" for field in RAW_INPUT_FIELDS),
    ),
)


class LoadCounts(NamedTuple):
    """Accepted row count and rejected row counts by reason."""

    accepted: int
    rejected: dict[str, int]


def merge_into(table: Table, batch_df: DataFrame, rule: upsert.MergeRule) -> None:
    """Merge a batch into a table, reading and rewriting only the affected partitions."""
    if table.exists:
        table.rewrite(
            batch_df, lambda target_df: upsert.merge_table(target_df, batch_df, rule)
        )
    else:
        table.replace(upsert.merge_batch_rows(batch_df.filter("false"), batch_df, rule))


def load_deliveries(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame, as_of: date
) -> LoadCounts:
    """Parse a batch, quarantine the rejected rows and merge the rest into the target table.

    Loading is idempotent and order-independent, so the same function handles batch runs, retries
    and streaming.
    """
    table = warehouse.table(feed.table)
    with staged(warehouse.spark, feed.parse(raw_df, as_of)) as parsed_df:
        steps = (
            lambda: dict(parsed_df.groupBy("reason").count().collect()),
            lambda: feed.keep_rejects(warehouse, parsed_df),
            lambda: merge_into(table, filter_accepted(parsed_df), feed.rule),
        )
        counts_by_reason, *_ = run_concurrently(
            warehouse.spark, lambda step: step(), steps
        )
    counts = LoadCounts(
        counts_by_reason.pop(None, 0), dict(sorted(counts_by_reason.items()))
    )
    log.info("%s: %d rows accepted, rejected: %s", feed.deliveries, *counts)
    return counts


def ingest(warehouse: Warehouse, feed: Feed, input_dir: str, as_of: date) -> LoadCounts:
    """Copy the feed's raw input to the warehouse landing zone and load it from there.

    The first run seeds the target from the table in ``input_dir``, if present, and writes the
    merged table in full. Later runs update the warehouse table incrementally.
    """
    spark = warehouse.spark
    landing_dir = warehouse.new_path("received", feed.deliveries)
    land(scan_table(spark, input_dir, feed.deliveries), feed.deliveries, landing_dir)
    warehouse.start_from(input_dir, feed.table)
    return load_deliveries(
        warehouse, feed, read_landed(spark, feed.deliveries, landing_dir), as_of
    )


def load_athletes(warehouse: Warehouse, input_dir: str) -> None:
    """Overwrite the athletes table with the input snapshot, skipping the write if unchanged."""
    table = warehouse.table("athletes")
    athletes = scan_table(warehouse.spark, input_dir, "athletes")
    if not table.exists or not snapshot_changes(table.read(), athletes).isEmpty():
        table.replace(athletes)


def migrate_body_logs(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Merge the legacy v1 and v2 body logs into the current table and return the result."""
    legacy_dfs = [
        scan_table(warehouse.spark, input_dir, f"body_log_v{version}")
        for version in (1, 2)
    ]
    warehouse.start_from(input_dir, BODY_LOG.table)
    table = warehouse.table(BODY_LOG.table)
    merged_df = merge_body_log_versions(*legacy_dfs, table.read())
    table.replace(upsert.inherit_ranks(merged_df, table.read(), BODY_LOG.rule))
    return BODY_LOG.stored(warehouse)
