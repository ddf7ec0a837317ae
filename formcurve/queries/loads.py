"""Queries that parse deliveries and ingest them into the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators import body, payloads, upsert, weather
from formcurve.operators.changes import snapshot_changes
from formcurve.operators.cleaning import activity_diary
from formcurve.plans import ingest
from formcurve.plans.targets import load_targets
from formcurve.queries.dates import DELIVERED_THROUGH
from formcurve.schemas import LAYOUTS
from formcurve.sources.files import materialize
from formcurve.sources.inputs import scan_activities, scan_table
from formcurve.sources.targets import read_targets, write_targets
from formcurve.sources.warehouse import Warehouse

# Key used to validate incoming activities before they are merged.
DELIVERED_KEY = ("athlete_id", "activity_id")


def parse_activity_payloads(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Parse valid records from the activity payloads into typed rows, keeping their raw JSON."""
    deliveries = scan_table(spark, folder, "activity_payloads")
    return payloads.filter_accepted(payloads.parse_activities(deliveries, as_of))


def activity_payload_rejects(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Quarantine invalid activity payloads and records, and return the rejection reasons."""
    warehouse = Warehouse.scratch(spark, "rejects")
    feed = ingest.ACTIVITIES
    feed.keep_rejects(
        warehouse, feed.parse(scan_table(spark, folder, feed.deliveries), as_of)
    )
    return (
        feed.quarantine(warehouse)
        .read()
        .select(*feed.reject_key, "activity_id", "reason")
    )


def explode_weather_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid weather payload into one typed row per day."""
    deliveries = scan_table(spark, folder, "weather_payloads")
    return payloads.filter_accepted(payloads.explode_weather_daily(deliveries))


def validate_body_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manual body log entry with its date and readings, or its rejection reason."""
    entries = body.validate_body_entries(scan_table(spark, folder, "body_entries"))
    return entries.selectExpr(
        "entry_id", *LAYOUTS["body_log_raw"], "reason AS reject_reason"
    )


def upsert_activities(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Dry-run the activity upsert, returning the result without modifying any table."""
    updates = materialize(spark, parse_activity_payloads(spark, folder, as_of))
    return upsert.upsert_activities(scan_activities(spark, folder), updates)


def upsert_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the weather upsert."""
    updates = materialize(spark, explode_weather_payloads(spark, folder))
    return upsert.upsert_weather(scan_table(spark, folder, "weather_raw"), updates)


def upsert_body_log(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the body log upsert."""
    entries = body.validate_body_entries(scan_table(spark, folder, "body_entries"))
    existing = scan_table(spark, folder, "body_log_raw")
    return upsert.upsert_body_log(
        existing, materialize(spark, payloads.filter_accepted(entries))
    )


def ingest_activities(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Ingest activity payloads, inserting new activities and overwriting edited ones."""
    return _ingest(spark, folder, ingest.ACTIVITIES, as_of)


def ingest_weather(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Ingest weather payloads, inserting new days and overwriting revised measurements."""
    return _ingest(spark, folder, ingest.WEATHER, as_of)


def log_body_measurements(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Ingest manual body log entries. Each day's latest valid entry replaces the whole row."""
    return _ingest(spark, folder, ingest.BODY_LOG, as_of)


def migrate_body_log(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate body logs from three schema versions into one table with the latest schema."""
    return ingest.migrate_body_logs(Warehouse.scratch(spark, "body-log"), folder)


def load_target_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Export the targets to an editable CSV file and load it into the target band table."""
    warehouse = Warehouse.scratch(spark, "targets")
    targets_path = warehouse.new_path("received", "targets")
    write_targets(scan_table(spark, folder, "targets"), targets_path)
    return load_targets(warehouse, read_targets(spark, targets_path))


def weather_request_ranges(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Return the date range to request from the weather archive for each location."""
    athletes = scan_table(spark, folder, "athletes")
    return weather.get_weather_date_ranges(
        scan_activities(spark, folder), athletes, as_of
    )


def weather_coverage_gaps(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Find date ranges where required weather data is missing or incomplete."""
    ranges = weather_request_ranges(spark, folder, as_of)
    return weather.find_coverage_gaps(ranges, scan_table(spark, folder, "weather_raw"))


def activity_upsert_audit(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Count deliveries of each incoming activity and classify it as new, edited or unchanged."""
    updates = parse_activity_payloads(spark, folder, as_of)
    return upsert.audit_activity_upsert(scan_activities(spark, folder), updates)


def diary_snapshot_changes(
    spark: SparkSession, folder: str, as_of: date = DELIVERED_THROUGH
) -> DataFrame:
    """Return the diary rows added and removed by ingesting the activity payloads."""
    warehouse = Warehouse.scratch(spark, "diary")
    feed = ingest.ACTIVITIES
    warehouse.start_from(folder, feed.table)
    table = warehouse.table(feed.table)
    base_version = table.version
    ingest.load_deliveries(
        warehouse, feed, scan_table(spark, folder, feed.deliveries), as_of
    )
    return snapshot_changes(*map(activity_diary, table.changed_since(base_version)))


def _ingest(
    spark: SparkSession, folder: str, feed: ingest.Feed, as_of: date
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, feed.table)
    ingest.ingest(warehouse, feed, folder, as_of)
    return feed.stored(warehouse)
