"""Tests for how often jobs scan their tables. All rows and responses are synthetic."""

import json
import uuid
from collections import Counter

import pytest
from formcurve.plans import ingest
from formcurve.plans.refresh import run_refresh
from formcurve.queries.dates import STORED_THROUGH
from formcurve.sources.table import Table
from formcurve.streaming.ledger import TrackedSnapshot
from tests.plain_loads import load_expected_tables
from tests.support import make_activity, create_df, payload


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the rows it reads from files."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def count_input_rows(action):
        job_group_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        action()
        context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(
            context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    yield count_input_rows
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def make_api_activity(activity_id, day, athlete_id, **fields):
    start_time = f"{day}T00:00:00"
    return {
        "id": activity_id,
        "icu_athlete_id": athlete_id,
        "start_date_local": start_time,
    } | fields


def load(warehouse, *activities):
    responses_df = create_df(
        warehouse.spark, "activity_payloads", [payload(1, json.dumps(activities))]
    )
    ingest.load_deliveries(warehouse, ingest.ACTIVITIES, responses_df, STORED_THROUGH)


def count_row_occurrences(df):
    return Counter(map(tuple, df.collect()))


def test_load_scans_table_once_and_change_tracking_avoids_rescan(
    spark, warehouse, rows_read
):
    table = warehouse.table("activities_raw")
    changes = []
    existing_rows = [
        make_activity(f"i{n}", "2026-10-01", f"a{n % 101}") for n in range(5000)
    ]
    table.replace(create_df(spark, "activities_raw", existing_rows))
    update = make_api_activity("i0", "2026-10-01", "a0", calories=300)

    def collect_changes():
        changes.extend(TrackedSnapshot(table, ("calories",)).changes_since(1).collect())

    assert 5000 <= rows_read(lambda: load(warehouse, update)) < 5500
    assert 0 < rows_read(collect_changes) < 500
    assert sorted(changes) == [("added", "i0", 300), ("removed", "i0", None)]
