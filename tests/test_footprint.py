"""Tests for the shuffle volume, output files and disk usage of jobs."""

import json
import re
import time
import uuid
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from formcurve.operators import sieve
from formcurve.operators.cleaning import activity_diary
from formcurve.plans import ingest
from formcurve.queries import loads, streams
from formcurve.queries.dates import STORED_THROUGH
from formcurve.session import overridden
from formcurve.sources.files import SHUFFLE_CLEANUP_SETTING
from formcurve.sources.inputs import scan_table
from formcurve.sources.warehouse import Warehouse
from formcurve.streaming.ledger import TrackedSnapshot
from tests.support import (
    make_activity,
    assert_same_rows,
    payload,
    settings,
    write_tables,
)


@pytest.fixture
def scratch(warehouse, monkeypatch):
    """Patch queries to use the test warehouse as their scratch warehouse."""
    monkeypatch.setattr(Warehouse, "scratch", lambda _spark, _label: warehouse)
    return warehouse


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs an action with auto-broadcast off and counts shuffled rows."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def count_shuffled_rows(action):
        job_group_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action()
        context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(
            context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    yield count_shuffled_rows
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture(scope="module")
def one_edit(tmp_path_factory):
    """Write tables with 5,000 activities and a response that sets calories on one of them."""
    existing_rows = [
        make_activity(f"i{n}", f"2026-10-{n % 14 + 1:02}", f"a{n % 101}")
        for n in range(5000)
    ]
    update = {
        "id": "i0",
        "icu_athlete_id": "a0",
        "start_date_local": "2026-10-01T00:00:00",
    }
    response = payload(1, json.dumps([update | {"calories": 300}]))
    input_dir = tmp_path_factory.mktemp("edit")
    return write_tables(
        input_dir, activities_raw=existing_rows, activity_payloads=[response]
    )


def load_responses(warehouse, tables):
    responses_df = scan_table(warehouse.spark, tables.folder, "activity_payloads")
    ingest.load_deliveries(warehouse, ingest.ACTIVITIES, responses_df, STORED_THROUGH)


def get_compression_codecs(directory):
    footers = map(pq.read_metadata, Path(directory).rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def create_calendar_df(spark, num_athletes=200, num_days=100):
    return spark.range(num_athletes * num_days).selectExpr(
        f"string(id DIV {num_days}) AS athlete_id",
        f"date_add(DATE '2026-05-01', int(id % {num_days})) AS calendar_date",
        "double(id) AS load",
    )


def test_table_write_cleans_up_shuffle_files(spark, warehouse):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    warehouse.store("daily", create_calendar_df(spark))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before


def test_overlapping_overrides_restore_config_after_last_exit(spark):
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(overridden(spark, SHUFFLE_CLEANUP_SETTING, "true"))
    first_stack.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    second_stack.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_bloom_filter_has_no_row_loss_or_false_negatives_even_if_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(2000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    keys_df = spark.range(50).selectExpr("int(nullif(id, 0)) AS key")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in sieve.split_by_bloom_filter(df, keys_df)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert all(row_id % 1000 >= 50 for row_id in unmatched_ids)


def test_upsert_does_not_shuffle_unchanged_rows(spark, warehouse, shuffled_rows):
    table = warehouse.table("daily")
    daily_df = create_calendar_df(spark)
    table.replace(daily_df)
    updates_df = daily_df.filter("athlete_id = '7'").selectExpr(
        "* EXCEPT (load)", "-1D AS load"
    )
    assert 0 < shuffled_rows(lambda: table.upsert(updates_df)) < 2000
    assert_same_rows(
        table.read(), daily_df.filter("athlete_id <> '7'").union(updates_df)
    )


def test_change_tracking_compares_only_candidate_rows(spark, warehouse, shuffled_rows):
    table = warehouse.table("daily")
    daily_df = create_calendar_df(spark)
    changes = []

    def collect_changes():
        changes_df = TrackedSnapshot(table, ("load",)).changes_since(1)
        changes[:] = sorted((row.change_type, row.load) for row in changes_df.collect())

    table.replace(daily_df)
    table.upsert(
        daily_df.filter("load = 5").selectExpr("* EXCEPT (load)", "-1D AS load")
    )
    table.upsert(daily_df.filter("load = 6"), withdrawn=daily_df.filter("load = 99"))
    assert 0 < shuffled_rows(collect_changes) < 2000
    assert changes == [("added", -1), ("removed", 5), ("removed", 99)]
    table.replace(daily_df.filter("load <> 1234"))
    collect_changes()
    assert changes == [("removed", 1234)]


def test_streaming_upsert_compresses_table_versions_with_zstd(spark, scratch, one_edit):
    stored_df = streams.stream_activity_upsert(spark, one_edit.folder)
    assert stored_df.selectExpr("count(*)", "sum(calories)").first() == (5000, 300)
    assert get_compression_codecs(scratch.path("tables")) == {"ZSTD"}


def test_initial_load_does_not_shuffle_input_table(
    spark, scratch, one_edit, shuffled_rows
):
    assert (
        0 < shuffled_rows(lambda: loads.ingest_activities(spark, one_edit.folder)) < 500
    )
    stored_df = ingest.ACTIVITIES.stored(scratch)
    assert stored_df.selectExpr("count(*)", "sum(calories)").first() == (5000, 300)


def test_upsert_compacts_fragmented_external_files(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("formcurve.sources.table.OPEN_FILES", 1)
    table = warehouse.table("daily")
    daily_df = create_calendar_df(spark, 10)
    source_path = str(tmp_path / "given")
    daily_df.repartition(8).write.parquet(source_path)
    table.adopt(source_path, "athlete_id string, calendar_date date, load double")
    table.upsert(daily_df.filter("load = 5"))
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), daily_df)


def test_snapshot_diff_does_not_shuffle_full_diary(spark, one_edit, shuffled_rows):
    def check_snapshot_diff():
        changes_df = loads.diary_snapshot_changes(spark, one_edit.folder)
        changes = sorted(changes_df["change_type", "activity_id", "calories"].collect())
        assert changes == [("added", "i0", 300), ("removed", "i0", None)]

    assert 0 < shuffled_rows(check_snapshot_diff) < 500


def test_dry_run_does_not_shuffle_stored_table(spark, one_edit, shuffled_rows):
    def check_merge():
        merged_df = loads.upsert_activities(spark, one_edit.folder)
        assert merged_df.selectExpr("count(*)", "sum(calories)").first() == (5000, 300)

    assert 0 < shuffled_rows(check_merge) < 500


def test_fitness_stream_compresses_landing_and_ledger_files_with_zstd(
    spark, scratch, one_edit
):
    series_df = streams.stream_fitness_fatigue(spark, one_edit.folder)
    assert_same_rows(series_df, one_edit.defined("fitness_fatigue_form"))
    assert (
        get_compression_codecs(scratch.path("landing"))
        == get_compression_codecs(scratch.path("ledgers"))
        == {"ZSTD"}
    )
