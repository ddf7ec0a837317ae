"""Compare table parsing and loading with a row-by-row reference implementation."""

import json
from collections import Counter
from datetime import date

import pytest

from formcurve.operators.payloads import parse_activities
from formcurve.queries import loads, quality, streams
from formcurve.schemas import ACTIVITY_FIELDS
from tests import plain_loads as plain
from tests.plain_loads import with_parsed_json
from tests.support import (
    assert_same_rows,
    group_rows,
    select_columns,
    settings,
    write_tables,
)


def assert_same_table(actual, expected):
    if "raw_json" in actual.columns:
        actual = with_parsed_json(actual)
        expected = with_parsed_json(expected)
    assert_same_rows(actual, expected)


def test_activity_payloads_split_into_accepted_and_rejected_rows(spark, tables):
    accepted_rows, rejected_rows = plain.parse_activities(
        tables.rows("activity_payloads")
    )
    assert_same_table(
        loads.parse_activity_payloads(spark, tables.folder), accepted_rows
    )
    assert_same_rows(
        loads.activity_payload_rejects(spark, tables.folder), rejected_rows
    )


def test_weather_arrays_explode_into_daily_rows(spark, tables):
    expected = plain.explode_weather(tables.rows("weather_payloads"))
    assert_same_table(loads.explode_weather_payloads(spark, tables.folder), expected)


def test_body_entries_are_validated(spark, tables):
    expected = map(
        plain.validate_entry,
        plain.deduplicate_by_key(tables.rows("body_entries"), "entry_id"),
    )
    assert_same_rows(loads.validate_body_entries(spark, tables.folder), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (loads.upsert_activities, "activities_raw"),
        (loads.upsert_weather, "weather_raw"),
        (loads.upsert_body_log, "body_log_raw"),
    ],
)
def test_dry_run_returns_merged_table(spark, tables, query, table):
    assert_same_table(
        query(spark, tables.folder), plain.load_expected_table(tables, table)
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (loads.ingest_activities, "activities_raw"),
        (loads.ingest_weather, "weather_raw"),
        (loads.log_body_measurements, "body_log_raw"),
        (streams.stream_activity_upsert, "activities_raw"),
        (streams.stream_weather_upsert, "weather_raw"),
        (streams.stream_body_log_upsert, "body_log_raw"),
    ],
)
def test_load_writes_merged_table(spark, job_tables, query, table):
    assert_same_table(
        query(spark, job_tables.folder), plain.load_expected_table(job_tables, table)
    )


def test_upsert_audit_reports_actions_and_changed_columns(spark, tables):
    accepted_rows, _ = plain.parse_activities(tables.rows("activity_payloads"))
    existing_by_id = {row["activity_id"]: row for row in tables.rows("activities_raw")}
    merged_by_id = {
        row["activity_id"]: row
        for row in plain.load_expected_table(tables, "activities_raw")
    }
    expected = []
    for activity_id, versions in group_rows(accepted_rows, "activity_id").items():
        before, after = existing_by_id.get(activity_id), merged_by_id[activity_id]
        changed_columns = [
            name
            for name, _, _ in ACTIVITY_FIELDS
            if before and before[name] != after[name]
        ]
        incoming_athlete_ids = {version["athlete_id"] for version in versions}
        expected.append(
            {
                "activity_id": activity_id,
                "versions": len(versions),
                "payloads": len({version["payload_id"] for version in versions}),
                "action": (
                    "updated"
                    if changed_columns
                    else "unchanged" if before else "inserted"
                ),
                "changed_columns": ",".join(changed_columns),
                "athlete_conflict": bool(
                    incoming_athlete_ids - {None, after["athlete_id"]}
                ),
            }
        )
    assert_same_rows(loads.activity_upsert_audit(spark, tables.folder), expected)


def test_diary_changes_match_snapshot_diff(spark, tables, tmp_path):
    updated_tables = write_tables(
        tmp_path, activities_raw=plain.load_expected_table(tables, "activities_raw")
    )
    before, after = (
        {tuple(row.items()) for row in snapshot.defined("activity_diary")}
        for snapshot in (tables, updated_tables)
    )
    expected = [
        {"change_type": change_type} | dict(row)
        for change_type, rows in (
            ("added", after - before),
            ("removed", before - after),
        )
        for row in rows
    ]
    assert_same_rows(loads.diary_snapshot_changes(spark, tables.folder), expected)


def test_quality_checks_report_duplicate_and_null_keys(spark, tables):
    accepted_rows, _ = plain.parse_activities(tables.rows("activity_payloads"))
    key_counts = Counter(
        (row["athlete_id"], row["activity_id"]) for row in accepted_rows
    )
    duplicate_keys = [
        {"athlete_id": athlete_id, "activity_id": activity_id, "row_count": count}
        for (athlete_id, activity_id), count in key_counts.items()
        if athlete_id is not None and count > 1
    ]
    null_key_rows = [row for row in accepted_rows if row["athlete_id"] is None]
    assert_same_rows(quality.check_unique(spark, tables.folder), duplicate_keys)
    assert_same_rows(
        quality.check_not_null(spark, tables.folder),
        select_columns(
            null_key_rows, ["payload_id", "position", "athlete_id", "activity_id"]
        ),
    )


def test_unmapped_json_fields_are_counted(spark, tables):
    mapped_fields = {field.member for field in ACTIVITY_FIELDS}
    unmapped_fields = [
        {"name": name, "value": json.dumps(value), "start": row["start_date_local"]}
        for row in tables.rows("activities_raw")
        if isinstance(document := plain.parse_strict_json(row["raw_json"]), dict)
        for name, value in document.items()
        if name not in mapped_fields
    ]
    expected = []
    for name, occurrences in group_rows(unmapped_fields, "name").items():
        dates = [
            occurrence["start"].date()
            for occurrence in occurrences
            if occurrence["start"]
        ]
        expected.append(
            {
                "field_name": name,
                "activity_count": len(occurrences),
                "non_null_count": sum(
                    occurrence["value"] != "null" for occurrence in occurrences
                ),
                "first_date": min(dates, default=None),
                "last_date": max(dates, default=None),
            }
        )
    assert_same_rows(quality.unmapped_json_fields(spark, tables.folder), expected)


def test_large_response_is_fully_parsed_across_multiple_partitions(spark):
    notes_expr = "repeat('x', if(n = 1, 21000000, 40000))"
    element_expr = f"""format_string('{{"id": %d, "notes": "%s"}}', n, {notes_expr})"""
    body_expr = f"concat('[', array_join(transform(sequence(id + 1, 2900), n -> {element_expr}), ','), ']')"
    response_df = spark.range(1).selectExpr(
        "id AS payload_id",
        "now() AS pulled_at",
        "200 AS http_status",
        f"{body_expr} AS body",
    )
    parsed_df = parse_activities(response_df, date.max).selectExpr(
        "int(activity_id) AS id",
        "reason",
        "len(raw_json) AS size",
        "spark_partition_id() AS task",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = parsed_df.collect()
    assert {row.id: row.reason for row in rows} == dict.fromkeys(range(1, 2901))
    assert sum(row.size for row in rows) > 2**27 and len({row.task for row in rows}) > 1
