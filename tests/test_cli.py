"""Tests for the CLI commands that load the warehouse incrementally."""

from datetime import date
from decimal import Decimal

import pytest

from formcurve import cli
from formcurve.plans.ingest import BODY_LOG, WEATHER
from formcurve.queries.catalog import all_queries
from formcurve.sources.inputs import scan_table
from formcurve.sources.landing import land
from formcurve.streaming.runner import get_landing_dir
from tests.awkward import make_weather_response
from tests.plain_loads import load_expected_table
from tests.support import assert_same_rows


@pytest.fixture
def run(warehouse):
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def test_log_body_overwrites_existing_row_and_quarantines_invalid_entry(run, warehouse):
    date_args = ("--date", "2026-10-03")
    assert run("log-body", "a", "80", "--body-fat", "0.25", *date_args) == 0
    assert run("log-body", "a", "79.5", "--muscle-mass", "55", *date_args) == 0
    assert run("log-body", "a", "8", *date_args) == 1
    (stored_row,) = BODY_LOG.stored(warehouse).drop("logged_at").collect()
    assert tuple(stored_row) == ("a", date(2026, 10, 3), Decimal("79.5"), None, 55)
    (rejected_row,) = BODY_LOG.quarantine(warehouse).read().collect()
    assert (rejected_row.weight_text, rejected_row.reason) == ("8", "bad_weight")


def test_load_responses_infers_weather_location_from_directory(
    run, warehouse, tmp_path
):
    response_path = tmp_path / "responses" / "7" / "october.json"
    response_path.parent.mkdir(parents=True)
    response_path.write_text(make_weather_response(["2026-10-01"], 12.5))
    assert run("load-responses", "weather", tmp_path / "responses") == 0
    (row,) = WEATHER.stored(warehouse).collect()
    assert (row.location_id, row.weather_date, row.temp_max_c) == (
        7,
        date(2026, 10, 1),
        12.5,
    )


def test_load_goals_reads_csv_file(run, warehouse, tmp_path):
    goal_file = tmp_path / "goals.csv"
    goal_file.write_text(
        "metric,period,target_min,target_max\r\nexercise_minutes,week,75,\r\n"
    )
    assert run("load-goals", goal_file) == 0
    assert warehouse.table("targets").read().collect() == [
        ("exercise_minutes", "week", 75, None)
    ]


def test_migrate_is_idempotent(run, warehouse, awkward):
    for _ in range(2):
        assert run("migrate", "--input", awkward.folder) == 0
        assert_same_rows(
            BODY_LOG.stored(warehouse), awkward.defined("migrate_body_log")
        )


def test_streaming_already_loaded_entries_leaves_rows_unchanged(
    run, warehouse, awkward
):
    assert run("load", "body", "--input", awkward.folder) == 0
    entries_df = scan_table(warehouse.spark, awkward.folder, "body_entries")
    land(entries_df, "body_entries", get_landing_dir(warehouse, "body_entries"))
    version = warehouse.table(BODY_LOG.table).version
    assert run("stream", "body") == 0
    assert warehouse.table(BODY_LOG.table).version == version + 1
    assert_same_rows(
        BODY_LOG.stored(warehouse), load_expected_table(awkward, BODY_LOG.table)
    )


def test_queries_command_lists_every_query_with_its_docstring(capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }
