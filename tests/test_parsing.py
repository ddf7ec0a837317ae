"""Edge-case tests for payload parsing. All payloads, including malformed ones, are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from formcurve.operators.body import validate_body_entries
from formcurve.operators.payloads import explode_weather_daily, parse_activities
from tests.awkward import make_weather_response
from tests.plain_loads import validate_entry
from tests.support import (
    assert_same_rows,
    create_df,
    payload,
    select_columns,
    collect_rows,
    settings,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def either_cast_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def parse(spark, *bodies):
    payloads_df = create_df(
        spark, "activity_payloads", (payload(*pair) for pair in enumerate(bodies))
    )
    parsed_rows = collect_rows(parse_activities(payloads_df, newest=date(2026, 10, 21)))
    return sorted(parsed_rows, key=lambda row: (row["payload_id"], row["position"]))


def test_response_body_must_be_single_json_array(spark):
    trailing_data_bodies = ["[] x", "[][]", "[],[]", "[]]"]
    invalid_bodies = [
        None,
        "",
        "{}",
        '"[]"',
        "[1,]",
        "[NaN]",
        "[{'id': 1}]",
        *trailing_data_bodies,
    ]
    rows = parse(spark, *invalid_bodies, " [ ]\n")
    assert [(row["position"], row["reason"]) for row in rows] == [
        (-1, "bad_body")
    ] * len(invalid_bodies)
    assert [row["raw_json"] for row in rows] == invalid_bodies


def test_each_element_gets_first_matching_reject_reason(spark):
    cases = [
        ({"id": 17, "name": "[draft]", "type": False, "calories": "1e2"}, None),
        ({"id": "a", "start_date_local": "2026-10-21T23:59:59"}, None),
        ({"id": "a", "start_date_local": "2000-01-01T00:00:00", "Calories": "x"}, None),
        ({"ID": "a"}, "missing_id"),
        ({"id": None, "calories": "x"}, "missing_id"),
        ('{"id": "a"}', "missing_id"),
        ([{"id": "a"}], "missing_id"),
        ({"id": "a", "name": ["x"]}, "bad_value"),
        ({"id": "a", "trainer": "true"}, "bad_value"),
        ({"id": "a", "trainer": 1}, "bad_value"),
        ({"id": "a", "calories": True}, "bad_value"),
        ({"id": "a", "calories": "NaN"}, "bad_value"),
        ({"id": "a", "moving_time": 1.5}, "bad_value"),
        ({"id": "a", "start_date": 1700000000}, "bad_value"),
        (
            {"id": "a", "moving_time": 2**31, "start_date_local": "1980-01-01T00:00"},
            "bad_value",
        ),
        ({"id": "a", "start_date_local": "1999-12-31T23:59:59"}, "out_of_range"),
    ]
    rows = parse(spark, json.dumps([element for element, _ in cases]))
    assert [(json.loads(row["raw_json"]), row["reason"]) for row in rows] == cases
    assert select_columns(
        rows[:1], ["activity_id", "name", "activity_type", "calories"]
    ) == [
        {
            "activity_id": "17",
            "name": "[draft]",
            "activity_type": "false",
            "calories": 100,
        }
    ]


def test_duplicate_json_key_uses_last_value(spark):
    (row,) = parse(spark, '[{"id": "a", "calories": 1, "calories": 2}]')
    assert (row["calories"], row["reason"]) == (2, None)


def test_pathological_elements_preserve_raw_json_and_do_not_affect_other_rows(spark):
    deeply_nested = "[" * 30_000 + "]" * 30_000
    cases = {
        '{"id": "a", "x": 12345678901234567890.5, "y": 1e400, "z": %s}'
        % ("9" * 5000): None,
        f'{{"id": "b", "x": {deeply_nested}, "{"n" * 60_000}": "\\ud800"}}': None,
        f'{{"id": "c", "name": {deeply_nested}}}': "bad_value",
        '{ "id" : "d" }': None,
    }
    rows = parse(
        spark,
        f"[{' , '.join(cases)}]",
        f"[{deeply_nested[:30_000]}1 2{deeply_nested[30_000:]}]",
        deeply_nested[:-1],
    )
    assert {row["raw_json"]: row["reason"] for row in rows[:-2]} == cases
    assert [row["reason"] for row in rows[-2:]] == ["bad_body"] * 2


def test_any_validation_error_rejects_entire_weather_response(spark):
    days = ["2026-10-01", "2026-10-02"]
    cases = {
        make_weather_response(days, None): [None, None],
        make_weather_response(days, 1, precipitation_sum=[0, -1e-7, "surplus"]): [
            None,
            None,
        ],
        make_weather_response([], 1): [],
        '{"daily": 3, ' + make_weather_response(days, 1)[1:]: [None, None],
        f'{{"x": {"[" * 1100}{"]" * 1100}, '
        + make_weather_response(days, 1)[1:]: [None, None],
        "[]": ["bad_body"],
        make_weather_response(days, 1) + "}": ["bad_body"],
        '{"daily": 3}': ["missing_array"],
        make_weather_response(days, 1, precipitation_sum=None): ["missing_array"],
        make_weather_response(days, 1, precipitation_sum="[1, 2]"): ["missing_array"],
        make_weather_response(days, 1, precipitation_sum=[1]): ["short_array"],
        make_weather_response(["2026-10-01", "2026-02-30"], 1): ["bad_date"],
        make_weather_response([None], 1): ["bad_date"],
        make_weather_response(days, "1"): ["bad_value"],
        make_weather_response(days, True): ["bad_value"],
        make_weather_response(days, [1]): ["bad_value"],
        make_weather_response(days, 1).replace("1.5", '"north"'): ["bad_value"],
    }
    payloads_df = create_df(
        spark, "weather_payloads", (payload(*pair) for pair in enumerate(cases))
    )
    rows = collect_rows(explode_weather_daily(payloads_df))
    reasons = [
        [row["reason"] for row in rows if row["payload_id"] == n]
        for n in range(len(cases))
    ]
    assert reasons == list(cases.values())


def test_body_measurements_are_validated_at_full_precision_before_rounding(spark):
    inputs_by_field = {
        "weight_text": [
            "30",
            "300",
            "29.999",
            "300.001",
            "70.005",
            f"70.004{'9' * 50}",
            "nan",
            "",
        ],
        "body_fat_text": [
            "0.4065",
            "0.255",
            "25.55",
            "1",
            "0.95",
            "0.9004",
            "0.0095",
            "0",
            "-1",
        ],
        "muscle_mass_text": ["10", "9.999", "1.5e2", "n/a", "\xa0"],
    }
    entries = [
        {
            "athlete_id": "a",
            "entered_at": datetime(2026, 9, 6, 0, 30),
            "weight_text": "80",
        }
        | {field: raw_value}
        for field, raw_values in inputs_by_field.items()
        for raw_value in raw_values
    ]
    entries = [entry | {"entry_id": entry_id} for entry_id, entry in enumerate(entries)]
    expected = list(map(validate_entry, entries))
    result_df = validate_body_entries(create_df(spark, "body_entries", entries))
    result_df = result_df.withColumnRenamed("reason", "reject_reason")
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert expected[len(inputs_by_field["weight_text"])]["body_fat_pct"] == Decimal(
        "40.7"
    )
