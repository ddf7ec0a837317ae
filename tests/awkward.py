"""Small synthetic input tables that cover edge cases for the tests."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from formcurve.schemas import ACTIVITY_FIELDS, WEATHER_MEASURES
from tests.support import Row, make_activity, body_log, payload, parse_utc

SPORTS = (
    "Ride",
    "VirtualRide",
    "Run",
    "TrailRun",
    "Walk",
    "ride",
    "Run ",
    "Йога",
    None,
)
TITLES = ("Morning", "", 'say "a":null,\nthen \\ go', "[draft]", "朝のライド 🚴", None)


def build_edge_case_tables() -> dict[str, list[Row]]:
    rng = random.Random(7)
    activities = _make_activities(rng)
    return {
        "activities_raw": activities,
        "activity_payloads": _make_activity_payloads(activities),
        "weather_raw": _make_weather_rows(rng),
        "weather_payloads": _make_weather_payloads(),
        "body_entries": _make_body_entries(),
        "athletes": [
            {"athlete_id": athlete_id, "location_id": location_id}
            for athlete_id, location_id in dict(
                shared=1,
                veteran=1,
                regular=2,
                steady=3,
                unseeded=None,
                idle=4,
                novice=2,
            ).items()
        ],
        "targets": [
            dict(zip(("metric", "period", "target_min", "target_max"), target))
            for target in (
                ("exercise_calories", "day", 300, 450),
                ("exercise_calories", "week", 1200, None),
                ("exercise_minutes", "day", 30, 40),
                ("exercise_minutes", "day", 35, 60),
                ("exercise_minutes", "week", 120, 246),
                ("exercise_minutes", "month", None, 960),
                (' odd, "metric"\n', "week ", 1, 2),
                ("", "day", 1, 2),
                ("exercise_calories", None, 1, 2),
            )
        ],
        **_make_body_logs(rng),
    }


def _make_activities(rng: random.Random) -> list[Row]:
    def maybe_null_or_zero(value):
        return rng.choices([value, None, 0], [8, 2, 1])[0]

    def append_activity(athlete_id: str | None, start: str | None, **overrides) -> None:
        measures = {
            field.column: maybe_null_or_zero(round(rng.uniform(1, 180), 1))
            for field in ACTIVITY_FIELDS
            if field.type == "double"
        }
        details = {
            "name": rng.choice(TITLES),
            "activity_type": rng.choice(SPORTS),
            "source": rng.choice(("WATCH", "UPLOAD", None)),
            "trainer": rng.choice((True, False, None)),
            "moving_time_secs": maybe_null_or_zero(rng.randrange(1, 60) * 90),
            "calories": maybe_null_or_zero(rng.randrange(1, 6) * 150),
            "pulled_at": parse_utc(start or "2026-01-01")
            + timedelta(days=rng.choice((0, 1, 200))),
        }
        rows.append(
            make_activity(
                f"i{len(rows)}", start, athlete_id, **(measures | details | overrides)
            )
        )

    def random_start_time(first_date: str, num_days: int) -> str:
        offset = timedelta(
            days=rng.randrange(num_days), hours=rng.choice((0, 7, 7, 23))
        )
        return (datetime.fromisoformat(first_date) + offset).isoformat()

    rows: list[Row] = []
    for athlete_id, first_date, num_days, count in (
        ("shared", "2026-02-20", 40, 150),
        ("shared", "2026-08-20", 70, 60),
        ("regular", "2025-08-25", 140, 60),
        ("regular", "2026-02-27", 228, 90),
        ("unseeded", "2025-12-02", 150, 15),
    ):
        for _ in range(count):
            append_activity(athlete_id, random_start_time(first_date, num_days))
    append_activity("shared", "2025-12-30T08:00", ctl=30, atl=35)
    append_activity("regular", "2025-08-24T08:00", ctl=12, atl=9)
    append_activity("unseeded", "2025-12-01T08:00", ctl=None, atl=20)
    for day in (0, 3, 3240, 3242, 3243, 3244, 3250, 3300):
        append_activity(
            "veteran", str(date(2017, 1, 1) + timedelta(days=day)), ctl=40, atl=40
        )
    for day in range(1, 15):
        constant_metrics = dict(
            training_load=25, ctl=25, atl=25, efficiency_factor=1.1, elevation_gain_m=7
        )
        append_activity("steady", f"2026-10-{day:02}T06:00", **constant_metrics)
    append_activity("novice", "2026-10-14T23:59:59.999999", ctl=1, atl=2)
    append_activity("novice", "2026-10-14T23:59:59.999999", ctl=3, atl=4)
    append_activity("next_week", "2026-10-18T10:00", ctl=5, atl=6)
    append_activity("next_year", "2027-01-05T10:00")
    append_activity("regular", "2026-09-06T00:30")
    append_activity(None, "2026-03-03T10:00")
    append_activity("regular", None)
    append_activity("regular", None)
    raw_json_cases = (
        '{"feel": null, "ID": 1}',
        '{"feel": 3, "gear": {"a": 1}}',
        "[1]",
        '{"a": 1} x',
        "{",
    )
    for row, raw_json in zip(rows[-5:], raw_json_cases):
        row["raw_json"] = raw_json
    return rows


def to_api_activity(row: Row) -> dict:
    """Convert a stored activity row to the provider's API format."""
    api_fields = {field.member: row.get(field.column) for field in ACTIVITY_FIELDS}
    return json.loads(json.dumps(api_fields, default=datetime.isoformat))


def _make_activity_payloads(stored_rows: list[Row]) -> list[Row]:
    def get_earliest_api_record(athlete_id: str) -> dict:
        athlete_rows = [
            row
            for row in stored_rows
            if row["athlete_id"] == athlete_id and row["start_date_local"]
        ]
        return to_api_activity(
            min(athlete_rows, key=lambda row: row["start_date_local"])
        )

    def build_api_record(
        activity_id: str, athlete_id: str | None, start: str, **overrides
    ) -> dict:
        base_fields = {
            "id": activity_id,
            "icu_athlete_id": athlete_id,
            "start_date_local": start,
        }
        return (
            base_fields
            | {"icu_ctl": 8, "icu_atl": 9.5, "icu_training_load": "61"}
            | overrides
        )

    upserts = [
        to_api_activity(stored_rows[0]),
        to_api_activity(stored_rows[1])
        | {"name": "renamed", "icu_athlete_id": "thief"},
        to_api_activity(stored_rows[2]) | {"calories": None, "icu_training_load": 300},
        get_earliest_api_record("regular")
        | {"start_date_local": "2026-05-05T05:05:00"},
        get_earliest_api_record("next_week") | {"start_date_local": None},
        build_api_record(
            "n1",
            "unseeded",
            "2025-11-01T07:00:00+09:00",
            start_date="2025-11-01T07:00+09:00",
        ),
        build_api_record(
            "n2", "late_owner", "2026-10-19T07:00:00", gear={"id": [1, None]}
        ),
        build_api_record("n3", None, "2026-10-19T07:00:00"),
    ]
    rejects = [
        None,
        "i5",
        {"name": "no id"},
        build_api_record("b1", "regular", "2026-10-22T00:00:00"),
        build_api_record("b2", "regular", "2026-10-01T00:00:00", moving_time="n/a"),
        build_api_record("n4", "newcomer", "2026-10-16T00:00:00"),
        build_api_record("n4", "newcomer", "2026-10-17T00:00:00"),
    ]
    earlier_records = [build_api_record("n2", "first_owner", "2026-10-16T07:00:00")]
    return [
        payload(1, json.dumps(upserts), "2026-10-19"),
        payload(1, json.dumps(upserts), "2026-10-19"),
        payload(2, json.dumps(rejects, indent=2), "2026-10-21"),
        payload(3, json.dumps(earlier_records), "2026-10-16"),
        payload(4, json.dumps(earlier_records), "2026-10-15", http_status=500),
        payload(5, json.dumps(upserts)[:-1], "2026-10-17"),
        payload(6, None, "2026-10-18", http_status=None),
        payload(7, "[]", "2026-10-20"),
    ]


def _make_weather_rows(rng: random.Random) -> list[Row]:
    return [
        {
            "location_id": location_id,
            "weather_date": date(2026, 10, 14) - timedelta(days=days_ago),
            "latitude": None if days_ago == 1 else 50.5,
            "temp_max_c": rng.choice((None, *range(-4, 30))),
            "temp_min_c": 2.05 if location_id == 3 else round(rng.uniform(-9, 9), 1),
            "precipitation_mm": (
                0 if location_id == 3 else rng.choice((0, 0, 0, 0.1, 7.25, None))
            ),
            "wind_speed_max_kmh": rng.randrange(40),
            "raw_json": "{}",
            "pulled_at": parse_utc("2026-10-14")
            - timedelta(days=rng.choice((days_ago, 0))),
        }
        for location_id in (1, 2, 3)
        for days_ago in range(400)
        if rng.random() < 0.9 or days_ago < 3
    ]


def make_weather_response(days: list, value, **overrides) -> str:
    """Build a JSON weather response with the same value for every measure and day."""
    daily = {"time": days} | {
        name: [value] * len(days) for name in WEATHER_MEASURES.values()
    }
    return json.dumps({"latitude": 1.5, "longitude": -2, "daily": daily | overrides})


def _make_weather_payloads() -> list[Row]:
    days = ["2026-03-01", "2026-10-13", "2026-10-14", "2026-10-15", "2026-10-15"]
    return [
        payload(1, make_weather_response(days, 11.5), "2026-10-19"),
        payload(1, make_weather_response(days, 11.5), "2026-10-19"),
        payload(2, make_weather_response(days[2:], None), "2026-10-21"),
        payload(3, make_weather_response(days, 3).replace("1.5", "7.25"), "2026-10-16"),
        payload(4, make_weather_response(days, 9), "2026-10-17", location_id=3),
        payload(5, make_weather_response(days, "n/a"), "2026-10-18", location_id=2),
    ]


def _make_body_logs(rng: random.Random) -> dict[str, list[Row]]:
    days = sorted(
        {date(2025, 8, 1) + timedelta(days=rng.randrange(450)) for _ in range(40)}
    )
    current_rows = [
        body_log(
            athlete_id,
            str(day),
            f"{rng.uniform(60, 90):.2f}",
            rng.choice((None, "20.5", "21.0")),
            rng.choice((None, None, "55.25")),
        )
        for athlete_id in ("regular", "shared", "steady", "idle")
        for day in days
    ]
    legacy_rows = [
        row
        | {
            "weight_kg": Decimal(50),
            "logged_at": row["logged_at"] + timedelta(days=offset_days),
        }
        for row, offset_days in zip(current_rows, (-1, 0, 1, 1))
    ]
    return {
        "body_log_raw": current_rows,
        "body_log_v2": [
            row | {"muscle_mass_pct": Decimal("44.4")} for row in legacy_rows[:3]
        ],
        "body_log_v1": [*legacy_rows[2:], body_log("gone", "2020-01-01", "500")],
    }


def _make_body_entries() -> list[Row]:
    fields = (
        "athlete_id",
        "date_text",
        "weight_text",
        "body_fat_text",
        "muscle_mass_text",
    )
    raw_inputs = (
        ("steady", "2026-10-03", "70", "0.255", "50"),
        ("steady", " 2026-10-03\xa0", "71.005", "", None),
        ("veteran", "", "8.05e1", "30", "40"),
        ("regular", "2020-01-01", "80", "20", "50"),
        ("regular", "2026-02-30", "80", "20", "50"),
        ("regular", "2026-10-01", "80", "95", "50"),
        (None, "2026-10-01", "80", "20", "50"),
    )
    entries = [
        dict(
            zip(fields, values),
            entry_id=index,
            entered_at=datetime(2026, 10, 15 + index, 9),
        )
        for index, values in enumerate(raw_inputs)
    ]
    return [*entries, entries[0], entries[4]]
