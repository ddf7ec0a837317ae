"""Check one athlete's nine days against hand-computed values to catch errors shared by code and SQL."""

from datetime import date
from decimal import Decimal

import pytest

from formcurve.operators import rollups
from formcurve.operators.daily import MartInputs, build_daily_training
from formcurve.operators.goals import Band
from tests.support import make_activity, body_log, create_df, collect_rows

AS_OF = date(2025, 1, 6)

MEASURES = (
    "activity_type",
    "training_load",
    "ctl",
    "atl",
    "moving_time_secs",
    "avg_heartrate",
    "distance_m",
    "calories",
)
WORKOUTS = (
    ("x1", "2024-12-29T07:00", "Run", 30, 9, 12, 1800, 150, 5000, 200),
    ("x2", "2024-12-29T18:00", "VirtualRide", 40, 10, 14, 600, 130, None, 130),
    ("x3", "2024-12-31T08:00", "WeightTraining", 0, 99, 99, 1200, 100, None, 0),
    ("x4", "2025-01-02T06:00", "Ride", 84, 99, 99, 3240, 140, 20000, 500),
    ("x5", "2025-01-02T19:00", "Walk", None, 99, 99, 4680, None, 3000, 100),
    ("x6", "2025-01-08T07:00", "Run", 50, 99, 99, 1800, 150, 5000, 300),
)


@pytest.fixture(scope="module")
def inputs(spark):
    activities = [
        make_activity(activity_id, start, **dict(zip(MEASURES, values)))
        for activity_id, start, *values in WORKOUTS
    ]
    body_logs = [
        body_log("a", "2024-12-20", "81.0", "26.0", "55.0"),
        body_log("a", "2024-12-30", "80.0", "25.0"),
        body_log("a", "2025-01-03", "79.5", None, "56.0"),
    ]
    return MartInputs(
        activities=create_df(spark, "activities_raw", activities),
        weather=create_df(spark, "weather_raw", []),
        body_log=create_df(spark, "body_log_raw", body_logs),
        athletes=create_df(spark, "athletes", []),
        goals={
            ("exercise_calories", "day"): Band(275, 330),
            ("exercise_minutes", "day"): Band(30, 40),
            ("exercise_minutes", "week"): Band(75, 150),
        },
    )


def collect_columns(df, order_by):
    rows = collect_rows(df.orderBy(order_by))
    return {name: [row[name] for row in rows] for name in df.columns}


def approx_values(*values):
    return pytest.approx(values, abs=1e-6)


@pytest.fixture(scope="module")
def days(inputs):
    return collect_columns(build_daily_training(inputs, AS_OF), "calendar_date")


def test_series_are_seeded_from_last_activity_of_first_day(days):
    assert days["daily_training_load"] == [70, 0, 0, 0, 84, 0, 0, 0, 0]
    assert days["ctl"][:6] == approx_values(
        10, 9.761905, 9.529478, 9.302586, 11.081096, 10.817260
    )
    assert days["atl"][:6] == approx_values(
        14, 12, 10.285714, 8.816327, 19.556851, 16.763015
    )
    assert days["tsb"][:6] == approx_values(
        None, -4, -2.238095, -0.756236, 0.486260, -8.475755
    )


def test_distance_is_zero_on_rest_days_and_null_when_not_measured(days):
    assert days["activity_count"][:5] == [2, 0, 1, 0, 2]
    assert days["total_distance_km"][:5] == [5, 0, None, 0, 23]
    assert days["avg_heartrate_weighted"][:5] == [145, None, 100, None, 140]
    assert days["outdoor_activity_count"][:5] == [1, None, None, None, 1]


def test_body_metrics_forward_fill_independently_and_ignore_readings_before_first_day(
    days,
):
    assert days["weight_kg"] == [None, *[80] * 4, *[Decimal("79.5")] * 4]
    assert days["body_fat_pct"] == [None, *[25] * 8]
    assert days["muscle_mass_kg"] == [*[None] * 5, *[56] * 4]


def test_daily_target_upper_bound_is_inclusive(days):
    expected = [
        "within_target",
        *["below_target"] * 3,
        "above_target",
        *["below_target"] * 4,
    ]
    assert days["exercise_calorie_target_status"] == expected
    assert days["exercise_minutes_target_status"] == expected


def test_weekly_rollup_uses_rounded_hours_for_status_and_weights_heart_rate_by_day(
    inputs,
):
    weekly_df = rollups.build_weekly_training(
        build_daily_training(inputs, AS_OF), inputs.goals
    )
    weeks = collect_columns(weekly_df, "week_start")
    assert weeks["days_in_week"] == [1, 7, 1]
    assert weeks["active_day_rate"] == [1, 0.286, 0]
    assert weeks["active_days_missing_distance"] == [0, 1, 0]
    assert weeks["total_moving_time_hours"] == [0.7, 2.5, 0]
    assert weeks["avg_heartrate_weighted"] == approx_values(145, 134.736842, None)
    assert weeks["exercise_minutes_target_status"][1] == "within_target"
    assert weeks["exercise_calorie_target_min"] == [None] * 3


def test_yearly_rollup_forward_fills_start_weight_and_counts_future_activities(inputs):
    yearly_df = rollups.build_yearly_training(
        build_daily_training(inputs, AS_OF), inputs.activities
    )
    years = collect_columns(yearly_df, "year")
    assert years["days_tracked"] == [3, 6]
    assert years["total_moving_time_hours"] == [1.0, 2.2]
    assert years["start_weight_kg"] == [80, 80]
    assert years["end_weight_kg"] == [80, Decimal("79.5")]
    assert years["total_activities"] == [3, 3]
    assert years["total_training_load"] == [70, 134]
