"""Property tests for invariants that must hold for any input."""

from datetime import date, timedelta
from statistics import fmean

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from formcurve.operators import upsert
from formcurve.operators.fitness import TimeConstants, build_load_series
from formcurve.operators.forecasts import holdout_start
from formcurve.plans import learning
from tests.plain_loads import upsert_rows
from tests.support import (
    make_activity,
    assert_same_rows,
    create_df,
    group_rows,
    select_columns,
    collect_rows,
    parse_utc,
)

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)

FIRST_DAY = date(1900, 1, 1)

histories = st.lists(
    st.tuples(st.sampled_from([1, 1, 2, 30, 719, 721, 3243]), st.floats(0, 500)),
    min_size=3,
    max_size=12,
)


@fast_settings
@given(histories, st.sampled_from([(42, 7), (60, 2), (1.5, 365)]))
@example([(46_000, 50.0), (1, 20.0)], (42, 7))
def test_window_sums_match_daily_recurrence(spark, history, constants):
    load_by_date, day = {FIRST_DAY: 10.0}, FIRST_DAY
    for gap_days, load in history:
        day += timedelta(days=gap_days)
        load_by_date[day] = load
    activities = [
        make_activity(str(day), str(day), training_load=load, ctl=50, atl=20)
        for day, load in load_by_date.items()
    ]
    expected, ctl, atl, tsb = [], 50.0, 20.0, None
    as_of = day + timedelta(days=3)
    for offset in range((as_of - FIRST_DAY).days + 1):
        day = FIRST_DAY + timedelta(days=offset)
        load = load_by_date.get(day, 0.0)
        if offset:
            tsb = ctl - atl
            ctl = ctl + (load - ctl) / constants[0]
            atl = atl + (load - atl) / constants[1]
        metrics = {"daily_training_load": load, "ctl": ctl, "atl": atl, "tsb": tsb}
        expected.append({"athlete_id": "a", "calendar_date": day} | metrics)
    series_df = build_load_series(
        create_df(spark, "activities_raw", activities), as_of, TimeConstants(*constants)
    )
    assert_same_rows(series_df, expected)


def test_one_day_time_constant_raises_value_error(spark):
    with pytest.raises(ValueError, match="greater than 1"):
        build_load_series(
            create_df(spark, "activities_raw", []), FIRST_DAY, TimeConstants(atl=1)
        )


@fast_settings
@given(
    st.lists(
        st.lists(st.integers(0, 8), min_size=1, max_size=4), min_size=2, max_size=3
    )
)
def test_merge_is_invariant_to_order_batching_and_duplicates(spark, batches):
    rule = upsert.ACTIVITY_RULE
    existing_rows = [
        make_activity("i0", None, None, calories=1),
        make_activity("untouched", None),
    ]
    versions = [
        make_activity(
            f"i{n % 3}", None, f"owner {n}", calories=n % 2 or None, moving_time_secs=n
        )
        | {"pulled_at": parse_utc(f"2026-10-{10 + n % 2}"), "payload_id": n}
        for n in range(9)
    ]
    target_df = create_df(spark, "activities_raw", existing_rows)
    for indices in batches:
        batch_rows = [versions[n] for n in indices]
        batch_df = create_df(spark, "activities_raw", batch_rows).selectExpr(
            "*", "bigint(moving_time_secs) AS payload_id", "0 AS position"
        )
        merged_df = upsert.merge_table(target_df, batch_df, rule)
        target_df = spark.createDataFrame(merged_df.toArrow(), merged_df.schema)

    null_row = dict.fromkeys(rule.columns)
    incoming_rows = [null_row | versions[n] for indices in batches for n in indices]
    order_by = ["pulled_at", "payload_id"]
    existing_rows = [null_row | row for row in existing_rows]
    expected = upsert_rows(
        "activities_raw", existing_rows, incoming_rows, rule.key, order_by, rule.frozen
    )
    assert_same_rows(target_df.drop(*upsert.RANK_COLUMNS), expected)


def make_recurring_activities(day_offsets, base_load):
    start_date = date(2026, 5, 1)
    return [
        make_activity(
            f"{athlete_id}{n}",
            str(start_date + timedelta(n)),
            athlete_id,
            training_load=base_load + n % 5,
        )
        for athlete_id, weekdays in (("a", (0, 3)), ("b", (1, 2, 5)))
        for n in day_offsets
        if n % 7 in weekdays and n % 11
    ]


FORECASTERS = [
    (learning.forecast_load, "predicted_load"),
    (learning.forecast_active_days, "probability"),
]


@pytest.mark.parametrize(("forecast", "column"), FORECASTERS)
def test_model_forecast_does_not_leak_same_day_or_future_data(
    spark, warehouse, forecast, column
):
    as_of, cutoff_offset = date(2026, 10, 14), 120
    cutoff_date = date(2026, 5, 1) + timedelta(days=cutoff_offset)
    assert holdout_start(as_of) < cutoff_date

    def collect_forecasts(activities):
        forecast_df = forecast(
            warehouse, create_df(spark, "activities_raw", activities), as_of
        )
        rows = collect_rows(
            forecast_df.filter(forecast_df.calendar_date <= cutoff_date)
        )
        return select_columns(rows, ["athlete_id", "calendar_date", column])

    modified_activities = make_recurring_activities(range(cutoff_offset), 40) + [
        make_activity("x", str(cutoff_date), training_load=900)
    ]
    assert_same_rows(
        collect_forecasts(modified_activities),
        collect_forecasts(make_recurring_activities(range(160), 40)),
        tolerance=1e-6,
    )


@pytest.mark.parametrize(("forecast", "column"), FORECASTERS)
@pytest.mark.parametrize(
    "tracked_days", [10, 91], ids=["no training day", "one training day"]
)
def test_forecast_handles_short_history(
    spark, warehouse, forecast, column, tracked_days
):
    activities_df = create_df(
        spark, "activities_raw", [make_activity("x", "2026-05-01", training_load=50)]
    )
    as_of = date(2026, 5, 1) + timedelta(days=tracked_days - 1)
    predictions = [
        row[column] for row in collect_rows(forecast(warehouse, activities_df, as_of))
    ]
    assert len(predictions) == min(tracked_days, 90)
    assert all(0 <= prediction <= 50 for prediction in predictions)


def test_stored_scores_match_metrics_recomputed_from_forecasts(spark, warehouse):
    activities_df = create_df(
        spark, "activities_raw", make_recurring_activities(range(160), 40)
    )
    as_of = date(2026, 10, 1)
    forecast_rows = collect_rows(
        learning.forecast_load(warehouse, activities_df, as_of)
    )
    rmse_per_athlete = [
        fmean(
            (row["predicted_load"] - row["daily_training_load"]) ** 2
            for row in athlete_rows
        )
        ** 0.5
        for athlete_rows in group_rows(forecast_rows, "athlete_id").values()
    ]
    (scores,) = warehouse.table("load_forecast_scores").read().collect()
    assert scores.model_rmse == pytest.approx(fmean(rmse_per_athlete))

    forecast_rows = collect_rows(
        learning.forecast_active_days(warehouse, activities_df, as_of)
    )
    brier_score = fmean(
        (row["probability"] - row["is_active_day"]) ** 2 for row in forecast_rows
    )
    accuracy = fmean(
        row["predicted_active"] == row["is_active_day"] for row in forecast_rows
    )
    (scores,) = warehouse.table("active_day_forecast_scores").read().collect()
    assert (scores.model_brier, scores.accuracy) == pytest.approx(
        (brier_score, accuracy)
    )
