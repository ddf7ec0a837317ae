"""Check approximate aggregates against exact values and model forecasts against holdout data."""

import math
from datetime import timedelta
from statistics import fmean

import pytest

from formcurve.operators.forecasts import holdout_start
from formcurve.queries import forecasts, overview
from formcurve.queries.dates import STORED_THROUGH
from tests.support import assert_same_rows, group_rows, select_columns, collect_rows


def assert_near_quantile(estimate, quantile, values):
    count_below = sum(value < estimate - 1e-9 for value in values)
    count_at_or_below = sum(value <= estimate + 1e-9 for value in values)
    assert count_below <= (quantile + 0.01) * len(values) + 1
    assert count_at_or_below >= (quantile - 0.01) * len(values) - 1


def test_quartiles_per_sport_are_within_one_percent_rank_error(spark, tables):
    values_by_group = {
        (sport, metric): values
        for sport, rows in group_rows(
            tables.defined("activity_diary"), "activity_type"
        ).items()
        for metric in overview.PROFILED_METRICS
        if sport is not None
        if (values := [row[metric] for row in rows if row[metric] is not None])
    }
    result = collect_rows(overview.approx_metric_quartiles(spark, tables.folder))
    assert len(result) == len(values_by_group)
    for row in result:
        values = values_by_group[row["activity_type"], row["metric"]]
        summary = [row[name] for name in ("n", "mean_value", "min_value", "max_value")]
        assert summary == pytest.approx(
            [len(values), fmean(values), min(values), max(values)]
        )
        for percentile in (25, 50, 75):
            assert_near_quantile(row[f"p{percentile}"], percentile / 100, values)


def test_fitness_percentiles_are_within_one_percent_rank_error(spark, tables):
    rows_with_ctl = [
        row for row in tables.defined("fitness_fatigue_form") if row["ctl"] is not None
    ]
    rows_by_date = group_rows(rows_with_ctl, "calendar_date")
    result = collect_rows(overview.approx_fitness_percentiles(spark, tables.folder))
    assert len(result) == len(rows_by_date)
    for row in result:
        values = [day["ctl"] for day in rows_by_date[row["calendar_date"]]]
        assert (row["n"], row["mean_ctl"]) == pytest.approx(
            (len(values), fmean(values))
        )
        for percentile in (10, 50, 90):
            assert_near_quantile(row[f"ctl_p{percentile}"], percentile / 100, values)


def test_active_athletes_are_estimated_within_five_percent(spark, tables):
    daily_rows = [
        row | {"period": period, "start": start}
        for row in tables.defined("daily_load")
        for period, start in {
            "week": row["calendar_date"]
            - timedelta(days=row["calendar_date"].weekday()),
            "month": row["calendar_date"].replace(day=1),
            "year": row["calendar_date"].replace(month=1, day=1),
        }.items()
    ]
    rows_by_period = group_rows(daily_rows, "period", "start")
    result = collect_rows(overview.approx_active_athletes(spark, tables.folder))
    assert len(result) == len(rows_by_period)
    for row in result:
        period_rows = rows_by_period[row["period"], row["period_start"]]
        assert row["activity_count"] == sum(
            day["activity_count"] for day in period_rows
        )
        assert row["active_athletes"] == pytest.approx(
            len(group_rows(period_rows, "athlete_id")), rel=0.05
        )


@pytest.fixture(scope="module")
def many_athletes(table_set):
    return table_set("sf0.01")


def test_load_model_outperforms_baselines_on_holdout(spark, many_athletes):
    result = collect_rows(forecasts.learned_load_forecast(spark, many_athletes.folder))
    holdout = [
        row | {"baseline_load": row["pred_trailing7"] or 0.0}
        for row in many_athletes.defined("load_baseline_forecasts")
        if row["in_holdout"]
    ]
    input_columns = (
        "athlete_id",
        "calendar_date",
        "daily_training_load",
        "baseline_load",
    )
    assert_same_rows(
        select_columns(result, input_columns), select_columns(holdout, input_columns)
    )

    def mse(rows, prediction_col):
        return fmean(
            (row["daily_training_load"] - row.get(prediction_col, 0)) ** 2
            for row in rows
        )

    def mean_rmse(prediction_col):
        athlete_groups = group_rows(result, "athlete_id").values()
        return fmean(math.sqrt(mse(rows, prediction_col)) for rows in athlete_groups)

    assert all(0 <= row["predicted_load"] < math.inf for row in result)
    assert mean_rmse("predicted_load") < min(
        mean_rmse("baseline_load"), mean_rmse("always zero")
    )


def test_active_day_model_outperforms_baseline_rates_on_holdout(spark, many_athletes):
    result = collect_rows(
        forecasts.learned_active_day_forecast(spark, many_athletes.folder)
    )
    baseline_rows = many_athletes.defined("active_day_baseline_forecasts")
    holdout = [
        row | {"baseline_rate": row["trailing7_active_rate"] or 0.0}
        for row in baseline_rows
        if row["in_holdout"]
    ]
    input_columns = ("athlete_id", "calendar_date", "is_active_day", "baseline_rate")
    assert_same_rows(
        select_columns(result, input_columns), select_columns(holdout, input_columns)
    )
    assert min(row["calendar_date"] for row in result) == holdout_start(STORED_THROUGH)

    train_active_rate = fmean(
        row["is_active_day"] for row in baseline_rows if not row["in_holdout"]
    )

    def brier_score(prediction_col):
        return fmean(
            (row["is_active_day"] - row.get(prediction_col, train_active_rate)) ** 2
            for row in result
        )

    assert all(0 <= row["probability"] <= 1 for row in result)
    assert all(row["predicted_active"] == (row["probability"] >= 0.5) for row in result)
    assert brier_score("probability") < min(
        brier_score("baseline_rate"), 0.9 * brier_score("overall share")
    )
