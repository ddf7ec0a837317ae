"""Current training status and fitness projections for each athlete."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from formcurve.functions.expressions import (
    literal,
    aliased_columns,
    only_if,
    window_clause,
)
from formcurve.operators.daily import build_training_calendar
from formcurve.operators.days import ATHLETE_KEY
from formcurve.operators.fitness import (
    SERIES_NAMES,
    SERIES_TOLERANCE,
    with_training_form,
)
from formcurve.schemas import BODY_READINGS

HABIT_DAYS = 28
OUTLOOK_DAYS = 28


def build_athlete_status(
    activities: DataFrame, body_log: DataFrame, as_of: date
) -> DataFrame:
    """Return each athlete's current metrics, peak fitness, last activity and latest body readings.

    Fitness decays towards zero during rest, so rest days more than a week old can only affect the
    peak when fitness is negative.
    """
    week_ago = as_of - timedelta(weeks=1)
    rest_days_start = f"if(ctl < 0, calendar_date, {literal(week_ago)})"
    calendar_df = build_training_calendar(activities, body_log, as_of, rest_days_start)
    last_active = f"max({only_if('is_active_day', 'calendar_date')})"
    is_peak = f"ctl >= highest - abs(highest) * {SERIES_TOLERANCE}"
    agg_exprs = aliased_columns(
        **{name: _value_on(as_of, name) for name in (*SERIES_NAMES, "tsb")},
        ctl_week_ago=_value_on(week_ago, "ctl"),
        peak_ctl="max(ctl)",
        peak_date=f"min({only_if(is_peak, 'calendar_date')})",
        last_active_date=last_active,
        days_since_active=f"datediff({literal(as_of)}, {last_active})",
        **{name: _value_on(as_of, name) for name in BODY_READINGS},
    )
    with_peak_df = calendar_df.selectExpr(
        "*", f"max(ctl) {window_clause(ATHLETE_KEY)} AS highest"
    )
    return with_peak_df.groupBy(*ATHLETE_KEY).agg(*agg_exprs)


def project_fitness(
    series_df: DataFrame, as_of: date, horizon_days: int = OUTLOOK_DAYS
) -> DataFrame:
    """Project each athlete's load series under two scenarios.

    'rest' assumes no training, and 'habit' repeats the recent average load for each weekday.
    """
    weekday_loads = ", ".join(
        f"coalesce(avg(daily_training_load) FILTER (WHERE weekday(calendar_date) = {weekday}), 0D)"
        for weekday in range(7)
    )
    current_df = (
        series_df.filter(
            f"calendar_date > {literal(as_of - timedelta(days=HABIT_DAYS))}"
        )
        .groupBy(*ATHLETE_KEY)
        .agg(
            *aliased_columns(
                habit=f"array({weekday_loads})",
                **{f"provider_{name}": _value_on(as_of, name) for name in SERIES_NAMES},
            )
        )
    )
    dates = f"transform(sequence(0, {horizon_days}), ahead -> date_add({literal(as_of)}, ahead))"
    scenarios_df = (
        current_df.selectExpr("*", "explode(array('rest', 'habit')) AS scenario")
        .selectExpr("*", f"explode({dates}) AS calendar_date")
        .selectExpr(
            "* EXCEPT (habit)",
            "if(scenario = 'habit', habit[weekday(calendar_date)], 0D) AS daily_training_load",
        )
    )
    keys = (*ATHLETE_KEY, "scenario")
    return (
        with_training_form(
            scenarios_df, as_of + timedelta(days=horizon_days), keys=keys
        )
        .filter(f"calendar_date > {literal(as_of)}")
        .selectExpr(
            *keys,
            "calendar_date",
            "daily_training_load AS assumed_load",
            *SERIES_NAMES,
            "tsb",
        )
    )


def _value_on(day: date, column: str) -> str:
    return f"max({only_if(f'calendar_date = {literal(day)}', column)})"
