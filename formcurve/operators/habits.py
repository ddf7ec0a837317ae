"""Point-in-time training habit features for forecast models, as of the start of each day."""

from pyspark.sql import DataFrame

from formcurve.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    literal,
    aliased_columns,
    only_if,
    window_clause,
)
from formcurve.operators.days import ATHLETE_KEY
from formcurve.operators.forecasts import ACTIVE_FLAG_EXPR, TRAILING_DAYS

# Cold-start priors for an athlete with no history: the active-day rate, the load per calendar
# day, and the weight of each prior in equivalent observed days.
PRIOR_RATE = 0.25
PRIOR_LOAD = 12.5
PRIOR_DAYS = 4

RECENT_DAYS = 28

# Thresholds for the indicator features that flag at least this many consecutive rest days.
REST_LENGTHS = (1, 2, 4, 7, 14, 28)

HABITS = ("usual", "weekday", "recent")
ACTIVITY_FEATURES = {
    **{f"{habit}_logit": f"ln({habit}_rate / (1 - {habit}_rate))" for habit in HABITS},
    **{f"rested_{days}": f"int(rest_days >= {days})" for days in REST_LENGTHS},
}
LOAD_FEATURES = {
    **{f"{habit}_load": f"{habit}_load" for habit in HABITS},
    "current_load": "weekday_load * sqrt(recent_rate / usual_rate)",
    **{
        f"rested_{days}": f"weekday_load * int(rest_days >= {days})"
        for days in REST_LENGTHS
    },
}


def with_habits(calendar_df: DataFrame) -> DataFrame:
    """Add the input columns for the features and trailing baselines to a dense load calendar.

    Each habit has an active-day rate, ``<habit>_rate``, and a mean load, ``<habit>_load``, computed
    through the previous day. Weekday and recent estimates are shrunk towards the athlete's overall
    mean, which is shrunk towards the prior, so short histories give stable, non-null values.
    """
    habit_exprs = {}
    for measure, prior in (("rate", PRIOR_RATE), ("load", PRIOR_LOAD)):
        running_sum = f"{measure}_sum"
        overall_mean = f"usual_{measure}"
        habit_exprs[overall_mean] = _smoothed_mean(running_sum, "days", literal(prior))
        habit_exprs[f"weekday_{measure}"] = _smoothed_mean(
            f"weekday_{running_sum}", "weekday_days", overall_mean
        )
        habit_exprs[f"recent_{measure}"] = _smoothed_mean(
            f"{running_sum} - coalesce({running_sum}_before_recent, 0)",
            f"least(days, {RECENT_DAYS})",
            overall_mean,
        )
        habit_exprs[f"baseline_{measure}"] = (
            f"coalesce(({running_sum} - {running_sum}_before_trailing) / {TRAILING_DAYS}, 0D)"
        )
    return _with_running_sums(calendar_df).select("*", *aliased_columns(**habit_exprs))


def _with_running_sums(calendar_df: DataFrame) -> DataFrame:
    """Add running sums over all preceding days, along with their lagged values.

    Subtracting a lagged value from its running sum gives a trailing sum without a sliding frame.
    """
    sum_inputs = {
        "days": "1",
        "rate_sum": ACTIVE_FLAG_EXPR,
        "load_sum": "daily_training_load",
    }
    preceding_window = window_clause(
        ATHLETE_KEY, "calendar_date", FRAME_BEFORE_CURRENT_ROW
    )
    weekday_window = window_clause(
        [*ATHLETE_KEY, "weekday"], "calendar_date", FRAME_BEFORE_CURRENT_ROW
    )
    last_active_date = (
        f"max({only_if('is_active_day', 'calendar_date')}) {preceding_window}"
    )
    overall_columns = aliased_columns(
        **{
            name: f"coalesce(sum({expr}) {preceding_window}, 0)"
            for name, expr in sum_inputs.items()
        },
        rest_days=f"coalesce(datediff(calendar_date, {last_active_date}) - 1, 0)",
        weekday="weekday(calendar_date)",
    )
    lag_exprs = {
        f"{name}_before_{suffix}": f"lag({name}, {lag_days}) {window_clause(ATHLETE_KEY, 'calendar_date')}"
        for name in ("rate_sum", "load_sum")
        for suffix, lag_days in (("recent", RECENT_DAYS), ("trailing", TRAILING_DAYS))
    }
    weekday_exprs = {
        f"weekday_{name}": f"coalesce(sum({expr}) {weekday_window}, 0)"
        for name, expr in sum_inputs.items()
    }
    running_sums_df = calendar_df.select("*", *overall_columns).select(
        "*", *aliased_columns(**lag_exprs)
    )
    return running_sums_df.select("*", *aliased_columns(**weekday_exprs))


def _smoothed_mean(total: str, day_count: str, prior: str) -> str:
    return f"({total} + {PRIOR_DAYS} * {prior}) / ({day_count} + {PRIOR_DAYS})"
