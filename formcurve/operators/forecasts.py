"""One-day-ahead baseline forecasts, backtested on each athlete's most recent days.

All functions expect a dense calendar, so the previous row is always the previous day. Forecasts
are computed before the holdout split and use only earlier days, which avoids data leakage.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame

from formcurve.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    inline_rows,
    literal,
    aliased_columns,
    only_if,
    window_clause,
)
from formcurve.functions.numeric import TIE_TOLERANCE, true_fraction
from formcurve.operators.cleaning import drop_incomplete_rows
from formcurve.operators.days import ATHLETE_KEY

HOLDOUT_DAYS = 90
TRAILING_DAYS = 7

LOAD_BASELINES = ("pred_zero", "pred_persistence", "pred_trailing7", "pred_atl_lag1")
ACTIVITY_BASELINES = (
    "clf_majority",
    "clf_persistence",
    "clf_trailing7_rate",
    "clf_dow_rate",
)

ACTIVE_FLAG_EXPR = "int(is_active_day)"


def previous_day(expr: str) -> str:
    """Return a window expression for the athlete's value on the previous day."""
    return f"lag({expr}) {window_clause(ATHLETE_KEY, 'calendar_date')}"


def trailing_mean(expr: str, window_days: int = TRAILING_DAYS) -> str:
    """Return an expression for the athlete's mean over prior days; null until the window is full."""
    window = window_clause(
        ATHLETE_KEY,
        "calendar_date",
        f"ROWS BETWEEN {window_days} PRECEDING AND 1 PRECEDING",
    )
    return only_if(f"count({expr}) {window} = {window_days}", f"avg({expr}) {window}")


def weekday_active_rate() -> str:
    """Return a window expression for the athlete's historical active rate on the same weekday."""
    weekday_window = window_clause(
        [*ATHLETE_KEY, "weekday(calendar_date)"],
        "calendar_date",
        FRAME_BEFORE_CURRENT_ROW,
    )
    return f"avg({ACTIVE_FLAG_EXPR}) {weekday_window}"


def holdout_start(as_of: date, holdout_days: int = HOLDOUT_DAYS) -> date:
    """Return the first date of the holdout period ending on ``as_of``."""
    return as_of - timedelta(days=holdout_days - 1)


def with_holdout_flag(
    calendar_df: DataFrame, as_of: date, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Add ``in_holdout``. Every calendar ends on ``as_of``, so all athletes share one split date."""
    start_date = literal(holdout_start(as_of, holdout_days))
    return calendar_df.selectExpr("*", f"calendar_date >= {start_date} AS in_holdout")


def describe_holdout(
    calendar_df: DataFrame, as_of: date, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Summarize each athlete's holdout period, with their holdout and overall active rates."""
    agg_columns = aliased_columns(
        total_days="count(*)",
        holdout_start=literal(holdout_start(as_of, holdout_days)),
        holdout_end="max(calendar_date)",
        holdout_days="count_if(in_holdout)",
        holdout_active_days="count_if(in_holdout AND is_active_day)",
        active_rate_all=true_fraction("is_active_day"),
        active_rate_holdout=true_fraction(only_if("in_holdout", "is_active_day")),
    )
    return (
        with_holdout_flag(calendar_df, as_of, holdout_days)
        .groupBy(*ATHLETE_KEY)
        .agg(*agg_columns)
    )


def with_load_baselines(series_df: DataFrame) -> DataFrame:
    """Add four load baselines: zero, lag-1 load, trailing 7-day mean and lag-1 fatigue."""
    return series_df.select(
        "*",
        *aliased_columns(
            pred_zero="0D",
            pred_persistence=previous_day("daily_training_load"),
            pred_trailing7=trailing_mean("daily_training_load"),
            pred_atl_lag1=previous_day("atl"),
        ),
    )


def with_activity_baselines(calendar_df: DataFrame) -> DataFrame:
    """Add four active-day baselines: always inactive, persistence, 7-day rate and weekday rate."""
    feature_columns = aliased_columns(
        active_yesterday=previous_day("is_active_day"),
        trailing7_active_rate=trailing_mean(ACTIVE_FLAG_EXPR),
        dow_active_rate=weekday_active_rate(),
    )
    return calendar_df.select("*", *feature_columns).selectExpr(
        "* EXCEPT (active_yesterday)",
        "false AS clf_majority",
        "coalesce(active_yesterday, false) AS clf_persistence",
        "coalesce(trailing7_active_rate >= 0.5, false) AS clf_trailing7_rate",
        "coalesce(dow_active_rate >= 0.5, false) AS clf_dow_rate",
    )


def backtest_load_baselines(
    series_df: DataFrame, as_of: date, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compute holdout mean absolute error and forecast count ``n`` per athlete and load baseline.

    The maximum lookback is one week, so earlier rows are filtered out before forecasting.
    """
    lookback_start = holdout_start(as_of, holdout_days) - timedelta(days=TRAILING_DAYS)
    recent_df = series_df.filter(f"calendar_date >= {literal(lookback_start)}")
    forecasts_df = with_holdout_flag(
        with_load_baselines(recent_df), as_of, holdout_days
    )
    abs_error = "abs(daily_training_load - forecast)"
    score_columns = aliased_columns(
        n="count(forecast)",
        null_forecasts="count_if(forecast IS NULL)",
        mae_all=f"avg({abs_error})",
        mae_active_days=f"avg({only_if('is_active_day', abs_error)})",
        mae_inactive_days=f"avg({only_if('NOT is_active_day', abs_error)})",
    )
    holdout_df = _unpivot_baselines(
        forecasts_df.filter("in_holdout"), LOAD_BASELINES, "forecast"
    )
    return holdout_df.groupBy(*ATHLETE_KEY, "baseline").agg(*score_columns)


def classification_scores(actual: str, forecast: str) -> Mapping[str, str]:
    """Build confusion matrix, accuracy, precision, recall and F1 aggregates; null if undefined."""
    tp = f"count_if({forecast} AND {actual})"
    fp = f"count_if({forecast} AND NOT {actual})"
    fn = f"count_if(NOT {forecast} AND {actual})"
    tn = f"count_if(NOT {forecast} AND NOT {actual})"
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": f"try_divide({tp} + {tn}, {tp} + {fp} + {fn} + {tn})",
        "precision": f"try_divide({tp}, {tp} + {fp})",
        "recall": f"try_divide({tp}, {tp} + {fn})",
        "f1": only_if(f"{tp} > 0", f"2 * {tp} / (2 * {tp} + {fp} + {fn})"),
    }


def backtest_activity_baselines(forecasts_df: DataFrame) -> DataFrame:
    """Compute classification metrics per athlete and activity baseline on ``in_holdout`` rows."""
    holdout_df = _unpivot_baselines(
        forecasts_df.filter("in_holdout"), ACTIVITY_BASELINES, "forecast"
    )
    score_columns = aliased_columns(
        **classification_scores("is_active_day", "forecast")
    )
    return holdout_df.groupBy(*ATHLETE_KEY, "baseline").agg(*score_columns)


def compare_over_folds(
    forecasts_df: DataFrame, as_of: date, fold_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compute each load baseline's mean MAE and win count per fold, counting back from ``as_of``."""
    fold = aliased_columns(
        fold=f"int(datediff({literal(as_of)}, calendar_date) div {fold_days})"
    )
    mae_df = (
        drop_incomplete_rows(forecasts_df, LOAD_BASELINES)
        .groupBy(*ATHLETE_KEY, *fold)
        .agg(
            *aliased_columns(
                **{
                    name: f"avg(abs(daily_training_load - {name}))"
                    for name in LOAD_BASELINES
                }
            )
        )
        .selectExpr("*", f"least({', '.join(LOAD_BASELINES)}) AS lowest")
    )
    agg_columns = aliased_columns(
        athlete_count="count(*)",
        mean_mae="avg(error)",
        best_count=f"count_if(error - lowest <= {TIE_TOLERANCE})",
    )
    return (
        _unpivot_baselines(mae_df, LOAD_BASELINES, "error")
        .groupBy("fold", "baseline")
        .agg(*agg_columns)
    )


def _unpivot_baselines(
    df: DataFrame, baselines: tuple[str, ...], value_column: str
) -> DataFrame:
    row_exprs = [{"baseline": literal(name), value_column: name} for name in baselines]
    return df.selectExpr("*", inline_rows(*row_exprs))
