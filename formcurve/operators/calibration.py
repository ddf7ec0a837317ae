"""Reconcile computed fitness and fatigue with the provider's values and diagnose drift."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from formcurve.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    aliased_columns,
    window_clause,
)
from formcurve.operators.calendars import explode_gap_days, with_gap_days
from formcurve.operators.days import (
    ATHLETE_KEY,
    ATHLETE_DAY_KEY,
    daily_load,
    with_calendar_date,
)
from formcurve.operators.decay import DecaySpec, with_decayed_sums, decay_factor
from formcurve.operators.fitness import (
    SERIES_NAMES,
    DEFAULT_TIME_CONSTANTS,
    TimeConstants,
    seeded_impulse,
    with_training_form,
    with_seeds,
)

# Maximum steps per partial aggregate. Keeps the decay weights well within the range of a double.
STEPS_PER_RUN = 256

CANDIDATE_DAYS = range(2, 61)
MIN_COMPARED_DAYS = 3

# Errors within this tolerance of the minimum are ties, broken by the shortest time constant.
ERROR_TOLERANCE = 1e-9

FIT_SCHEMA = pa.schema(
    {
        "athlete_id": pa.string(),
        "series": pa.string(),
        "n": pa.int64(),
        "best_days": pa.int32(),
        "best_rmse": pa.float64(),
        "default_rmse": pa.float64(),
    }
)


def reconcile_load(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Summarize differences from the provider's series by athlete and single/multi-activity day."""
    agg_exprs = {"day_count": "count(*)"}
    for name in SERIES_NAMES:
        abs_diff = f"abs({name} - provider_{name})"
        agg_exprs[f"{name}_days"] = f"count({abs_diff})"
        agg_exprs[f"mean_abs_{name}_diff"] = f"avg({abs_diff})"
        agg_exprs[f"max_abs_{name}_diff"] = f"max({abs_diff})"
    day_kind = aliased_columns(day_kind="if(activity_count = 1, 'single', 'multi')")
    return (
        with_training_form(daily_df, as_of)
        .groupBy(*ATHLETE_KEY, *day_kind)
        .agg(*aliased_columns(**agg_exprs))
    )


def stepwise_fitness(
    activities: DataFrame,
    as_of: date,
    time_constants: TimeConstants = DEFAULT_TIME_CONSTANTS,
) -> DataFrame:
    """Return the daily series alongside a variant updated per activity instead of per day.

    The variant uses the same exponentially decayed sum, but its time index advances once per
    activity and once per rest day.
    """
    gains_df = _daily_gains(activities, as_of, time_constants)
    daily_df = daily_load(activities).join(gains_df, list(ATHLETE_DAY_KEY))
    daily_df = with_seeds(
        with_training_form(with_gap_days(daily_df, as_of), as_of, time_constants)
    )
    running_window = window_clause(
        ATHLETE_KEY, "calendar_date", FRAME_THROUGH_CURRENT_ROW
    )
    extra_steps = "if(calendar_date > seed_date, activity_count - 1, 0)"
    indexed_df = daily_df.selectExpr(
        "*",
        f"datediff(calendar_date, seed_date) + sum({extra_steps}) {running_window} AS tick",
        f"count_if({extra_steps} > 0) {running_window} AS multi_activity_days",
    ).selectExpr("*", f"max(tick) {window_clause(ATHLETE_KEY)} AS last_tick")
    decay_specs = {
        f"stepwise_{name}": DecaySpec(
            seeded_impulse(name, f"gain_{name}"), time_constant
        )
        for name, time_constant in time_constants._asdict().items()
    }
    decayed_exprs = [
        f"{prefix}{name} * {decay_factor(time_constant, 'days_later')} AS {prefix}{name}"
        for prefix in ("", "stepwise_")
        for name, time_constant in time_constants._asdict().items()
    ]
    calendar_df = explode_gap_days(
        with_decayed_sums(indexed_df, ATHLETE_KEY, decay_specs)
    )
    return calendar_df.selectExpr(
        *ATHLETE_DAY_KEY, *decayed_exprs, "multi_activity_days"
    )


def best_time_constants(
    daily_df: DataFrame,
    candidates: range = CANDIDATE_DAYS,
    defaults: TimeConstants = DEFAULT_TIME_CONSTANTS,
) -> DataFrame:
    """Grid search for the time constant that best fits the provider's values, per athlete and series.

    Each group holds one athlete's active days, at most one row per date, and the computation is
    vectorized across candidates. SQL would require replicating every day once per candidate. The
    helpers are nested so that Spark serializes them by value and executors do not need this package.
    """
    defaults_by_series = defaults._asdict()

    def compute_rmse(time_constants, seed, gaps, loads, observed) -> np.ndarray:
        """Return the root mean squared error for each time constant, excluding the seed day."""
        predicted, value = [], seed
        for decay, gain in zip(
            (1 - 1 / time_constants) ** gaps[:, None], loads[:, None] / time_constants
        ):
            value = value * decay + gain
            predicted.append(value)
        return np.sqrt(
            np.nanmean((np.array(predicted) - observed[:, None]) ** 2, axis=0)
        )

    def fit_athlete(history: pa.Table) -> pa.Table:
        history = history.sort_by("day")
        gaps = np.diff(history["day"].to_numpy())
        loads = history["load"].to_numpy()[1:]
        fit_rows = []
        for name, default in defaults_by_series.items():
            provider_values = history[name].to_numpy()
            seed = provider_values[0]
            observed = provider_values[1:]
            observation_count = np.count_nonzero(~np.isnan(observed))
            if np.isnan(seed) or observation_count < MIN_COMPARED_DAYS:
                continue
            rmse = compute_rmse(
                np.array([*candidates, default]), seed, gaps, loads, observed
            )
            best_index = np.argmax(rmse[:-1] <= rmse[:-1].min() + ERROR_TOLERANCE)
            result = (
                name,
                observation_count,
                candidates[best_index],
                rmse[best_index],
                rmse[-1],
            )
            fit_rows.append(
                dict(zip(FIT_SCHEMA.names, (history["athlete_id"][0], *result)))
            )
        return pa.Table.from_pylist(fit_rows, FIT_SCHEMA)

    history_df = daily_df.selectExpr(
        "athlete_id",
        "unix_date(calendar_date) AS day",
        "daily_training_load AS load",
        *(f"provider_{name} AS {name}" for name in SERIES_NAMES),
    )
    return history_df.groupBy("athlete_id").applyInArrow(
        fit_athlete, from_arrow_schema(FIT_SCHEMA)
    )


def _daily_gains(
    activities: DataFrame, as_of: date, time_constants: TimeConstants
) -> DataFrame:
    """Compute each day's contribution to the stepwise series as ``gain_<series>``.

    Consecutive steps compose into a single longer step. Activities are therefore range-partitioned
    and sorted, which spreads even a heavily skewed day across tasks, then pre-aggregated in short
    runs before the final daily aggregation.
    """
    sort_keys = (*ATHLETE_KEY, "start_date_local", "activity_id")
    steps_df = (
        with_calendar_date(activities, as_of)
        .selectExpr(*sort_keys, "calendar_date", "coalesce(training_load, 0D) AS load")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("*", "monotonically_increasing_id() AS step")
        .selectExpr(
            "*", f"step div {STEPS_PER_RUN} AS run", f"step % {STEPS_PER_RUN} AS place"
        )
    )
    run_gain_exprs, daily_gain_exprs = {}, {}
    for name, time_constant in time_constants._asdict().items():
        gain_at_run_start = (
            f"sum(load / {time_constant} * {decay_factor(time_constant, '-place')})"
        )
        run_gain_exprs[f"gain_{name}"] = (
            f"{gain_at_run_start} * {decay_factor(time_constant, 'max(place)')}"
        )
        daily_gain_exprs[f"gain_{name}"] = (
            f"sum(gain_{name} * {decay_factor(time_constant, 'later_steps')})"
        )
    later_steps = f"sum(steps) {window_clause(ATHLETE_DAY_KEY, 'run DESC', FRAME_THROUGH_CURRENT_ROW)} - steps"
    return (
        steps_df.groupBy(*ATHLETE_DAY_KEY, "run")
        .agg(*aliased_columns(steps="count(*)", **run_gain_exprs))
        .selectExpr("*", f"{later_steps} AS later_steps")
        .groupBy(*ATHLETE_DAY_KEY)
        .agg(*aliased_columns(**daily_gain_exprs))
    )
