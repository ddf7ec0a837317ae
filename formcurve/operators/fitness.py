"""Compute fitness (``ctl``), fatigue (``atl``) and form (``tsb``).

Fitness and fatigue are exponentially weighted moving averages of daily load, with a smoothing
factor of 1 / time constant. Both are seeded with the provider's values on the athlete's first
day, because training predates the available data. Form is the previous day's fitness minus the
previous day's fatigue.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    literal,
    aliased_columns,
    window_clause,
)
from formcurve.operators.calendars import explode_gap_days, with_gap_days
from formcurve.operators.days import ATHLETE_KEY, ATHLETE_DAY_KEY, daily_load
from formcurve.operators.decay import DecaySpec, with_decayed_sums, decay_factor


class TimeConstants(NamedTuple):
    """Time constants, in days, of the fitness and fatigue moving averages."""

    ctl: float = 42
    atl: float = 7


DEFAULT_TIME_CONSTANTS = TimeConstants()
SERIES_NAMES = TimeConstants._fields
SERIES_COLUMNS = ("daily_training_load", "ctl", "atl", "tsb")

# Relative tolerance below which differences between series values are treated as rounding error.
SERIES_TOLERANCE = "1e-12"


def get_series_seeds(daily_df: DataFrame) -> DataFrame:
    """Return each athlete's first date and the provider's values that seed their series."""
    return daily_df.groupBy(*ATHLETE_KEY).agg(
        *aliased_columns(
            seed_date="min(calendar_date)",
            **{
                f"seed_{name}": f"min_by(provider_{name}, calendar_date)"
                for name in SERIES_NAMES
            },
        )
    )


def with_seeds(daily_df: DataFrame, keys: Sequence[str] = ATHLETE_KEY) -> DataFrame:
    """Add the seed columns of :func:`get_series_seeds` to every row."""
    running_window = window_clause(keys, "calendar_date", FRAME_THROUGH_CURRENT_ROW)
    return daily_df.select(
        "*",
        *aliased_columns(
            seed_date=f"first(calendar_date) {running_window}",
            **{
                f"seed_{name}": f"first(provider_{name}) {running_window}"
                for name in SERIES_NAMES
            },
        ),
    )


def seeded_impulse(name: str, gain: str) -> str:
    """Build the impulse expression: the seed on the first day, then ``gain``; null if unseeded."""
    return f"if(calendar_date = seed_date OR seed_{name} IS NULL, seed_{name}, {gain})"


def with_training_form(
    daily_df: DataFrame,
    as_of: date,
    time_constants: TimeConstants = DEFAULT_TIME_CONSTANTS,
    keys: Sequence[str] = ATHLETE_KEY,
) -> DataFrame:
    """Add ``ctl``, ``atl`` and ``tsb`` without generating rows for rest days.

    Expects the schema of :func:`~formcurve.operators.days.daily_load`. Additional
    columns are preserved.
    """
    indexed_df = with_seeds(
        daily_df.filter(f"calendar_date <= {literal(as_of)}"), keys
    ).select(
        "*",
        *aliased_columns(
            tick="datediff(calendar_date, seed_date)",
            last_tick=f"datediff({literal(as_of)}, seed_date)",
        ),
    )
    decay_specs = {
        name: DecaySpec(
            seeded_impulse(name, f"daily_training_load / {literal(time_constant)}"),
            time_constant,
        )
        for name, time_constant in time_constants._asdict().items()
    }
    return with_decayed_sums(indexed_df, keys, decay_specs).selectExpr(
        "* EXCEPT (seed_date, seed_ctl, seed_atl, ctl_before, atl_before)",
        f"{_tsb_expr('ctl_before', 'atl_before')} AS tsb",
    )


def compute_fitness_fatigue(
    daily_df: DataFrame,
    as_of: date,
    time_constants: TimeConstants = DEFAULT_TIME_CONSTANTS,
    keys: Sequence[str] = ATHLETE_KEY,
    rest_from: str | None = None,
) -> DataFrame:
    """Apply :func:`with_training_form` and fill rest days through ``as_of`` with decayed values.

    If the date expression ``rest_from`` is given, gaps are filled only from that date onward.
    """

    def build_decayed_expr(name: str, elapsed_days: str) -> str:
        return f"{name} * {decay_factor(getattr(time_constants, name), elapsed_days)}"

    sparse_df = with_training_form(
        with_gap_days(daily_df, as_of, keys), as_of, time_constants, keys
    )
    rest_day_tsb = _tsb_expr(
        build_decayed_expr("ctl", "days_later - 1"),
        build_decayed_expr("atl", "days_later - 1"),
    )
    series_columns = {
        name: F.expr(build_decayed_expr(name, "days_later")) for name in SERIES_NAMES
    }
    series_columns["tsb"] = F.expr(f"if(days_later = 0, tsb, {rest_day_tsb})")
    return (
        explode_gap_days(sparse_df, rest_from)
        .withColumns(series_columns)
        .drop("days_later")
    )


def build_load_series(
    activities: DataFrame,
    as_of: date,
    time_constants: TimeConstants = DEFAULT_TIME_CONSTANTS,
) -> DataFrame:
    """Compute load, fitness, fatigue and form per athlete and tracked day from raw activities."""
    series_df = compute_fitness_fatigue(daily_load(activities), as_of, time_constants)
    return series_df.select(*ATHLETE_DAY_KEY, *SERIES_COLUMNS)


def _tsb_expr(ctl: str, atl: str) -> str:
    """Return a SQL expression for fitness minus fatigue.

    Rounding noise is set to exactly 0 so that statistical tests treat steady-state form as constant.
    """
    return f"(({ctl} - {atl}) * int(abs({ctl} - {atl}) > {SERIES_TOLERANCE} * abs({ctl})) + 0D)"
