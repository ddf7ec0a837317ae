"""Compute exponentially decayed sums with window aggregates.

The recurrence ``y[t] = retention * y[t - 1] + impulse[t]`` unrolls to
``retention**t * sum(impulse[i] * retention**-i)``, which is a running sum. It needs neither a
loop nor rows for time steps (ticks) without an impulse.

The weights ``retention**-i`` would overflow a double after a few thousand ticks, so time is split
into buckets (the ``era`` column), with ticks measured from the start of each bucket. A row is also
replicated into the later buckets it still contributes to. With the default time constants a bucket
spans nearly nine years, so most histories fit in one bucket and need no replication.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from formcurve.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    literal,
    aliased_columns,
    only_if,
    window_clause,
)

# Natural logs of the maximum weight within a bucket, and of the decay at which a double underflows.
LOG_MAX_WEIGHT = 500
LOG_DECAY_CUTOFF = 750


class DecaySpec(NamedTuple):
    """A series that adds ``impulse`` on each row and decays by 1 / ``time_constant`` per tick."""

    impulse: str
    time_constant: float


def decay_factor(time_constant: float, ticks: str) -> str:
    """Return a SQL expression for the fraction of a value remaining after ``ticks`` time steps."""
    return f"pow({literal(1 - 1 / time_constant)}, {ticks})"


def with_decayed_sums(
    df: DataFrame, keys: Sequence[str], decay_specs: dict[str, DecaySpec]
) -> DataFrame:
    """Add each series' decayed sum, and its value one tick earlier as ``<name>_before``.

    ``df`` must contain ``tick``, which starts at 0 and is unique within ``keys``, and
    ``last_tick``, an upper bound on the group's ticks. Both columns are dropped. A series is null
    if all its impulses are null. Its previous value is 0 if all earlier contributions underflow.
    """
    if any(spec.time_constant <= 1 for spec in decay_specs.values()):
        raise ValueError("A time constant must be greater than 1")
    decay_rates = [
        -math.log1p(-1 / spec.time_constant) for spec in decay_specs.values()
    ]
    bucket_size = math.floor(LOG_MAX_WEIGHT / max(decay_rates))
    decay_horizon = math.ceil(LOG_DECAY_CUTOFF / min(decay_rates))

    source_bucket = f"tick div {bucket_size}"
    last_bucket = f"least(tick + {decay_horizon}, last_tick) div {bucket_size}"
    offset = f"(tick - era * {bucket_size})"
    preceding_window = window_clause([*keys, "era"], "tick", FRAME_BEFORE_CURRENT_ROW)
    previous_exprs = {
        f"{name}_before": f"{decay_factor(time_constant, f'{offset} - 1')} * coalesce("
        f"sum(({impulse}) * {decay_factor(time_constant, f'-{offset}')}) {preceding_window},"
        f" {only_if(f'tick > 0 AND ({impulse}) IS NOT NULL', '0D')})"
        for name, (impulse, time_constant) in decay_specs.items()
    }
    current_exprs = {
        name: f"coalesce({name}_before * {decay_factor(time_constant, '1')}, 0D) + ({impulse})"
        for name, (impulse, time_constant) in decay_specs.items()
    }
    return (
        df.selectExpr("*", f"explode(sequence({source_bucket}, {last_bucket})) AS era")
        .select("*", *aliased_columns(**previous_exprs))
        .filter(f"era = {source_bucket}")
        .select("*", *aliased_columns(**current_exprs))
        .drop("era", "tick", "last_tick")
    )
