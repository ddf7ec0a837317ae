"""Rounding, means and goal comparisons."""

TIE_TOLERANCE = "1e-9"


def round_half_away(value: str, decimals: int) -> str:
    """Round a double half away from zero, treating values within 1e-9 of a tie as ties.

    The tolerance makes the result independent of floating-point summation order.
    Adding zero at the end normalizes -0.0 to 0.0.
    """
    adjusted = f"(({value}) + signum({value}) * {TIE_TOLERANCE})"
    return f"(rint({adjusted} * 1e{decimals}) / 1e{decimals} + 0D)"


def weighted_mean(value: str, weight: str) -> str:
    """Aggregate: weighted mean, ignoring null values or weights; null if the weights sum to 0."""
    return f"try_divide(sum(({value}) * ({weight})), sum(if(({value}) IS NULL, NULL, {weight})))"


def true_fraction(flag: str) -> str:
    """Aggregate: fraction of non-null flags that are true."""
    return f"avg(cast({flag} AS int))"


def percent_change(before: str, after: str) -> str:
    """Compute the percent change from ``before``; null if it is zero or either value is null."""
    return f"try_divide(100 * (({after}) - ({before})), {before})"


def target_status(value: str, minimum: str, maximum: str) -> str:
    """Classify a value against a target range. Bounds are inclusive, and null means unbounded."""
    return f"""CASE WHEN {value} < {minimum} THEN 'below_target'
                    WHEN {value} > {maximum} THEN 'above_target'
                    ELSE 'within_target' END"""
