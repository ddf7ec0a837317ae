"""Analyze how weather relates to whether athletes train and whether they ride outdoors."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from formcurve.functions import statistics as stats
from formcurve.functions.expressions import (
    inline_rows,
    literal,
    aliased_columns,
    only_if,
)
from formcurve.functions.numeric import true_fraction
from formcurve.operators.calendars import fill_calendar
from formcurve.operators.days import (
    ATHLETE_KEY,
    ATHLETE_DAY_KEY,
    classify_cycling_days,
    daily_load,
)
from formcurve.operators.fitness import SERIES_COLUMNS, with_training_form
from formcurve.operators.significance import contingency_table, with_significance
from formcurve.operators.weather import (
    IS_RAINY,
    WEATHER_COLUMNS,
    with_location,
    with_weather,
)

TEMPERATURE_COLUMNS = {
    "temp_max": "location_temp_max_c",
    "temp_min": "location_temp_min_c",
}


def weather_calendar(
    activities: DataFrame, athletes: DataFrame, weather: DataFrame, as_of: date
) -> DataFrame:
    """Return every tracked day with its active flag and weather, a subset of the daily mart."""
    active_days = daily_load(activities).select(*ATHLETE_DAY_KEY, "is_active_day")
    return with_weather(
        fill_calendar(with_location(active_days, athletes), as_of), weather
    )


def cycling_weather(
    activities: DataFrame, athletes: DataFrame, weather: DataFrame, as_of: date
) -> DataFrame:
    """Return each cycling day with its outdoor flag and the daily mart's load, form and weather.

    Days after ``as_of`` are not in the mart, so they are kept with nulls in the mart's columns.
    """
    training_form = with_training_form(
        with_location(daily_load(activities), athletes), as_of
    )
    cycling_days = classify_cycling_days(activities).join(
        training_form, list(ATHLETE_DAY_KEY), "left"
    )
    return with_weather(cycling_days, weather).select(
        *ATHLETE_DAY_KEY, "went_outside", *SERIES_COLUMNS, *WEATHER_COLUMNS
    )


def weather_tests(
    daily_df: DataFrame, outcome: str, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Test a boolean outcome against min and max temperature (correlation) and rain (chi-square).

    All tests run per group in a single pass. ``outcome_days`` counts the days included in a test
    on which the outcome is true.
    """
    aggregations = {
        "n_rain": "count(*)",
        "outcomes_rain": f"count_if({outcome})",
        "chi2": stats.yates_chi_square(IS_RAINY, outcome),
    }
    results = {"rain": ("coalesce(chi2, 0D)", "if(chi2 IS NULL, 0L, 1L)")}
    for factor, column in TEMPERATURE_COLUMNS.items():
        aggregations[f"n_{factor}"] = f"count({column})"
        aggregations[f"outcomes_{factor}"] = (
            f"count_if({outcome} AND {column} IS NOT NULL)"
        )
        aggregations[f"r_{factor}"] = only_if(
            f"count({column}) > 2", stats.correlation(column, outcome)
        )
        results[factor] = (
            f"r_{factor}",
            only_if(f"r_{factor} IS NOT NULL", f"n_{factor} - 2"),
        )
    test_rows = [
        {
            "factor": literal(factor),
            "n": f"n_{factor}",
            "outcome_days": f"outcomes_{factor}",
            "statistic": statistic,
            "dof": dof,
        }
        for factor, (statistic, dof) in results.items()
    ]
    p_value_exprs = stats.chi_square_p_value(
        "statistic", "dof"
    ), stats.correlation_p_value("statistic", "dof")
    return (
        daily_df.groupBy(*keys)
        .agg(*aliased_columns(**aggregations))
        .selectExpr(*keys, inline_rows(*test_rows))
        .selectExpr("*", f"if(factor = 'rain', {', '.join(p_value_exprs)}) AS p")
    )


def active_rate_by(
    daily_df: DataFrame, keys: Sequence[str] = ATHLETE_KEY, **conditions: str
) -> DataFrame:
    """Compute the day count and active rate by keys and named conditions, treating null as false."""
    flags = {
        name: f"coalesce({condition}, false)" for name, condition in conditions.items()
    }
    aggregations = aliased_columns(
        days="count(*)", active_rate=true_fraction("is_active_day")
    )
    return daily_df.groupBy(*keys, *aliased_columns(**flags)).agg(*aggregations)


def rain_table(daily_df: DataFrame) -> DataFrame:
    """Build each athlete's rain-by-activity contingency table with observed and expected counts."""
    table = contingency_table(
        daily_df.selectExpr("*", f"{IS_RAINY} AS rain_day"),
        "rain_day",
        {"active": "is_active_day", "inactive": "NOT is_active_day"},
    )
    return table.selectExpr(
        "athlete_id",
        "rain_day",
        "active AS active_days",
        "inactive AS inactive_days",
        "active / (active + inactive) AS active_rate",
        "expected_active",
        "expected_inactive",
    )


def temperature_effect_within_months(daily_df: DataFrame) -> DataFrame:
    """Compute each athlete's partial correlation of temperature and training, controlling for month.

    A month's sum of squared deviations equals its variance times its day count, so two
    aggregations give the same result as subtracting the monthly means from every row.
    """
    temperature, active = stats.jointly("location_temp_max_c", "is_active_day")
    monthly_stats = daily_df.groupBy(
        "athlete_id", *aliased_columns(month="month(calendar_date)")
    ).agg(
        *aliased_columns(
            days=f"count({temperature})",
            covariance=f"covar_pop({temperature}, {active})",
            warmth_variance=only_if(
                stats.is_non_constant(temperature), f"var_pop({temperature})"
            ),
            active_variance=only_if(
                stats.is_non_constant(active), f"var_pop({active})"
            ),
        )
    )
    denominator = "sqrt(sum(days * warmth_variance) * sum(days * active_variance))"
    pooled_stats = monthly_stats.groupBy("athlete_id").agg(
        *aliased_columns(
            n="sum(days)",
            month_count="count_if(days > 0)",
            r=only_if(
                f"{denominator} > 0",
                stats.normalize_covariance("sum(days * covariance)", denominator),
            ),
        )
    )
    return with_significance(pooled_stats, controls="month_count - 1")
