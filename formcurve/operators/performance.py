"""Correlation and regression analysis of training form (TSB) against performance."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from formcurve.functions import statistics as stats
from formcurve.functions.expressions import (
    all_not_null,
    inline_rows,
    literal,
    aliased_columns,
    only_if,
)
from formcurve.operators.cleaning import activity_diary, drop_incomplete_rows
from formcurve.operators.days import ATHLETE_KEY, daily_load
from formcurve.operators.fitness import with_training_form
from formcurve.operators.significance import (
    pairwise_correlations,
    residualize,
    with_significance,
)

ACTIVITY_FORM_COLUMNS = (
    "activity_id",
    "athlete_id",
    "activity_date",
    "activity_type",
    "trainer",
    "moving_time_min",
    "distance_km",
    "elevation_gain_m",
    "avg_speed_kph",
    "avg_heartrate",
    "avg_watts",
    "weighted_avg_watts",
    "efficiency_factor",
    "decoupling",
    "training_load",
    "tsb",
    "ctl",
    "atl",
)

# Columns that must be non-null for an activity to be included in each performance measure's tests.
SAMPLE_COLUMNS = {
    "efficiency": ("tsb", "efficiency_factor"),
    "speed": ("tsb", "avg_speed_kph", "elevation_gain_m"),
}


def build_activity_form(activities: DataFrame, as_of: date) -> DataFrame:
    """Return each activity through ``as_of`` with that day's computed form, fitness and fatigue."""
    return join_diary_with_form(
        activity_diary(activities), with_training_form(daily_load(activities), as_of)
    )


def join_diary_with_form(diary: DataFrame, load_series: DataFrame) -> DataFrame:
    """Inner join the diary to a load series to add each day's form, fitness and fatigue."""
    daily_form = load_series.selectExpr(
        "athlete_id", "calendar_date AS activity_date", "tsb", "ctl", "atl"
    )
    return diary.join(daily_form, ["athlete_id", "activity_date"]).selectExpr(
        *ACTIVITY_FORM_COLUMNS
    )


def run_form_tests(
    activity_form: DataFrame, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Test form's correlation with efficiency, speed, and speed controlling for elevation gain.

    All tests run per group in one pass. Groups that pool athletes also get each test's
    ``athlete_count``.
    """
    count_templates = {"n": "count({})"}
    if "athlete_id" not in keys:
        count_templates = {"athlete_count": "count(DISTINCT {})"} | count_templates
    aggregations = {
        f"{name}_{sample}": template.format(
            only_if(all_not_null(*columns), "athlete_id")
        )
        for name, template in count_templates.items()
        for sample, columns in SAMPLE_COLUMNS.items()
    }
    aggregations["r_efficiency"] = stats.correlation(*SAMPLE_COLUMNS["efficiency"])
    aggregations |= pairwise_correlations(*SAMPLE_COLUMNS["speed"])

    def build_test_row(
        name: str, sample: str, r: str, controls: int = 0
    ) -> dict[str, str]:
        sample_sizes = {
            count_name: f"{count_name}_{sample}" for count_name in count_templates
        }
        return {
            "test_name": literal(name),
            **sample_sizes,
            "r": r,
            "controls": literal(controls),
        }

    partial_r = stats.partial_correlation("r_xy", "r_xz", "r_yz")
    test_rows = inline_rows(
        build_test_row("efficiency", "efficiency", "r_efficiency"),
        build_test_row("speed", "speed", "r_xy"),
        build_test_row("speed_given_elevation", "speed", partial_r, controls=1),
    )
    correlations = (
        activity_form.groupBy(*keys)
        .agg(*aliased_columns(**aggregations))
        .selectExpr(*keys, test_rows)
    )
    return with_significance(correlations, "controls").drop("controls")


def compute_elevation_residuals(activity_form: DataFrame) -> DataFrame:
    """Compute speed and form residuals from per-athlete linear regressions on elevation gain."""
    complete_df = drop_incomplete_rows(activity_form, SAMPLE_COLUMNS["speed"]).select(
        "activity_id", "athlete_id", "elevation_gain_m", "avg_speed_kph", "tsb"
    )
    residual_columns = {"speed_residual": "avg_speed_kph", "tsb_residual": "tsb"}
    return residualize(complete_df, residual_columns, "elevation_gain_m")


def fit_speed_models(activity_form: DataFrame) -> DataFrame:
    """Fit an OLS regression of speed (y) on form (x) and elevation gain (z) per activity type.

    The normal equations are solved in terms of correlations, which keeps them well scaled. The fit
    is null with fewer than four activities, a constant variable or collinear predictors.
    """
    variables = dict(zip("xyz", SAMPLE_COLUMNS["speed"]))
    moments = aliased_columns(
        n="count(*)",
        **pairwise_correlations(*variables.values()),
        **{f"mean_{name}": f"avg({column})" for name, column in variables.items()},
        **{
            f"spread_{name}": f"stddev_pop({column})"
            for name, column in variables.items()
        },
    )
    determinant = only_if("n >= 4", stats.unexplained_variance_ratio("r_xz"))
    standardized_coefficients = {
        "weight_x": f"(r_xy - r_xz * r_yz) / {determinant}",
        "weight_z": f"(r_yz - r_xz * r_xy) / {determinant}",
    }
    slope_x, slope_z = (
        f"try_divide(weight_{name} * spread_y, spread_{name})" for name in "xz"
    )
    return (
        drop_incomplete_rows(activity_form, ("activity_type", *variables.values()))
        .groupBy("activity_type")
        .agg(*moments)
        .selectExpr("*", inline_rows(standardized_coefficients))
        .selectExpr(
            "activity_type",
            "n",
            f"mean_y - {slope_x} * mean_x - {slope_z} * mean_z AS intercept",
            f"{slope_x} AS tsb_coefficient",
            f"{slope_z} AS elevation_coefficient",
            "weight_x * r_xy + weight_z * r_yz AS r_squared",
        )
    )
