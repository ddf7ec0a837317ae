"""Check statistical tests and model fits against reference values and degenerate inputs."""

import pyarrow as pa
import pytest

from formcurve.operators import significance
from formcurve.operators.odds import fit_logistic_regression
from formcurve.operators.profiling import describe_numeric
from tests.support import collect_rows


def approx_single_row(df, *column_names):
    (row,) = collect_rows(df)
    return pytest.approx([row[name] for name in column_names], abs=1e-6)


def table(spark, **columns):
    schema = pa.schema(dict.fromkeys(columns, pa.float64()))
    return spark.createDataFrame(pa.table(columns, schema=schema))


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        ([1, 2, 3, 4, 5, None], [2, 1, 4, 3, 5, 9], [5, 3, 0.8, 0.104088]),
        ([0.1] * 5, [2, 1, 4, 3, 5], [5, None, None, None]),
        ([1, 2], [2, 1], [2, None, None, None]),
        ([0.1, 0.2, 0.3], [0.7, 0.4, 0.1], [3, 1, -1, 0]),
        (
            [1e9 + 1, 1e9 + 2, 1e9 + 3, 1e9 + 4, 1e9 + 5],
            [2, 1, 4, 3, 5],
            [5, 3, 0.8, 0.104088],
        ),
    ],
    ids=["known", "constant", "too few", "perfect", "far from zero"],
)
def test_pearson_correlation(spark, x, y, expected):
    result_df = significance.pearson_test(table(spark, x=x, y=y), "x", "y", keys=[])
    assert approx_single_row(result_df, "n", "dof", "r", "p") == expected


def test_partial_correlation_is_null_when_control_is_collinear(spark):
    df = table(spark, x=[2, 1, 4, 3, 5], y=[0.3, 0.6, 0.9, 1.2, 1.5], z=[1, 2, 3, 4, 5])
    result_df = significance.partial_corr_test(df, "y", "x", "z", keys=[])
    assert approx_single_row(result_df, "n", "dof", "r", "p") == [5, None, None, None]


def test_chi_square_applies_continuity_correction_to_2x2_table(spark):
    df = table(
        spark, a=[0] * 30 + [1] * 70, b=[0] * 10 + [1] * 20 + [0] * 30 + [1] * 40
    )
    result_df = significance.chi_square_test(df, "a", "b", keys=[])
    assert approx_single_row(result_df, "chi2", "dof", "p") == [0.446429, 1, 0.504036]


def test_welch_t_test(spark):
    df = table(spark, late=[0] * 4 + [1] * 5, watts=[1, 2, 3, 4, 2, 4, 6, 8, 10])
    labelled_df = df.selectExpr("watts", "if(late = 1, 'post', 'pre') AS segment")
    result_df = significance.welch_t_test(labelled_df, ["watts"], keys=[])
    assert approx_single_row(result_df, "pct_change", "t", "dof", "p") == [
        140,
        -2.251436,
        5.520788,
        0.069134,
    ]


def test_required_sample_sizes(spark):
    result_df = significance.with_power_analysis(
        table(spark, n=[159, 160, 4, 9], r=[0.22, -0.22, 1, 0])
    )
    actual = [
        (row["required_n"], row["underpowered"]) for row in collect_rows(result_df)
    ]
    assert actual == [(160, True), (160, False), (4, False), (None, True)]


def test_quartiles_are_interpolated(spark):
    result_df = describe_numeric(
        table(spark, rain=[0, 1, 2, 10, None]), "rain", "mm", keys=[]
    )
    assert approx_single_row(result_df, "n", "p25_mm", "p50_mm", "p75_mm") == [
        4,
        0.75,
        1.5,
        4,
    ]


def odds(spark, outcome, **predictors):
    df = table(spark, outcome=outcome, **predictors).selectExpr(
        "*", "outcome = 1 AS trained"
    )
    return {
        row["term"]: row
        for row in collect_rows(
            fit_logistic_regression(df, "trained", list(predictors))
        )
    }


def test_binary_predictor_odds_ratio_matches_contingency_table(spark):
    fit = odds(spark, [1, 0, 0, 0, 1, 1, 1, 0, 0], rain=[0] * 4 + [1] * 5)
    assert fit["intercept"]["odds_ratio"] == pytest.approx(1 / 3)
    assert fit["rain"]["odds_ratio"] == pytest.approx(4.5)
    assert fit["rain"]["std_error"] == pytest.approx((1 + 1 / 3 + 1 / 3 + 1 / 2) ** 0.5)


@pytest.mark.parametrize(
    ("outcome", "predictors"),
    [
        ([1, 1, 1], {"x": [1, 2, 3]}),
        ([1, 0, 1], {"x": [2, 2, 2]}),
        ([0, 0, 1, 1], {"x": [1, 2, 3, 4]}),
        ([0, 1, 0, 0], {"x": [0, 0, 1, 1]}),
        ([0, 1, 0, 1, 0], {"x": [1, 2, 3, 4, 5], "y": [0.2, 0.4, 0.6, 0.8, 1]}),
    ],
    ids=["one outcome", "constant", "separated", "partly separated", "collinear"],
)
def test_odds_ratios_are_null_without_unique_finite_mle(spark, outcome, predictors):
    fit = odds(spark, outcome, **predictors).values()
    estimates = {(row["n"], row["odds_ratio"], row["std_error"]) for row in fit}
    assert estimates == {(len(outcome), None, None)}


def test_logistic_regression_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("formcurve.operators.odds.MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        odds(spark, [1, 0, 0, 0, 1, 1, 1, 0, 0], rain=[0] * 4 + [1] * 5)
