"""Train next-day forecasting models on all athletes' history and evaluate them on the holdout."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import aliased_columns
from formcurve.operators.calendars import fill_calendar
from formcurve.operators.days import ATHLETE_KEY, ATHLETE_DAY_KEY, daily_load
from formcurve.operators.forecasts import (
    ACTIVE_FLAG_EXPR,
    classification_scores,
    with_holdout_flag,
)
from formcurve.operators.habits import ACTIVITY_FEATURES, LOAD_FEATURES, with_habits
from formcurve.sources.files import staged
from formcurve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Light regularization keeps both solutions unique when short histories make features collinear.
REG_PARAM = 1e-4


@dataclass(frozen=True)
class Forecaster:
    """A model's estimator, label and features, and the output columns derived from ``forecast``."""

    name: str
    estimator: Estimator
    label: str
    baseline: str
    features: Mapping[str, str]
    model_output: Column
    untrained_forecast: str
    results: Mapping[str, str]


def forecast_load(
    warehouse: Warehouse, activities: DataFrame, as_of: date
) -> DataFrame:
    """Train and save a daily load regressor, then write its holdout forecasts and metrics."""
    forecaster = Forecaster(
        name="load",
        estimator=LinearRegression(solver="normal", regParam=REG_PARAM),
        label="daily_training_load",
        baseline="baseline_load",
        features=LOAD_FEATURES,
        model_output=F.col("prediction"),
        untrained_forecast="weekday_load",
        results={"predicted_load": "greatest(forecast, 0D)"},
    )
    forecasts_df = _train_and_forecast(warehouse, forecaster, activities, as_of)
    forecast_exprs = {
        "model": "predicted_load",
        "baseline": "baseline_load",
        "zero": "0",
    }
    rmse_exprs = {
        f"{name}_rmse": f"sqrt(avg(pow(daily_training_load - {forecast}, 2)))"
        for name, forecast in forecast_exprs.items()
    }
    athlete_rmse_df = forecasts_df.groupBy(*ATHLETE_KEY).agg(
        *aliased_columns(**rmse_exprs)
    )
    _report_scores(
        warehouse,
        forecaster,
        athlete_rmse_df,
        {name: f"avg({name})" for name in rmse_exprs},
    )
    return forecasts_df


def forecast_active_days(
    warehouse: Warehouse, activities: DataFrame, as_of: date
) -> DataFrame:
    """Train and save an active-day classifier, then write its holdout forecasts and metrics."""
    forecaster = Forecaster(
        name="active_day",
        estimator=LogisticRegression(
            family="binomial", regParam=REG_PARAM, maxIter=25, tol=1e-5
        ),
        label="is_active_day",
        baseline="baseline_rate",
        features=ACTIVITY_FEATURES,
        model_output=vector_to_array(F.col("probability"))[1],
        untrained_forecast="weekday_rate",
        results={"probability": "forecast", "predicted_active": "forecast >= 0.5"},
    )
    forecasts_df = _train_and_forecast(warehouse, forecaster, activities, as_of)
    score_exprs = {
        **classification_scores("is_active_day", "predicted_active"),
        "model_brier": f"avg(pow(probability - {ACTIVE_FLAG_EXPR}, 2))",
        "baseline_brier": f"avg(pow(baseline_rate - {ACTIVE_FLAG_EXPR}, 2))",
    }
    _report_scores(warehouse, forecaster, forecasts_df, score_exprs)
    return forecasts_df


def _train_and_forecast(
    warehouse: Warehouse, forecaster: Forecaster, activities: DataFrame, as_of: date
) -> DataFrame:
    """Train on the days before the holdout, then write and return the holdout forecasts.

    Falls back to the weekday-based estimate when there is no training data.
    """
    passthrough_cols = (*ATHLETE_DAY_KEY, forecaster.label, forecaster.baseline)
    calendar_df = with_habits(fill_calendar(daily_load(activities), as_of))
    examples_df = with_holdout_flag(calendar_df, as_of).select(
        *passthrough_cols,
        "in_holdout",
        *aliased_columns(forecast=forecaster.untrained_forecast, **forecaster.features),
    )
    feature_vector = array_to_vector(F.array(*forecaster.features)).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(forecaster.features)}}
    )
    with staged(warehouse.spark, examples_df) as staged_df:
        features_df = staged_df.select(
            "*", feature_vector, *aliased_columns(label=f"double({forecaster.label})")
        )
        train_df, holdout_df = features_df.filter("NOT in_holdout"), features_df.filter(
            "in_holdout"
        )
        if train_df.isEmpty():
            log.warning(
                "No day precedes the holdout, so no %s model is trained",
                forecaster.name,
            )
        else:
            model = _fit_and_save_model(warehouse, forecaster, train_df)
            holdout_df = model.transform(holdout_df).withColumn(
                "forecast", forecaster.model_output
            )
        forecasts_df = holdout_df.select(
            *passthrough_cols, *aliased_columns(**forecaster.results)
        )
        return warehouse.store(f"{forecaster.name}_forecasts", forecasts_df)


def _fit_and_save_model(
    warehouse: Warehouse, forecaster: Forecaster, train_df: DataFrame
) -> Model:
    """Fit and save the model, then reload it from storage and return it."""
    path = warehouse.new_path("models", forecaster.name)
    model = forecaster.estimator.fit(train_df)
    model.save(path)
    log.info("Saved the %s model to %s", forecaster.name, path)
    return type(model).load(path)


def _report_scores(
    warehouse: Warehouse,
    forecaster: Forecaster,
    df: DataFrame,
    score_exprs: Mapping[str, str],
) -> None:
    scores_df = warehouse.store(
        f"{forecaster.name}_forecast_scores", df.agg(*aliased_columns(**score_exprs))
    )
    log.info("Scores of the %s model: %s", forecaster.name, scores_df.first().asDict())
