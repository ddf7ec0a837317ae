"""Queries on the relationship between exercise and body composition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators.body_change import body_change_tests, weigh_in_intervals
from formcurve.queries.dates import STORED_THROUGH
from formcurve.sources.inputs import scan_activities, scan_table


def body_change_study(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Test exercise between weigh-ins against changes in weight, fat and muscle, per athlete."""
    body_log = scan_table(spark, folder, "body_log_raw")
    return body_change_tests(
        weigh_in_intervals(scan_activities(spark, folder), body_log, as_of)
    )
