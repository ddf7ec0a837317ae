"""Queries on performance before and after training breaks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators import breaks, significance
from formcurve.operators.breaks import EFFORT_METRICS, PERFORMANCE_METRICS, Segments
from formcurve.operators.cleaning import activity_diary, filter_activities
from formcurve.operators.days import daily_load, with_calendar_date
from formcurve.queries.dates import STORED_THROUGH, WINTER_BREAK
from formcurve.sources.inputs import scan_activities

ACTIVITY_ID_COLUMNS = ("activity_id", "athlete_id", "activity_date")


def label_segments(
    spark: SparkSession, folder: str, segments: Segments = WINTER_BREAK
) -> DataFrame:
    """Label each activity as pre-break, post-break or neither."""
    return breaks.label_segments(
        _build_diary(spark, folder).select(*ACTIVITY_ID_COLUMNS), segments
    )


def days_since_start(
    spark: SparkSession, folder: str, segments: Segments = WINTER_BREAK
) -> DataFrame:
    """Return the days since the athlete resumed training for each post-break activity."""
    post_break = filter_activities(
        _build_diary(spark, folder), start=segments.post_start
    )
    return breaks.with_days_since_start(post_break).select(
        *ACTIVITY_ID_COLUMNS, "days_since_start"
    )


def training_break_study(
    spark: SparkSession, folder: str, segments: Segments = WINTER_BREAK
) -> DataFrame:
    """Run Welch's t-test on each athlete's pre- and post-break performance metrics."""
    labelled = breaks.label_segments(_build_diary(spark, folder), segments)
    return significance.welch_t_test(labelled, PERFORMANCE_METRICS)


def break_confounder_check(
    spark: SparkSession, folder: str, segments: Segments = WINTER_BREAK
) -> DataFrame:
    """Compare pre- and post-break effort, a possible confounder, for sessions with power data."""
    with_power = _build_diary(spark, folder).filter(breaks.HAS_POWER)
    return significance.segment_means(
        breaks.label_segments(with_power, segments), EFFORT_METRICS
    )


def post_break_trend(
    spark: SparkSession, folder: str, segments: Segments = WINTER_BREAK
) -> DataFrame:
    """Test for post-break trends in each athlete's efficiency, heart-rate drift and power."""
    post_break = filter_activities(
        _build_diary(spark, folder), start=segments.post_start
    )
    return significance.trend_test(post_break, PERFORMANCE_METRICS)


def post_break_effort_trend(
    spark: SparkSession, folder: str, segments: Segments = WINTER_BREAK
) -> DataFrame:
    """Fit trend lines to intensity, load and duration for post-break sessions with power data."""
    post_break = filter_activities(
        _build_diary(spark, folder), start=segments.post_start
    )
    return significance.fit_trend_lines(
        post_break.filter(breaks.HAS_POWER), EFFORT_METRICS
    )


def monthly_metric_means(
    spark: SparkSession, folder: str, segments: Segments = WINTER_BREAK
) -> DataFrame:
    """Average post-break efficiency, heart-rate drift and power by athlete and month."""
    post_break = filter_activities(
        _build_diary(spark, folder), start=segments.post_start
    )
    return breaks.means_by_month(post_break)


def metric_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage of the sparse performance metrics by athlete and month."""
    return breaks.coverage_by_month(_build_diary(spark, folder))


def training_gaps(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Find all completed training breaks of four weeks or more."""
    return breaks.find_training_breaks(
        daily_load(scan_activities(spark, folder), as_of)
    )


def longest_break_study(
    spark: SparkSession, folder: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Test for changes in performance and effort across each athlete's longest break."""
    gaps = training_gaps(spark, folder, as_of)
    return breaks.longest_break_tests(_build_diary(spark, folder, as_of), gaps)


def _build_diary(
    spark: SparkSession, folder: str, through: date | None = None
) -> DataFrame:
    return activity_diary(with_calendar_date(scan_activities(spark, folder), through))
