"""Data profiling: null counts, value frequencies and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formcurve.functions.expressions import inline_rows, literal, aliased_columns
from formcurve.functions.statistics import sample_variance
from formcurve.operators.days import ATHLETE_KEY
from formcurve.operators.skew import with_position


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's data type, total row count and null count in a single scan."""
    counts_sql = ", ".join(f"count(`{name}`)" for name in df.columns)
    profile_rows = [
        {
            "column_name": literal(name),
            "data_type": literal(data_type),
            "row_count": "total",
            "null_count": f"total - present[{index}]",
        }
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    totals = df.agg(*aliased_columns(total="count(*)", present=f"array({counts_sql})"))
    return totals.selectExpr(inline_rows(*profile_rows))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``frequency`` of each non-null value, cast to string, in each given column."""
    value_rows = [
        {"column_name": literal(name), "value": f"string(`{name}`)"} for name in columns
    ]
    return (
        df.selectExpr(inline_rows(*value_rows))
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(*aliased_columns(frequency="count(*)"))
    )


def rank_frequencies(counts: DataFrame) -> DataFrame:
    """Rank :func:`value_counts` within each column by descending frequency, breaking ties by value.

    A free-text column can have as many distinct values as rows, so ranking is split into buckets.
    """
    bucket_expr = "struct(-frequency, left(value, 2))"
    return with_position(counts, ["column_name"], bucket_expr, "value").selectExpr(
        *counts.columns, "int(position) AS frequency_rank"
    )


def describe_numeric(
    days: DataFrame, column: str, unit: str, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles per group, named like ``mean_<unit>``.

    Exact quartiles hold a group's distinct values in memory, which is fine for one athlete's days.
    For larger groups, use :func:`~formcurve.operators.population.profile_values`.
    """
    quartiles = f"percentile({column}, array(0.25, 0.5, 0.75))"
    statistics = {
        "mean": f"avg({column})",
        "stddev": f"sqrt({sample_variance(column)})",
        "min": f"min({column})",
        **{
            name: f"{quartiles}[{index}]"
            for index, name in enumerate(("p25", "p50", "p75"))
        },
        "max": f"max({column})",
    }
    aggregations = {f"{name}_{unit}": expr for name, expr in statistics.items()}
    return days.groupBy(*keys).agg(
        *aliased_columns(n=f"count({column})", **aggregations)
    )
