"""Compare full builds with the reference mart definitions over tables loaded row by row."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from formcurve.queries import marts, quality, streams
from formcurve.queries.dates import DELIVERED_THROUGH
from tests import plain_loads as plain
from tests.support import assert_same_rows, group_rows, write_tables

ALL_LOADS = ("activities_raw", "weather_raw", "body_log_raw")

# Maps each export to its source mart and the key column that is unique per athlete.
EXPORTS = {
    "daily": ("daily_training_mart", "calendar_date"),
    "weekly": ("weekly_training_mart", "week_start"),
    "monthly": ("monthly_training_mart", "month"),
    "yearly": ("yearly_training_mart", "year"),
    "activities": ("activity_diary", "activity_id"),
}


@pytest.mark.usefixtures("checked_writes")
def test_streaming_refresh_matches_full_rebuild(spark, job_tables, tmp_path):
    loaded_tables = write_tables(
        tmp_path, **plain.load_expected_tables(job_tables, "activities_raw")
    )
    expected = loaded_tables.defined("daily_training_mart", DELIVERED_THROUGH)
    assert_same_rows(
        streams.stream_daily_mart_refresh(spark, job_tables.folder), expected
    )


def to_json_value(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="milliseconds")
    if isinstance(value, date):
        return f"{value}T00:00:00.000"
    return float(value) if isinstance(value, Decimal) else value


def assert_exports_match_marts(exported, tables, as_of):
    records_by_export = group_rows(exported, "export_name")
    for name, (mart, key) in EXPORTS.items():
        expected = []
        for athlete_id, rows in group_rows(
            tables.defined(mart, as_of), "athlete_id"
        ).items():
            rows.sort(key=lambda row: row[key])
            if name == "activities":
                rows.sort(
                    key=lambda row: row["start_date_local"] or datetime.max,
                    reverse=True,
                )
            for position, row in enumerate(rows if athlete_id is not None else [], 1):
                sort_value = to_json_value(
                    row["start_date_local" if name == "activities" else key]
                )
                expected.append(
                    {
                        "athlete_id": athlete_id,
                        "export_name": name,
                        "position": position,
                        "sort_value": sort_value and str(sort_value),
                        "null_fields": list(row.values()).count(None),
                    }
                    | {
                        f"record.{column}": to_json_value(value)
                        for column, value in row.items()
                    }
                )
        actual = records_by_export.get(name, [])
        for row in actual:
            fields = json.loads(row.pop("record"))
            row |= {f"record.{column}": value for column, value in fields.items()}
        assert_same_rows(actual, expected)


def values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=0, abs_tol=1e-6)
    return left == right


def test_null_profile_covers_all_daily_mart_columns(spark, job_tables):
    daily_rows = job_tables.defined("daily_training_mart")
    expected = [
        {
            "column_name": name,
            "data_type": data_type,
            "row_count": len(daily_rows),
            "null_count": sum(row[name] is None for row in daily_rows),
        }
        for name, data_type in marts.daily_training_mart(
            spark, job_tables.folder
        ).dtypes
    ]
    assert_same_rows(quality.daily_null_profile(spark, job_tables.folder), expected)
