"""Run the full analysis over the materialized marts."""

from datetime import date

from pyspark.sql import DataFrame

from formcurve.operators.breaks import Segments
from formcurve.operators.cleaning import activity_diary
from formcurve.operators.findings import build_athlete_findings
from formcurve.sources.warehouse import Warehouse


def write_findings(warehouse: Warehouse, segments: Segments) -> DataFrame:
    """Write and return each athlete's findings as of the latest build. No other table changes."""
    daily_table = warehouse.table("daily")
    daily_df = daily_table.read()
    build_metadata = daily_table.note
    activities = warehouse.table("activities_raw").read(
        build_metadata["versions"]["activities_raw"]
    )
    diary = activity_diary(activities)
    series_df = warehouse.table("load_series").read()
    as_of = date.fromisoformat(build_metadata["as_of"])
    return warehouse.store(
        "findings", build_athlete_findings(diary, series_df, daily_df, as_of, segments)
    )
