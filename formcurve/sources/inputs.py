"""Table readers that work on either an input directory or a warehouse.

An input directory has one Parquet dataset per table, named ``<table>.parquet``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcurve.operators.daily import MartInputs
from formcurve.operators.goals import collect_mart_goals
from formcurve.schemas import LAYOUTS, schema_ddl
from formcurve.sources.files import HadoopFiles
from formcurve.sources.targets import read_targets
from formcurve.sources.warehouse import Warehouse, input_path


def scan_table(
    spark: SparkSession, input_dir: str, table_name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema, optionally selecting only ``columns``."""
    table = Warehouse(spark, input_dir).table(table_name)
    if table.exists:
        return table.read().selectExpr(*(columns or LAYOUTS[table_name]))
    df = spark.read.schema(schema_ddl(table_name)).parquet(
        input_path(input_dir, table_name)
    )
    return df.select(*columns) if columns else df


def scan_activities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw activities table, the source of nearly all derived tables."""
    return scan_table(spark, input_dir, "activities_raw")


def scan_current_daily_mart(
    spark: SparkSession, input_dir: str, as_of: date
) -> DataFrame | None:
    """Return the daily mart if built for ``as_of`` from the latest input versions, else None."""
    warehouse = Warehouse(spark, input_dir)
    metadata = warehouse.table("daily").note
    is_current = metadata.get("as_of") == as_of.isoformat() and all(
        warehouse.table(name).version == version
        for name, version in metadata["versions"].items()
    )
    return warehouse.table("daily").read() if is_current else None


def scan_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read targets from ``targets.csv`` if it exists, otherwise from the Parquet table."""
    csv_path = input_path(input_dir, "targets", "csv")
    if HadoopFiles(spark).exists(csv_path):
        return read_targets(spark, csv_path)
    return scan_table(spark, input_dir, "targets")


def scan_mart_inputs(spark: SparkSession, input_dir: str) -> MartInputs:
    """Read all inputs needed to build the marts."""
    return MartInputs(
        activities=scan_activities(spark, input_dir),
        weather=scan_table(spark, input_dir, "weather_raw"),
        body_log=scan_table(spark, input_dir, "body_log_raw"),
        athletes=scan_table(spark, input_dir, "athletes"),
        goals=collect_mart_goals(scan_targets(spark, input_dir)),
    )
