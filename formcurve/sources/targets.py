"""Read and write the manually maintained targets CSV."""

from pyspark.sql import DataFrame, SparkSession

from formcurve.schemas import LAYOUTS, schema_ddl

# Use spreadsheet-style quoting. Whitespace is preserved because names are matched exactly.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """Read a targets CSV, failing on a mismatched header or a non-integer bound."""
    reader = spark.read.schema(schema_ddl("targets")).options(**CSV_OPTIONS)
    return reader.csv(path, mode="FAILFAST", enforceSchema=False, multiLine=True)


def write_targets(targets_df: DataFrame, path: str) -> None:
    """Write targets to a new path as CSV for manual editing."""
    targets_df.select(*LAYOUTS["targets"]).write.options(**CSV_OPTIONS).csv(path)
