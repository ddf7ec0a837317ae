"""Landing zones: directories that hold raw payloads until a job ingests them."""

from pyspark.sql import DataFrame, SparkSession

from formcurve.schemas import LAYOUTS, schema_ddl
from formcurve.sources.files import HadoopFiles, write_parquet

# Cap the micro-batch size so that a backlog is processed and committed incrementally.
MAX_BATCH_BYTES = 256 * 1024**3


def land(payloads_df: DataFrame, schema_name: str, folder: str) -> None:
    """Append raw payloads to a landing directory."""
    write_parquet(payloads_df.selectExpr(*LAYOUTS[schema_name]), folder, mode="append")


def read_landed(spark: SparkSession, schema_name: str, folder: str) -> DataFrame:
    """Read all payloads in a landing directory."""
    return spark.read.schema(schema_ddl(schema_name)).parquet(folder)


def stream_landed(spark: SparkSession, schema_name: str, folder: str) -> DataFrame:
    """Read a landing directory as a stream that processes each file once."""
    HadoopFiles(spark).make_folder(folder)
    reader = spark.readStream.schema(schema_ddl(schema_name)).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(folder)


def read_activity_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved activity API responses (``<athlete>/*.json``) as payload rows."""
    return _read_saved_responses(spark, folder).withColumnRenamed(
        "asked_for", "polled_athlete_id"
    )


def read_weather_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved weather archive responses (``<location>/*.json``) as payload rows."""
    id_expr = "coalesce(try_cast(asked_for AS bigint), raise_error('No location: ' || asked_for))"
    responses_df = _read_saved_responses(spark, folder)
    return responses_df.selectExpr("* EXCEPT (asked_for)", f"{id_expr} AS location_id")


def _read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, using its mtime as ``pulled_at`` and a path/mtime hash as its ID."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
    return reader.text(folder, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS payload_id",
        "element_at(split(_metadata.file_path, '/'), -2) AS asked_for",
        "_metadata.file_modification_time AS pulled_at",
        "200 AS http_status",
        "value AS body",
    )
