"""Helpers for memory-bounded Arrow batch processing and checkpointing intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcurve.shipping import ship_package
from formcurve.sources.files import materialize, staged

# Maximum bytes of text a task processes at once. A larger document gets its own slice.
SLICE_BYTES = 1 << 21

# Pass text to tasks as UTF-8 bytes, treating null as empty.
TEXT_BYTES = "CAST(coalesce(CAST(text AS STRING), '') AS BINARY) AS text"

# Clean up shuffle files after each step, so peak disk usage is that of the largest step rather
# than the sum of all steps. Keep batches small, since both the JVM and Python buffer them in full.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

ColumnBatch = dict[str, object]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column names to arrays or lists."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` total elements in a binary or list column.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        start = 0
        while start < len(end_offsets):
            max_offset = size + (end_offsets[start - 1] if start else 0)
            stop = max(
                start + 1, int(np.searchsorted(end_offsets, max_offset, "right"))
            )
            yield batch.slice(start, stop - start)
            start = stop


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Write rows to shared storage, where they survive executor loss until the application ends."""
    with step_settings(df.sparkSession):
        return materialize(df.sparkSession, df)


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`checkpoint_rows` whose staged tables are deleted on exit."""
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            with step_settings(df.sparkSession):
                return stack.enter_context(staged(df.sparkSession, df))

        yield stage


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STEP_SETTINGS`` to writes in the block, then restore the previous session config."""
    original_conf = {key: spark.conf.get(key) for key in STEP_SETTINGS}
    try:
        for key, value in STEP_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that Spark would process in a single task."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a shared file's URI to a PyArrow filesystem and path for byte-range I/O in tasks."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
