"""SparkSession setup, the shared work directory, and helpers for running multiple actions."""

import atexit
import functools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Configs that must be set at startup. Streaming queries run the same plans for every
# micro-batch, so the codegen cache is larger than the default.
START_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster overrides them. Date spines expand severalfold after
# their last shuffle, so avoid coalescing small partitions. A table's early periods hold a few
# dozen small files, which are cheap to open and faster to list on the driver than in a job.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Active overrides: (session, config key) -> (reference count, original value).
_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("formcurve")
    if master:
        builder = builder.master(master)
    settings = START_SETTINGS | (settings or {})
    spark = builder.config(map=settings).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if name not in settings and not submitted_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under :func:`shared_folder`."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """The library's place in the folder that ``spark.checkpoint.dir`` shares between executors.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = _temporary_folder()
    return f"{root.rstrip('/')}/formcurve"


@functools.cache
def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="formcurve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Blocks on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. If contexts overlap, the last to exit restores it."""
    with _overrides_lock:
        ref_count, original_value = _overrides.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        spark.conf.set(name, value)
        _overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop((spark, name))
            if ref_count > 1:
                _overrides[spark, name] = ref_count - 1, original_value
            else:
                spark.conf.set(name, original_value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
