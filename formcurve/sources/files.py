"""Small-file I/O and DataFrame staging on any Hadoop-compatible file system."""

import fnmatch
import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from formcurve.session import overridden, shared_folder, work_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API, using the session's Hadoop configuration.

    PySpark has no public API for this, so all direct JVM access is confined to this class.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def absolute(self, location: str) -> str:
        """Return the fully qualified path, independent of the working directory."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def make_folder(self, location: str) -> None:
        fs, path = self._locate(location)
        fs.mkdirs(path)

    def read_text(self, location: str) -> str:
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """List the names in a directory that match a glob pattern."""
        fs, path = self._locate(directory)
        return fnmatch.filter(
            (s.getPath().getName() for s in fs.listStatus(path)), pattern
        )

    def put(self, source_path: str, target_path: str) -> None:
        """Rename a file, overwriting the target. Atomic where the file system supports it."""
        (fs, source), (_, target) = self._locate(source_path), self._locate(target_path)
        if fs.getScheme() == "file":
            os.replace(
                *(fs.makeQualified(path).toUri().getPath() for path in (source, target))
            )
            return
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        context.getFileContext(fs.getUri(), self._configuration).rename(
            source, target, options
        )

    def create(self, location: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists.

        The no-overwrite guarantee requires a rename that fails on an existing target, as on
        HDFS. On an object store, two concurrent writers can both succeed.
        """
        fs, path = self._locate(location)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{location} was written by another job")

    def _locate(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path


def session_folder(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the shared work directory that is deleted on application exit."""
    fs, path = HadoopFiles(spark)._locate(work_folder(spark, prefix))
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


def materialize(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new :func:`session_folder` and read them back.

    This truncates lineage in a way that survives executor loss, and lets Spark choose join
    strategies based on the actual data size.
    """
    return _write_and_read_back(spark, rows, f"{session_folder(spark, 'staged')}/rows")


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staging directory when the context exits."""
    with temporary_folder(spark, shared_folder(spark)) as staging_dir:
        yield _write_and_read_back(spark, rows, staging_dir)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path under ``parent`` and delete it recursively on exit."""
    temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        fs, path = HadoopFiles(spark)._locate(temp_dir)
        fs.delete(path, True)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when an action ends instead of at garbage collection."""
    return overridden(spark, SHUFFLE_CLEANUP_SETTING, "true")


def write_parquet(
    rows: DataFrame, path: str, *partition_by: str, mode: str = "error"
) -> None:
    """Write Parquet and clean up shuffle files. Uses zstd because every version is retained."""
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, mode, list(partition_by) or None, compression="zstd")


def _write_and_read_back(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
