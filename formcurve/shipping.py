"""Distribute this package to the executors so that it does not need to be installed on them."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from formcurve.sources.files import HadoopFiles, session_folder

_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package once per application. Call before any task runs its Python code."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    staging_dir = session_folder(spark, "code")
    archive_path = f"{staging_dir}/{staging_dir.rpartition('/')[2]}.zip"
    HadoopFiles(spark).create(archive_path, _build_archive(package_dir))
    sc.addPyFile(archive_path)
    _shipped_to.add(sc.applicationId)


def _build_archive(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
