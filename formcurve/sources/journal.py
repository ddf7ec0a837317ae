"""An append-only log that commits each entry atomically as a numbered file."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from formcurve.sources.files import HadoopFiles

Entry = Mapping[str, Any]


class Journal:
    """A directory of small JSON log entries, numbered from 1. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._files = HadoopFiles(spark)
        self._known = 0

    @property
    def version(self) -> int:
        """The latest version, found by exponential search to avoid a directory listing."""
        version, step = self._known, 1
        while step:
            if self._files.exists(self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = version
        return version

    def read(self, version: int | None = None) -> Entry:
        """Read the entry at ``version`` (default: latest). Version 0 is empty."""
        version = self.version if version is None else version
        return json.loads(self._files.read_text(self._path(version))) if version else {}

    def append(self, entry: Entry, after: int) -> None:
        """Write ``entry`` as version ``after + 1``, failing if another writer already has."""
        self._files.create(self._path(after + 1), json.dumps(entry).encode())

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
