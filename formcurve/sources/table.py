"""A partitioned, copy-on-write Parquet table with atomic commits.

Spark cannot overwrite files it is reading, and an interrupted overwrite loses data. Each write
therefore puts the affected partitions in a new directory, then commits a small manifest mapping
each current partition to its directory. A read is a single scan. Files are never deleted.

A keyed write scans its partitions once. It copies most rows unchanged and stages the candidates
that may match the keys, then appends the rewritten rows, flagged in the hidden ``is_near`` column.
The staged and flagged rows also serve as the write's before and after images.
"""

import math
import uuid
from collections.abc import Callable, Iterable
from datetime import date
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession

from formcurve.functions.expressions import aliased_columns
from formcurve.operators.sieve import split_by_bloom_filter
from formcurve.session import overridden
from formcurve.sources.files import HadoopFiles, staged, write_parquet
from formcurve.sources.journal import Entry, Journal
from formcurve.sources.partitions import (
    OVERFLOW_PARTITION,
    FALLBACK_PARTITION,
    Partitioning,
    first_day,
)

CommitMetadata = Entry

# Pairs of (partition value, ID of the write that holds the partition).
Writes = list[tuple[int, str]]

# A copy task keeps a file open for up to this many partitions before falling back to a sort.
OPEN_FILES = 100
MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class Table:
    """A versioned table stored under ``path``. Assumes one writer at a time.

    Each commit carries metadata (``note``) in which a job records its progress. The metadata is
    committed atomically with the data, so the two are always consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning = Partitioning(),
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.key = list(partitioning.key)
        self._files = HadoopFiles(spark)
        self._commits = Journal(spark, f"{path}/commits")
        # Versions are immutable, so their file listings can be cached.
        self._scan = lru_cache(maxsize=4)(self._open)

    @property
    def version(self) -> int:
        return self._commits.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def note(self) -> CommitMetadata:
        return self._commits.read().get("note", {})

    def read(self, version: int | None = None, since: date | None = None) -> DataFrame:
        """Read a version (default: latest), pruning periods before the one containing ``since``."""
        predicate = (
            f"period >= {self.partitioning.period_of(since)}" if since else "true"
        )
        return self._rows(version or self.version, predicate)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that the given keys map to."""
        return self._rows(self.version, self._among(self._partitions_of(keys_df)))

    def written_since(
        self, version: int, until: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return before and after snapshots of partitions written since ``version`` (may be 0)."""
        until = until or self.version
        predicate = self._among(self._written_between(version, until))
        after_df = self._rows(until, predicate)
        return (
            self._rows(version, predicate) if version else after_df.filter("false")
        ), after_df

    def changed_since(
        self, version: int, until: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`written_since`, but exclude most rows that were copied unchanged.

        The same rows are dropped from both sides, so the diff matches that of the full versions.
        After a single keyed write, the copied rows are not read at all.
        """
        until = until or self.version
        before_df, after_df = self.written_since(version, until)
        commits = [self._commits.read(v + 1) for v in range(version, until)]
        write_ids = [commit.get("keys") for commit in commits]
        if not write_ids or not all(write_ids):
            return before_df, after_df
        if len(commits) == 1 and commits[0].get("set_aside"):
            rewritten_df = self._rows(until, f"write = '{write_ids[0]}' AND is_near")
            return self._set_aside(write_ids[0], like=before_df), rewritten_df
        reader = self.spark.read.schema(after_df[self.key].schema)
        keys_df = reader.parquet(*map(self._keys_folder, write_ids))
        return (
            split_by_bloom_filter(before_df, keys_df)[0],
            split_by_bloom_filter(after_df, keys_df)[0],
        )

    def first_day_written_since(self, version: int) -> date | None:
        """Return the start date of the earliest period written since ``version``, or None."""
        periods = self._written_between(version, self.version)
        return min(
            map(first_day, [FALLBACK_PARTITION] if periods is None else periods),
            default=None,
        )

    def folders_in_use(self, version: int | None = None) -> list[str]:
        """List a version's directories (default: latest). A retention job may expire the rest."""
        commit = self._commits.read(version)
        column = self.partitioning.outermost
        if "adopted" in commit:
            return [commit["adopted"]]
        return [
            f"{self.path}/data/write={write_id}/{column}={value}"
            for value, write_id in commit["writes"]
        ]

    def adopt(self, source_dir: str, schema: str) -> None:
        """Register existing files, read-only, as the first version. The first update copies them."""
        if not self._files.exists(source_dir):
            raise FileNotFoundError(
                f"There is nothing at {source_dir} to start {self.path} from"
            )
        self._commits.append(
            {"adopted": self._files.absolute(source_dir), "schema": schema}, after=0
        )

    def replace(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        since: date | None = None,
    ) -> None:
        """Overwrite the whole table, or only the period containing ``since`` and later ones."""
        version = self.version
        first_period = self.partitioning.period_of(since) if since else -math.inf
        retained = [
            (period, write_id)
            for period, write_id in self._writes(version)
            if period < first_period
        ]
        commit = self._write(uuid.uuid4().hex, retained, df)
        self._commits.append({**commit, "note": metadata or {}}, after=version)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Replace the rows matching ``keys_df`` with the result of applying ``transform`` to them.

        ``transform`` may also receive Bloom filter false positives and must return them unchanged.
        All other rows in the affected partitions are copied file to file, without a shuffle.
        """
        version = self.version
        last_commit = self._commits.read(version)
        write_id = uuid.uuid4().hex
        keys_df = self._noted_keys(keys_df, version, write_id)
        key_counts = self._partitions_of(keys_df)
        affected = None if "adopted" in last_commit else set(key_counts)
        retained = [
            (value, write_id)
            for value, write_id in self._writes(version)
            if value not in affected
        ]
        existing_df = self._rows(version, self._among(affected))
        num_keys = sum(key_counts.values())
        copy_directly = not (
            "adopted" in last_commit and self._is_scattered(existing_df)
        )
        if copy_directly:
            candidates_df, _ = split_by_bloom_filter(
                existing_df, keys_df, num_keys, partial(self._copy, write_id)
            )
            output_df = transform(candidates_df).selectExpr("*", "true AS is_near")
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(
                existing_df, keys_df, num_keys
            )
            output_df = transform(candidates_df).unionByName(
                unmatched_df, allowMissingColumns=True
            )
        commit = {
            **self._write(write_id, retained, output_df),
            "keys": write_id,
            "set_aside": copy_directly,
        }
        self._commits.append(
            {**commit, "note": metadata or last_commit.get("note", {})}, after=version
        )

    def upsert(
        self,
        df: DataFrame,
        withdrawn: DataFrame | None = None,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, and delete ``withdrawn`` keys."""
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to change it by")
        if not self.exists:
            self.replace(df, metadata)
            return
        flagged_df = df.selectExpr("*", "true AS is_written")
        if withdrawn is not None:
            flagged_df = flagged_df.unionByName(
                withdrawn[self.key], allowMissingColumns=True
            )
        with staged(self.spark, flagged_df) as changes_df:
            keys_df = changes_df[self.key]
            upserts_df = changes_df.filter("is_written").drop("is_written")
            self.rewrite(
                keys_df,
                lambda old_df: upserts_df.unionByName(
                    old_df.join(keys_df, self.key, "left_anti")
                ),
                metadata,
            )

    def _data_folder(self, write_id: str) -> str:
        return f"{self.path}/data/write={write_id}"

    def _aside_folder(self, write_id: str) -> str:
        return f"{self._data_folder(write_id)}/{self.partitioning.outermost}={OVERFLOW_PARTITION}"

    def _keys_folder(self, write_id: str) -> str:
        return f"{self.path}/keys/{write_id}"

    def _noted_keys(self, keys_df: DataFrame, version: int, write_id: str) -> DataFrame:
        """Cast a write's keys to the table's types, save them with the table and read them back."""
        schema = self._scan(version)[self.key].schema
        keys_dir = self._keys_folder(write_id)
        typed_df = keys_df.select(
            *(keys_df[field.name].cast(field.dataType) for field in schema)
        )
        write_parquet(typed_df, keys_dir)
        return self.spark.read.schema(schema).parquet(keys_dir)

    def _writes(self, version: int) -> Writes:
        return list(map(tuple, self._commits.read(version).get("writes", [])))

    def _written_between(self, since: int, until: int) -> set[int] | None:
        """Return the partitions that differ between two versions. None means all partitions."""
        if since < until and "writes" not in self._commits.read(since):
            return None
        return {value for value, _ in {*self._writes(since)} ^ {*self._writes(until)}}

    def _partitions_of(self, keys_df: DataFrame) -> dict[int, int]:
        """Count the given keys per top-level partition."""
        partition_expr = self.partitioning.columns[self.partitioning.outermost]
        return dict(
            keys_df.groupBy(*aliased_columns(value=partition_expr)).count().collect()
        )

    def _is_scattered(self, df: DataFrame) -> bool:
        """Return whether copying without a shuffle would make a task write too many small files."""
        files_df = df.select(
            *aliased_columns(task="spark_partition_id()", **self.partitioning.columns)
        )
        return (
            not files_df.distinct()
            .groupBy("task")
            .count()
            .filter(f"count > {OPEN_FILES}")
            .isEmpty()
        )

    def _among(self, partitions: Iterable[int] | None) -> str:
        if partitions is None:
            return "true"
        in_list = ", ".join(map(str, sorted(partitions)))
        return f"{self.partitioning.outermost} IN ({in_list})" if in_list else "false"

    def _rows(self, version: int, predicate: str) -> DataFrame:
        hidden_columns = ("is_near", "write", *self.partitioning.columns)
        return self._scan(version).filter(predicate).drop(*hidden_columns)

    def _open(self, version: int) -> DataFrame:
        if version == 0:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        commit = self._commits.read(version)
        columns = self.partitioning.columns
        if "adopted" in commit:
            df = self.spark.read.schema(commit["schema"]).parquet(commit["adopted"])
            return df.select("*", *aliased_columns(**columns))
        hidden_fields = (
            "is_near boolean",
            "write string",
            *(f"{name} int" for name in columns),
        )
        schema = ", ".join([commit["schema"], *hidden_fields])
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*self.folders_in_use(version))

    def _copy(self, write_id: str, flagged_df: DataFrame) -> DataFrame:
        """Copy existing rows, staging those flagged ``is_near`` separately and returning them.

        The rows are already clustered by partition, so they are written without a shuffle.
        """
        columns = self.partitioning.columns
        exprs = {
            name: f"if(is_near, {OVERFLOW_PARTITION}, {expr})"
            for name, expr in columns.items()
        }
        with overridden(
            flagged_df.sparkSession, MAX_CONCURRENT_WRITERS_CONF, str(OPEN_FILES + 1)
        ):
            write_parquet(
                flagged_df.select("*", *aliased_columns(**exprs)),
                self._data_folder(write_id),
                *columns,
            )
        self._files.make_folder(self._aside_folder(write_id))
        return self._set_aside(write_id, like=flagged_df)

    def _set_aside(self, write_id: str, like: DataFrame) -> DataFrame:
        """Read the rows staged in a write's overflow partition, using the schema of ``like``."""
        return self.spark.read.schema(like.schema).parquet(
            self._aside_folder(write_id)
        )[like.columns]

    def _write(self, write_id: str, retained: Writes, df: DataFrame) -> Entry:
        """Write ``df``, rebalanced by partition to split large ones, and return the commit entry."""
        columns = self.partitioning.columns
        data_dir = self._data_folder(write_id)
        output_df = df.select("*", *aliased_columns(**columns))
        if self.partitioning.by_id or self.partitioning.by_date:
            output_df = output_df.hint("rebalance", *columns).sortWithinPartitions(
                *columns, *self.key
            )
        write_parquet(output_df, data_dir, *columns, mode="append")
        partitions = {
            int(name.partition("=")[2]) for name in self._files.names(data_dir, "*=*")
        }
        writes = sorted(
            [
                *retained,
                *((value, write_id) for value in partitions - {OVERFLOW_PARTITION}),
            ]
        )
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in df.drop("is_near").dtypes
        )
        return {"writes": writes, "schema": schema}
