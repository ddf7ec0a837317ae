"""Change sources for the live tables: versioned table snapshots and per-stream keyed state.

Recomputing results from these sources, rather than accumulating them batch by batch, counts each
row once even if it is delivered repeatedly, and picks up later updates to it.
"""

from datetime import date

from pyspark.sql import DataFrame

from formcurve.operators.changes import snapshot_changes
from formcurve.operators.upsert import MergeRule
from formcurve.plans.ingest import merge_into
from formcurve.sources.table import Table
from formcurve.sources.warehouse import PARTITIONINGS, Warehouse
from formcurve.streaming.runner import read_landing_stream


class TrackedSnapshot:
    """A snapshot of a table's key and ``value_columns``, pinned to its current version."""

    def __init__(self, table: Table, value_columns: tuple[str, ...]) -> None:
        self.path = table.path
        self.version = table.version
        self._table = table
        self._columns = (*table.key, *value_columns)

    def read(self, since: date | None = None) -> DataFrame:
        return self._table.read(self.version, since).select(*self._columns)

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows added and removed since ``version``; an update yields one of each."""
        snapshots = self._table.changed_since(version, until=self.version)
        return snapshot_changes(*(df.select(*self._columns) for df in snapshots))


class KeyedStateStore:
    """A state table holding the latest landed ``value_columns`` per key, by ``pulled_at``."""

    def __init__(
        self,
        warehouse: Warehouse,
        stream_name: str,
        table_name: str,
        value_columns: tuple[str, ...],
    ) -> None:
        path = warehouse.path("ledgers", stream_name, table_name)
        partitioning = PARTITIONINGS[table_name]
        self.table = Table(warehouse.spark, path, partitioning)
        self._warehouse = warehouse
        self._layout = table_name
        columns = (*partitioning.key, *value_columns, "pulled_at")
        self._rule = MergeRule(columns, partitioning.key, delivery="0L", position="0")

    def arrivals(self) -> DataFrame:
        """Return the input stream, projected here as Spark does not prune micro-batch columns."""
        return read_landing_stream(self._warehouse, self._layout).select(
            *self._rule.columns
        )

    def record(self, batch_df: DataFrame) -> None:
        merge_into(self.table, batch_df, self._rule)
