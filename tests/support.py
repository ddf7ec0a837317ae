"""Helpers for building small test inputs and comparing results as Python rows."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from formcurve.queries import definitions
from formcurve.queries.dates import STORED_THROUGH
from formcurve.schemas import LAYOUTS, schema_ddl
from formcurve.sources.warehouse import Warehouse

Row = dict

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(4,1)": pa.decimal128(4, 1),
}


class InputTables:
    """A directory of Parquet input tables, also readable as Python rows and through DuckDB."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._database = duckdb.connect()
        self._results: dict[str, pa.Table] = {}
        for name in LAYOUTS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def rows(self, table: str) -> list[Row]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def defined(self, relation: str, as_of: date = STORED_THROUGH) -> list[Row]:
        """Run the relation's SQL definition in DuckDB and return its rows, caching the result."""
        statement = definitions.build_statement(relation, as_of)
        if statement not in self._results:
            self._results[statement] = pa.table(self._database.sql(statement))
        return self._results[statement].to_pylist()


def create_arrow_table(schema_name: str, rows: Iterable[Row]) -> pa.Table:
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in LAYOUTS[schema_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **rows_by_table: Iterable[Row]) -> InputTables:
    """Write the input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in LAYOUTS:
        table = create_arrow_table(name, rows_by_table.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=1000)
    return InputTables(str(folder))


def create_df(spark: SparkSession, schema_name: str, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema_name, rows), schema_ddl(schema_name)
    )


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_activity(
    activity_id: str, start: str | None, athlete_id: str | None = "a", **values
) -> Row:
    return {
        "activity_id": activity_id,
        "athlete_id": athlete_id,
        "start_date_local": start and datetime.fromisoformat(start),
        "raw_json": "{}",
        "pulled_at": parse_utc("2026-10-14"),
    } | values


def body_log(
    athlete_id: str,
    log_date: str,
    weight_kg: str,
    body_fat_pct=None,
    muscle_mass_kg=None,
) -> Row:
    return {
        "athlete_id": athlete_id,
        "log_date": date.fromisoformat(log_date),
        "weight_kg": Decimal(weight_kg),
        "body_fat_pct": body_fat_pct and Decimal(body_fat_pct),
        "muscle_mass_kg": muscle_mass_kg and Decimal(muscle_mass_kg),
        "logged_at": datetime.fromisoformat(log_date),
    }


def payload(
    payload_id: int, body: str | None, pulled_at: str = "2026-10-20", **values
) -> Row:
    return {
        "payload_id": payload_id,
        "polled_athlete_id": "a",
        "location_id": 1,
        "pulled_at": parse_utc(pulled_at),
        "http_status": 200,
        "body": body,
    } | values


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def unreadable(folders: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the data files in the given directories to verify they are not read."""
    files = [path for folder in folders for path in Path(folder).rglob("[!._]*.*")]
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    try:
        for path, content in original_contents.items():
            path.write_bytes(b"?" * len(content))
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def read_exported_records(warehouse: Warehouse, export_name: str) -> list[Row]:
    """Read an export's JSON Lines records, ordered by file path and then by line."""
    files = sorted(Path(warehouse.root, "dashboard", export_name).rglob("*.json"))
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested-loop join, row-wise Python UDF or single-partition sort."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def collect_rows(result: DataFrame | Iterable[Row]) -> list[Row]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def select_columns(rows: Iterable[Row], columns: Iterable[str]) -> list[Row]:
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows: Iterable[Row], *key_columns: str) -> dict:
    groups: dict = {}
    for row in rows:
        values = tuple(row[name] for name in key_columns)
        groups.setdefault(values if len(key_columns) > 1 else values[0], []).append(row)
    return groups


def assert_same_rows(
    actual: DataFrame | Iterable[Row],
    expected: DataFrame | Iterable[Row],
    tolerance: float = 1e-9,
    key: Sequence[str] = (),
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    key = key or [name for name in actual[0] if name not in float_columns]

    def sort_key(row: Row) -> list:
        return [(row[name] is None, row[name]) for name in key]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                is_match = math.isclose(
                    value, expected_row[name], rel_tol=tolerance, abs_tol=1e-11
                )
            else:
                is_match = value == expected_row[name]
            assert (
                is_match
            ), f"{name}: {value!r} is not {expected_row[name]!r}\n got {actual_row}\n not {expected_row}"
