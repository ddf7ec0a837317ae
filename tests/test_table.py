"""Tests for table upserts, partition pruning, version history and write atomicity."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from formcurve.sources.files import staged
from formcurve.sources.partitions import IDS_PER_RANGE, Partitioning
from formcurve.sources.table import Table
from tests.support import get_physical_plan, unreadable


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), Partitioning(("id",), by_id="id"))


def create_id_value_df(spark, *rows):
    values = ", ".join(f"({key}, '{value}')" for key, value in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS pairs(id, value)")


def contents(rows):
    return sorted(map(tuple, rows.collect()))


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, table):
    second_range_id = IDS_PER_RANGE
    third_range_id = 2 * IDS_PER_RANGE
    table.replace(
        create_id_value_df(
            spark, (1, "a"), (second_range_id, "b"), (third_range_id, "c")
        )
    )
    unaffected_dir = table.folders_in_use()[1]
    with unreadable([unaffected_dir]):
        table.upsert(
            create_id_value_df(spark, (2, "d")),
            withdrawn=create_id_value_df(spark, (third_range_id, "")),
        )
        before, after = map(contents, table.written_since(1))
    assert (before, after) == ([(1, "a"), (third_range_id, "c")], [(1, "a"), (2, "d")])
    assert table.folders_in_use()[1:] == [unaffected_dir]
    assert contents(table.read()) == [(1, "a"), (2, "d"), (second_range_id, "b")]


def test_date_partitions_are_pruned_and_replaced_from_start_date(spark, tmp_path):
    table = Table(spark, str(tmp_path / "days"), Partitioning(("id",), by_date="id"))
    table.replace(
        create_id_value_df(
            spark, *((f"DATE '2026-{month}-15'", "old") for month in (3, 4, 8))
        )
    )
    table.replace(
        create_id_value_df(spark, ("DATE '2026-06-30'", "new")), since=date(2026, 5, 20)
    )
    assert contents(table.read()) == [
        (date(2026, 3, 15), "old"),
        (date(2026, 6, 30), "new"),
    ]
    assert list(map(table.first_day_written_since, (1, 2))) == [date(2026, 4, 1), None]
    recent_df = table.read(since=date(2026, 6, 1))
    assert re.search(
        r"PartitionFilters: \[[^]]*period#\d+ >= 202604", get_physical_plan(recent_df)
    )


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(create_id_value_df(spark, (1, "a")))
    failing_df = spark.range(4).selectExpr(
        "int(id)", "if(id < 3, 'x', raise_error('stop')) AS value"
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException):
            write(failing_df)
    reopened_table = Table(spark, table.path, table.partitioning)
    assert (reopened_table.version, contents(reopened_table.read())) == (1, [(1, "a")])


def test_adopt_and_upsert_do_not_modify_source_files(spark, table, tmp_path):
    source_dir = tmp_path / "source"
    create_id_value_df(spark, (IDS_PER_RANGE, "a"), (2, "b")).write.parquet(
        str(source_dir)
    )
    original_files = {path: path.read_bytes() for path in source_dir.iterdir()}
    table.adopt(str(source_dir), "id int, value string")
    table.upsert(create_id_value_df(spark, (2, "c")))
    assert contents(table.read()) == [(2, "c"), (IDS_PER_RANGE, "a")]
    assert all(folder.startswith(table.path) for folder in table.folders_in_use())
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == original_files


def test_adopt_rejects_missing_directory(table, tmp_path):
    with pytest.raises(FileNotFoundError):
        table.adopt(str(tmp_path / "missing"), "id int, value string")
    assert not table.exists


def test_read_raises_when_table_does_not_exist(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_concurrent_write_conflict_rejects_second_commit(spark, table):
    table.replace(create_id_value_df(spark, (1, "a")))
    updates_df = create_id_value_df(spark, (3, "late"))

    def merge_after_concurrent_write(existing_df):
        Table(spark, table.path, table.partitioning).upsert(
            create_id_value_df(spark, (2, "rival"))
        )
        return existing_df.union(updates_df)

    with pytest.raises(FileExistsError):
        table.rewrite(updates_df, merge_after_concurrent_write)
    assert contents(table.read()) == [(1, "a"), (2, "rival")]


def test_staging_directory_is_removed_on_exit(spark):
    with staged(spark, create_id_value_df(spark, (1, "a"))) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.exists()
    assert not staging_dir.exists()
