"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os
from functools import cache
from pathlib import Path

import pytest

from formcurve.session import build_session
from formcurve.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.support import InputTables, assert_scalable_plan, write_tables

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{EDGE_CASE_DATASET}",
        help=f"table sets to compare on: folders in TEST_DATA_DIR, or '{EDGE_CASE_DATASET}' for built rows",
    )


def pytest_generate_tests(metafunc):
    """Run query tests on every dataset, and the slower end-to-end job tests on the last only."""
    datasets = metafunc.config.getoption("--tables").split(",")
    for fixture, selected_datasets in (
        ("tables", datasets),
        ("job_tables", datasets[-1:]),
    ):
        if fixture in metafunc.fixturenames:
            metafunc.parametrize(
                fixture, selected_datasets, indirect=True, scope="session"
            )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST; results must not depend on the session zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table_set(tmp_path_factory):
    @cache
    def get_dataset(name: str) -> InputTables:
        if name == EDGE_CASE_DATASET:
            return write_tables(
                tmp_path_factory.mktemp(EDGE_CASE_DATASET), **build_edge_case_tables()
            )
        return InputTables(str(Path(os.environ["TEST_DATA_DIR"]) / name))

    return get_dataset


@pytest.fixture(scope="session")
def tables(request, table_set) -> InputTables:
    return table_set(request.param)


@pytest.fixture(scope="session")
def job_tables(request, table_set) -> InputTables:
    return table_set(request.param)


@pytest.fixture(scope="session")
def awkward(table_set) -> InputTables:
    return table_set(EDGE_CASE_DATASET)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def checked_writes(spark, monkeypatch):
    """Check the plan of every DataFrame a job writes; its result's plan has only the final scan."""
    df_class, written_dfs = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_with_plan_check(df):
        assert_scalable_plan(df)
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_with_plan_check))
    yield
    assert written_dfs
