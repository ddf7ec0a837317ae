"""Tests for goal files, database sources and the shared work directory."""

import json
import logging
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from formcurve.plans.targets import load_targets
from formcurve.session import work_folder
from formcurve.sources.inputs import scan_targets
from formcurve.sources.targets import read_targets
from tests.awkward import build_edge_case_tables
from tests.support import create_df

HEADER = "metric,period,target_min,target_max\n"


def test_duplicate_and_missing_goals_are_logged_by_name(
    spark, warehouse, tmp_path, caplog
):
    csv_body = "exercise_minutes,day,30,\nexercise_minutes,day,20,40\nsteps,,1,2\n"
    (tmp_path / "targets.csv").write_text(HEADER + csv_body)
    with caplog.at_level(logging.WARNING):
        for _ in range(2):
            targets_df = load_targets(warehouse, scan_targets(spark, str(tmp_path)))
    assert [tuple(row) for row in targets_df.collect()] == [
        ("exercise_minutes", "day", 20, 40)
    ]
    assert "exercise_minutes per day is given 2 times" in caplog.text
    assert "exercise_calories per week is missing" in caplog.text


def test_malformed_bound_raises_instead_of_parsing_as_unbounded(spark, tmp_path):
    (tmp_path / "targets.csv").write_text(HEADER + "exercise_minutes,day,3O,40\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_targets(spark, str(tmp_path / "targets.csv")).collect()


@pytest.fixture(scope="module")
def originals(spark):
    tables = build_edge_case_tables()
    return {
        name: create_df(spark, name, tables[name])
        for name in ("activities_raw", "body_log_raw")
    }


def make_stub_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert work_folder(configured_session, "job").startswith(
        "hdfs:///shared/formcurve/job-"
    )
    assert work_folder(make_stub_session("local[2]"), "job").startswith("/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(make_stub_session("yarn"), "job")
