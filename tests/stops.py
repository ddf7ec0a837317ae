"""Helpers for writing streaming test input and injecting failures just before a commit."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from formcurve.sources.journal import Journal
from formcurve.sources.landing import land
from formcurve.streaming.runner import get_landing_dir
from tests.support import create_df


@contextmanager
def stop_before_commit(table_name):
    """Fail a job after it writes the table's data files but before it commits them."""
    original_append = Journal.append

    def append_or_fail(journal, entry, after):
        if journal.folder.endswith(f"/tables/{table_name}/commits"):
            raise InterruptedError(table_name)
        original_append(journal, entry, after)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Journal, "append", append_or_fail)
        yield


def write_to_landing(warehouse, schema_name, rows):
    land(
        create_df(warehouse.spark, schema_name, rows),
        schema_name,
        get_landing_dir(warehouse, schema_name),
    )


def run_with_interruptions(start_query, *table_names):
    """Fail a streaming query once before each table's commit, then run it to completion."""
    for name in table_names:
        expected_failure = pytest.raises(
            (StreamingQueryException, InterruptedError), match=name
        )
        with stop_before_commit(name), expected_failure:
            start_query().awaitTermination()
    start_query().awaitTermination()
