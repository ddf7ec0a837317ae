"""Unique and not-null key tests that marts must pass before being published to the dashboard."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from formcurve.functions.expressions import literal, is_in
from formcurve.operators.quality import count_key_violations
from formcurve.plans.marts import CALENDAR_MARTS, stored_marts
from formcurve.sources.warehouse import PARTITIONINGS, Warehouse

log = logging.getLogger(__name__)

MART_KEYS = {name: PARTITIONINGS[name].key for name in CALENDAR_MARTS} | {
    "diary": ("activity_id",)
}

KeyedRelation = tuple[DataFrame, Sequence[str]]


class KeyTestFailure(Exception):
    """Raised when a mart has duplicate or null keys."""


def run_key_tests(
    warehouse: Warehouse, extra_relations: Mapping[str, KeyedRelation] | None = None
) -> DataFrame:
    """Run key tests on the marts and any extra relations, writing the results to ``key_tests``."""
    marts = {
        name: (df, MART_KEYS[name]) for name, df in stored_marts(warehouse).items()
    }
    result_dfs = [
        count_key_violations(df, keys).selectExpr(f"{literal(name)} AS relation", "*")
        for name, (df, keys) in {**marts, **(extra_relations or {})}.items()
    ]
    return warehouse.store("key_tests", reduce(DataFrame.unionByName, result_dfs))


def marts_pass(results_df: DataFrame) -> bool:
    """Return whether all ten mart key tests passed, ignoring results for other relations."""
    failed_tests = results_df.filter(
        f"NOT passed AND {is_in('relation', MART_KEYS)}"
    ).collect()
    for test in failed_tests:
        log.error(
            "%s fails its %s test %d times",
            test.relation,
            test.test_name,
            test.failures,
        )
    log.info("Key tests of the marts %s", "failed" if failed_tests else "passed")
    return not failed_tests


def require_valid_keys(warehouse: Warehouse) -> None:
    """Raise :class:`KeyTestFailure` unless all marts pass their key tests."""
    if not marts_pass(run_key_tests(warehouse)):
        raise KeyTestFailure(
            "A mart has repeated or null keys; see the key_tests table"
        )


def get_tested_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return each calendar mart's row count from the latest key test run."""
    results_df = (
        warehouse.table("key_tests").read().filter(is_in("relation", CALENDAR_MARTS))
    )
    return dict(results_df.select("relation", "rows_checked").collect())
