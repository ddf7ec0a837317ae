"""End-to-end refresh pipeline: load, rebuild, test and publish."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from formcurve.plans import checks, marts, publish
from formcurve.plans.ingest import ACTIVITIES, BODY_LOG, WEATHER, ingest, load_athletes
from formcurve.plans.targets import load_targets
from formcurve.sources.files import HadoopFiles
from formcurve.sources.inputs import scan_table, scan_targets
from formcurve.sources.warehouse import Warehouse, input_path

log = logging.getLogger(__name__)


class StepOutcome(NamedTuple):
    step: str
    status: str
    seconds: float = 0.0


@dataclass(frozen=True)
class RefreshReport:
    """The status of each step (``succeeded``, ``failed`` or ``skipped``) and the error, if any."""

    steps: list[StepOutcome]
    error: Exception | None

    @property
    def succeeded(self) -> bool:
        return self.error is None


def run_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    incremental: bool = False,
    compressed: bool = False,
) -> RefreshReport:
    """Load payloads from ``input_dir`` into the warehouse at ``output_dir`` and publish the marts.

    All steps after the first failure are skipped, so a mart that fails its tests is never
    published. Rejected payloads are quarantined without failing the run. Every step is idempotent,
    so an interrupted refresh can be rerun. If ``compressed`` is set, the exports are gzipped.
    """
    warehouse = Warehouse(spark, output_dir)
    build_marts = marts.refresh_marts if incremental else marts.materialize_marts
    return _run_steps(
        {
            "load activities": lambda: ingest(warehouse, ACTIVITIES, input_dir, as_of),
            "load weather": lambda: ingest(warehouse, WEATHER, input_dir, as_of),
            "load targets": lambda: load_targets(
                warehouse, scan_targets(spark, input_dir)
            ),
            "load athletes": lambda: _load_athletes(warehouse, input_dir),
            "build marts": lambda: build_marts(warehouse, as_of),
            "test keys": lambda: checks.require_valid_keys(warehouse),
            "publish": lambda: _publish_validated_marts(warehouse, compressed),
        }
    )


def bootstrap(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date
) -> RefreshReport:
    """Initialize a new warehouse using only raw payloads, athletes and goals.

    Missing raw tables are created empty rather than seeded from ``input_dir``.
    """
    Warehouse(spark, output_dir).create_missing(
        ACTIVITIES.table, WEATHER.table, BODY_LOG.table
    )
    return run_refresh(spark, input_dir, output_dir, as_of)


def _load_athletes(warehouse: Warehouse, input_dir: str) -> None:
    """Load athletes and seed the body log if it is missing. A separate job updates the log."""
    load_athletes(warehouse, input_dir)
    body_log = warehouse.table(BODY_LOG.table)
    if not body_log.exists and HadoopFiles(warehouse.spark).exists(
        input_path(input_dir, BODY_LOG.table)
    ):
        body_log.replace(scan_table(warehouse.spark, input_dir, BODY_LOG.table))


def _publish_validated_marts(warehouse: Warehouse, compressed: bool) -> None:
    """Publish the marts, reusing the row counts from the key tests.

    Validated calendar marts have no null ``athlete_id``, so these equal the exported record counts.
    """
    publish.publish_changes(
        warehouse, compressed, checks.get_tested_row_counts(warehouse)
    )


def _run_steps(steps: dict[str, Callable[[], object]]) -> RefreshReport:
    outcomes, error = [], None
    for name, step in steps.items():
        status, start_time = "skipped", time.monotonic()
        if error is None:
            try:
                step()
                status = "succeeded"
            except Exception as exc:
                log.exception("Step '%s' raised an error", name)
                status, error = "failed", exc
        outcomes.append(StepOutcome(name, status, time.monotonic() - start_time))
        log.info("Step '%s' %s (%.1f s)", *outcomes[-1])
    log.info("Refresh %s", "failed" if error else "succeeded")
    return RefreshReport(outcomes, error)
