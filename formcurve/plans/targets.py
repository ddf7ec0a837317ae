"""Load target bands from the goals file into the ``targets`` table."""

import logging

from pyspark.sql import DataFrame

from formcurve.operators.goals import (
    collect_mart_goals,
    find_missing_goals,
    build_target_bands,
)
from formcurve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_targets(warehouse: Warehouse, goals_df: DataFrame) -> DataFrame:
    """Overwrite ``targets``, warning about duplicate goals and missing goals the marts expect."""
    bands_df = build_target_bands(goals_df)
    for band in bands_df.filter("line_count > 1").toLocalIterator():
        log.warning(
            "Goal %s per %s is given %d times",
            band.metric,
            band.period,
            band.line_count,
        )
    for metric, period in find_missing_goals(collect_mart_goals(goals_df)):
        log.warning("Goal %s per %s is missing, so its bounds are open", metric, period)
    return warehouse.store("targets", bands_df.drop("line_count"))
