"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from formcurve.queries import (
    body,
    breaks,
    builds,
    calibration,
    forecasts,
    form,
    loads,
    marts,
    overview,
    quality,
    staging,
    streams,
    weather,
)

TOPICS = (
    builds,
    loads,
    staging,
    marts,
    overview,
    form,
    weather,
    breaks,
    body,
    forecasts,
    calibration,
    quality,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: func
        for module in TOPICS
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
