"""Registry of all built-in runs and reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalyard.plans import (
    catalog,
    driving,
    landing,
    models,
    quality,
    staging,
    timelines,
    values,
)
from signalyard.streaming import backfills

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        landing,
        staging,
        values,
        timelines,
        catalog,
        quality,
        driving,
        models,
        backfills,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
