"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazecast.plans import (
    checks,
    dashboards,
    joins,
    lake_jobs,
    modelling,
    serving,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            lake_jobs,
            upkeep,
            serving,
            checks,
            joins,
            dashboards,
            modelling,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
