"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightlens.plans import (
    history,
    ingest,
    itineraries,
    models,
    network,
    punctuality,
    rankings,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    history,
    rankings,
    itineraries,
    punctuality,
    network,
    models,
    streams,
    steps,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name, in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
