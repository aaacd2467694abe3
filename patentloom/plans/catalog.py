"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from patentloom.plans import (
    deliveries,
    ingests,
    models,
    network,
    pages,
    reports,
    stages,
    streams,
    upkeep,
    worklists,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        worklists,
        pages,
        ingests,
        deliveries,
        upkeep,
        streams,
        network,
        reports,
        models,
        stages,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
