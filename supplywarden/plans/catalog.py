"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_AREAS = (
    "orders",
    "features",
    "scoring",
    "suppliers",
    "datasets",
    "inventory",
    "streams",
)

Query = Callable[..., DataFrame]


def discover_queries(areas: Sequence[str] = QUERY_AREAS) -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in areas]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
