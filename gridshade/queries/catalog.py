"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridshade.queries import (
    estimate,
    extracts,
    inverters,
    jobs,
    maintenance,
    models,
    quality,
    reports,
    streams,
)

_MODULES = (
    jobs,
    extracts,
    estimate,
    reports,
    quality,
    inverters,
    maintenance,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
