"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobpanel.queries import (
    board,
    classifieds,
    collection,
    files,
    legacy,
    pages,
    requirements,
    runs,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    runs,
    store,
    files,
    pages,
    collection,
    classifieds,
    board,
    requirements,
    legacy,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
