"""Predefined queries over a directory of the service's tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish tables or keep
state also take a ``folder``. Rerunning with the same folder updates or resumes its contents; if it
is omitted, they use a temporary folder that is deleted when the application exits.

Each ``*_SQL`` constant is a reference implementation in DuckDB SQL, written for clarity rather than
performance. The tests check each query's result against it.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "dumps aliases listening holdout trials stored_model training streams".split()
)


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
