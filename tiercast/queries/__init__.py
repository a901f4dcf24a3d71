"""Every job and report with default settings, as a function taking a session and a data directory.

The directory holds the tables defined in :mod:`tiercast.sources.tables`. Job output goes to a new
directory under ``spark.checkpoint.dir``; to choose paths and settings, call the plans directly.

Each ``*_sql`` module holds DuckDB SQL reference implementations for the matching query module,
written for clarity rather than performance. The tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions defined in this package's non-SQL modules."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and not name.startswith("_")
                and not module_info.name.endswith("_sql")
            ):
                queries[name] = member
    return queries
