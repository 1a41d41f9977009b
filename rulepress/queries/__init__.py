"""Job entry points that take ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables.

Jobs that produce tables or documents write them to scratch space, then read back and return the
output. To choose the output directories, call the function in :mod:`rulepress.plans` directly.
The ``*_sql`` modules contain equivalent DuckDB SQL queries as an independent check.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def available() -> dict[str, Query]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    modules = (
        import_module(name) for name in module_names if not name.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
