"""Predefined queries. Each takes a SparkSession and the directory of the source tables.

Queries that write tables use a scratch warehouse; use ``holdfast.jobs`` to persist the output.
The ``.sql`` files next to the queries are reference implementations used by the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions from all subpackages, keyed by name."""
    subpackages = [
        module_info.name for module_info in iter_modules(__path__) if module_info.ispkg
    ]
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{subpackage}.queries")
            for subpackage in subpackages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
    }
