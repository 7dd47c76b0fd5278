"""Queries and jobs for each business, composed from the operators.

Every entry point takes ``(spark, input_dir)`` and returns a DataFrame. Those that write tables,
exports or reports also take an ``output_dir``. If a result can be expressed in plain SQL, the
equivalent query is stored next to the code in a file named after the function.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame


class EntryPoint(NamedTuple):
    """A registered query or job that can be run by name."""

    run: Callable[..., DataFrame]
    stores_result: bool


_entry_points: dict[str, EntryPoint] = {}


def query(function):
    """Register an entry point whose result the caller writes or processes further."""
    _entry_points[function.__name__] = EntryPoint(function, stores_result=False)
    return function


def job(function):
    """Register an entry point that writes its own result to the output directory."""
    _entry_points[function.__name__] = EntryPoint(function, stores_result=True)
    return function


def get_entry_points() -> dict[str, EntryPoint]:
    """Import all plan modules and return the registered queries and jobs, keyed by name."""
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_entry_points.items()))
