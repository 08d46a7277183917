"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from reelgrid import plans


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs of every ``jobs`` module under ``plans``, keyed by name."""
    jobs = {}
    for package in pkgutil.iter_modules(plans.__path__):
        if package.ispkg:
            jobs |= get_module_jobs(
                import_module(f"{plans.__name__}.{package.name}.jobs")
            )
    return jobs
