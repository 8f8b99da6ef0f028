"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from coverbook import jobs, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public batch and streaming functions that take ``(spark, data_dir)``, by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (jobs, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
