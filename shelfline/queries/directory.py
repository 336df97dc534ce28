"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

import shelfline.queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query packages, keyed by name."""
    packages = (
        info.name
        for info in pkgutil.iter_modules(shelfline.queries.__path__)
        if info.ispkg
    )
    modules = (
        importlib.import_module(f"shelfline.queries.{name}") for name in packages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
