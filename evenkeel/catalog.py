"""Registry of the library's queries and jobs, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

# Each of these packages has a ``queries`` module whose public functions take (spark, data_dir).
PACKAGES = (
    "jobs",
    "plans",
    "accounts",
    "allocations",
    "broker",
    "market",
    "ledger",
    "history",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every query and job by name, in ``PACKAGES`` order and then definition order."""
    modules = [
        importlib.import_module(f"evenkeel.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
