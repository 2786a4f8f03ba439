"""All named queries: the public functions in the `queries` module of each package."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "prices",
    "schools",
    "models",
    "serving",
    "places",
    "markets",
    "releases",
    "streaming",
    "plans",
)


def get_query_registry() -> dict[str, Query]:
    """Every query by name. Each takes a session and a folder of tables."""
    modules = [import_module(f"panelcast.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
