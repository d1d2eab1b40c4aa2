"""Discovery of predefined queries. Each query takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("warehouse", "quality", "reports", "churn", "assistant", "streaming", "plans")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"tillhouse.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
