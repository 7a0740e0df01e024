"""Registry of built-in queries, discovered from the public functions of the ``queries`` modules."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from arqueo import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Each takes a session and the folder that holds the input tables."""
    packages = [
        *(f"{plans.__name__}.{domain.name}" for domain in iter_modules(plans.__path__)),
        "arqueo.streaming",
    ]
    modules = (import_module(f"{package}.queries") for package in packages)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
