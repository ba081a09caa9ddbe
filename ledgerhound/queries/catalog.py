"""Catalog of built-in queries, keyed by name, such as `executive.exposure`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerhound import queries


class Query(NamedTuple):
    run: Callable[..., DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Discover the public functions in this package whose first two parameters are `spark` and `data_dir`."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                sql = getattr(module, f"{name.upper()}_SQL", None)
                queries_by_name[f"{module_info.name}.{name}"] = Query(
                    function, inspect.getdoc(function), sql
                )
    return queries_by_name
