"""Catalogue of the predefined queries, keyed by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame

import assaymill.queries


def _is_query(member: object) -> bool:
    if not isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(signature(member).parameters)[:2] == ["spark", "data_dir"]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir, ...)``."""
    package = assaymill.queries
    module_infos = iter_modules(package.__path__, f"{package.__name__}.")
    modules = [import_module(info.name) for info in module_infos]
    return dict(entry for module in modules for entry in getmembers(module, _is_query))
