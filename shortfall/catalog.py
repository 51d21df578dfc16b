"""Discover queries that can be run by name. Each takes a session and an input table directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "reports", "models", "jobs", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose only required parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"shortfall.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            queries.update(inspect.getmembers(module, _is_query))
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
