"""Registry of the library's queries by name, used by the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "jobs",
    "audits",
    "analytics",
    "attribution",
    "models",
    "streaming",
)

Query = Callable[..., DataFrame]


@cache
def queries() -> dict[str, Query]:
    """Discover all queries: public functions in `QUERY_PACKAGES` that take `(spark, data_dir, calendar, ...)`."""
    registry = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"funnelworks.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_query(member) and member.__module__ == module_info.name:
                    registry[name] = member
    return registry


def get_query_summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:3]
        == ["spark", "data_dir", "calendar"]
    )
