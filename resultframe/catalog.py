"""Discovery of named queries. Each query takes a Spark session and a data directory, and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "scraping",
    "sources",
    "reports",
    "plans",
    "streaming",
    "quality",
    "analytics",
    "models",
)


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    module = importlib.import_module(f"resultframe.{area}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
