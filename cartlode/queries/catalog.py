"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_TOPICS = (
    "preparation",
    "mining",
    "supports",
    "rules",
    "recommendations",
    "pairs",
    "estimates",
    "learning",
    "streams",
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (import_module(f"cartlode.queries.{topic}") for topic in _TOPICS)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
