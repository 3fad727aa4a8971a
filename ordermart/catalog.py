"""Registry of built-in queries. Each takes a SparkSession and a directory of source tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "mart",
    "quality",
    "plans",
    "customers",
    "sales",
    "fulfilment",
    "products",
    "estimates",
    "models",
    "streaming",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions of a topic's ``queries`` module, in definition order."""
    module = importlib.import_module(f"ordermart.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
