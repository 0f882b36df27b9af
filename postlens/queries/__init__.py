"""Predefined queries. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To choose the output
location, call the underlying job in ``postlens.jobs`` or ``postlens.streaming`` directly.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from postlens.queries import (
    evaluation,
    examples,
    features,
    files,
    languages,
    profiling,
    streams,
    text,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: query
        for module in (
            profiling,
            text,
            examples,
            features,
            languages,
            evaluation,
            files,
            streams,
        )
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
