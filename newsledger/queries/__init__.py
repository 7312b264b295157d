"""Predefined queries over a directory of input tables. Each is a function that takes ``(spark, data_dir)``.

Queries that run a job use a new warehouse under ``spark.checkpoint.dir`` and return the job's stored
output, so the input tables are never modified. Each module has a companion ``*_sql`` module with the
equivalent DuckDB SQL; the tests compare their results.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from newsledger.queries import (
    answers,
    feed,
    history,
    loading,
    models,
    quality,
    refresh,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            refresh,
            feed,
            history,
            quality,
            answers,
            reports,
            streams,
            models,
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
