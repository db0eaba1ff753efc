"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new folder under ``spark.checkpoint.dir`` and return the job's output.
Queries expressible in SQL have a DuckDB statement of the same name alongside them; see ``statements``.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "ingestion",
    "counts",
    "warehouse",
    "checks",
    "differential",
    "exploration",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions of every module in ``AREAS``, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
