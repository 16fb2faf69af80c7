"""Predefined jobs and reports, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` contains the input tables of :data:`innpick.schema.TABLE_TYPES` as Parquet. Queries
write their output to a new directory under ``spark.checkpoint.dir``; call :mod:`innpick.plans`
directly to choose the output path. Each query module's ``*_sql`` counterpart holds equivalent DuckDB
reference SQL, and the tests compare the results of the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "ingest",
    "cleaning",
    "splits",
    "row_features",
    "group_features",
    "feature_tables",
    "encoding",
    "models",
    "picks",
    "metrics",
    "audits",
    "streams",
)


def find_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
