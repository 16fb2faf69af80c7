"""Read input tables from a data directory and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import keep
from innpick.schema import TABLE_TYPES, require_types


def table_path(data_dir: str, table_name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table's declared columns, raising on a missing column or type mismatch."""
    expected_types = TABLE_TYPES[table_name]
    df = spark.read.parquet(table_path(data_dir, table_name))
    require_types(df, expected_types, table_name)
    return df if df.columns == list(expected_types) else keep(df, expected_types)
