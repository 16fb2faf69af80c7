"""Helpers for defining wide projections as ``{column name: SQL expression}``.

The offer tables have up to 200 columns. A single ``selectExpr`` over SQL strings builds the plan
about twenty times faster than the equivalent ``Column`` objects, which each need a JVM call.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from math import isfinite

from pyspark.sql import DataFrame

_FLOAT_TYPES = ("float", "double")
_INT_RANGE = f"{-(2**31)} AND {2**31 - 1}"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None, sql_type: str = "double") -> str:
    """Return an exact SQL literal for a number, including infinities, NaN and null."""
    if value is None:
        return f"CAST(NULL AS {sql_type})"
    if sql_type not in _FLOAT_TYPES:
        return f"CAST({int(value)} AS {sql_type})"
    literal = f"{float(value)!r}D" if isfinite(value) else f"'{value}'"
    return f"CAST({literal} AS {sql_type})"


def nan_to_null_expr(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def flag(condition: str) -> str:
    """Return SQL that is 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def keep(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns."""
    return df.selectExpr(*map(quoted, columns))


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns in place and append new ones, in a single projection."""
    columns = {name: quoted(name) for name in df.columns}
    columns.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*columns.values())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it in sums."""
    return derive_columns(
        df,
        {
            name: f"nanvl({quoted(name)}, CAST(NULL AS {dtype}))"
            for name, dtype in df.dtypes
            if dtype in _FLOAT_TYPES
        },
    )


def raise_error_expr(message: str) -> str:
    """Return SQL that fails the job with ``message``."""
    escaped = message.replace("\\", "\\\\").replace("'", "\\'")
    return f"raise_error('{escaped}')"


def downcast_types(
    df: DataFrame, except_for: Iterable[str], wide_counts: bool = False
) -> DataFrame:
    """Downcast doubles to floats and bigints to ints to halve their storage.

    A count that overflows 32 bits, such as that of a very popular offer, raises an error naming
    the column. With ``wide_counts``, bigints are left unchanged.
    """

    def checked_int_cast(name: str) -> str:
        overflow_error = raise_error_expr(
            f"{name} does not fit in 32 bits; pass wide_counts=True"
        )
        return f"int(IF({quoted(name)} NOT BETWEEN {_INT_RANGE}, {overflow_error}, {quoted(name)}))"

    excluded = set(except_for)
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in excluded}
    casts = {
        name: f"float({quoted(name)})"
        for name, dtype in dtypes.items()
        if dtype == "double"
    }
    if not wide_counts:
        casts |= {
            name: checked_int_cast(name)
            for name, dtype in dtypes.items()
            if dtype == "bigint"
        }
    return derive_columns(df, casts)
