"""Impute missing values (null or NaN), leaving all other values unchanged.

Fitting and applying fill values are separate steps, so later batches and streams are imputed
with the values fitted on the training data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import (
    derive_columns,
    nan_to_null,
    number,
    nan_to_null_expr,
    quoted,
)
from innpick.operators import distributions
from innpick.operators.grouping import GROUP_ROWS, join_materialized_stats
from innpick.operators.ordering import ArrivalOrder
from innpick.schema import UNKNOWN_CODE
from innpick.sources.tables import staged

MEAN, MEDIAN, MODE = "mean", "median", "mode"
FORWARD, BACKWARD = "forward", "backward"
CONSTANT = "constant"
FALLBACK_METHODS = (MEAN, MEDIAN, MODE, FORWARD, BACKWARD)

# Column name substrings and their fill rules; the first match wins.
NAME_RULES = (
    ("ratio", MEAN),
    ("price", MEAN),
    ("roomservice", CONSTANT),
    ("roomtag", CONSTANT),
)

_ESTIMATORS = {
    MEAN: distributions.means,
    MEDIAN: distributions.medians,
    MODE: distributions.modes,
}


def validate_fallback_method(method: str) -> None:
    """Raise ``ValueError`` for an unknown fallback method."""
    if method not in FALLBACK_METHODS:
        raise ValueError(
            f"unknown fill method {method!r}; use {', '.join(FALLBACK_METHODS)}"
        )


def resolve_fill_rules(columns: Iterable[str], fallback: str = MEAN) -> dict[str, str]:
    """Map each column to its fill rule from :data:`NAME_RULES`, defaulting to ``fallback``."""
    validate_fallback_method(fallback)
    return {
        name: next(
            (rule for substring, rule in NAME_RULES if substring in name), fallback
        )
        for name in columns
    }


def columns_without_name_rule(columns: Iterable[str]) -> list[str]:
    """Return the columns that use the fallback method."""
    return [
        name
        for name in columns
        if not any(substring in name for substring, _ in NAME_RULES)
    ]


def fill_with_values(
    df: DataFrame, values: Mapping[str, float | None], as_double: Iterable[str] = ()
) -> DataFrame:
    """Impute a fixed value per column. Columns keep their type, except those in ``as_double``."""
    dtypes = {**dict(df.dtypes), **dict.fromkeys(as_double, "double")}

    def build_fill_expr(name: str, value: float | None) -> str:
        dtype = dtypes[name]
        source_expr = (
            f"{dtype}({nan_to_null_expr(name)})"
            if dtype in ("float", "double")
            else quoted(name)
        )
        return f"coalesce({source_expr}, {number(value, dtype)})"

    return derive_columns(
        df, {name: build_fill_expr(name, value) for name, value in values.items()}
    )


def fill_from_neighbour(
    df: DataFrame, columns: Sequence[str], backward: bool = False
) -> DataFrame:
    """Forward-fill missing values in arrival order, or backward-fill if ``backward`` is set."""
    nearest_exprs = {f"_nearest{i}": quoted(name) for i, name in enumerate(columns)}
    joined_df = ArrivalOrder(nan_to_null(df)).with_nearest(
        nearest_exprs, following=backward
    )
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {nearest_col})"
        for name, nearest_col in zip(columns, nearest_exprs)
    }
    return derive_columns(joined_df, fill_exprs).drop(*nearest_exprs)


@dataclass(frozen=True)
class GroupMeans:
    """An imputer backed by a materialized table of per-group column means."""

    keys: Sequence[str]
    columns: Sequence[str]
    means: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> GroupMeans:
        """Compute group means and row counts in one pass, counting rows via a constant column."""
        index_col = distributions.COLUMN_NO
        keys_by_alias = {f"_key{i}": quoted(key) for i, key in enumerate(keys)}
        keyed_df = derive_columns(df, {**keys_by_alias, "_row": "1"})
        unpivoted_df = distributions.unpivot_non_null_values(
            keyed_df, [*columns, "_row"], carry=list(keys_by_alias)
        )
        column_stats_df = unpivoted_df.groupBy(*keys_by_alias, index_col).agg(
            F.count("*").alias("n"), F.avg(distributions.VALUE).alias("mean")
        )
        pivot_exprs = (
            f"max(mean) FILTER (WHERE {index_col} = {i}) AS _mean{i}"
            for i in range(len(columns))
        )
        grouped = column_stats_df.groupBy(
            *(F.col(alias).alias(key) for alias, key in zip(keys_by_alias, keys))
        )
        means_df = grouped.agg(F.max("n").alias(GROUP_ROWS), *map(F.expr, pivot_exprs))
        return cls(keys, columns, staged(means_df))

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values with the group mean. Imputed columns become doubles."""
        mean_columns = {name: f"_mean{i}" for i, name in enumerate(self.columns)}
        fill_exprs = {
            name: f"coalesce({nan_to_null_expr(name)}, {mean_col})"
            for name, mean_col in mean_columns.items()
        }
        joined_df = join_materialized_stats(df, self.means, self.keys)
        return derive_columns(joined_df, fill_exprs).drop(
            GROUP_ROWS, *mean_columns.values()
        )


def fill_with_group_means(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Impute missing values with the group mean, for example per chunk or per delivery."""
    return GroupMeans.fit(df, keys, columns).apply(df)


@dataclass(frozen=True)
class Imputer:
    """Per-column fill rules and their fitted values.

    A column with no observed values has a fill value of ``None``, so its missing values stay null.
    """

    rules: Mapping[str, str]
    values: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, rules: Mapping[str, str]) -> Imputer:
        """Compute the fill values, with one pass per type of statistic."""
        values = {
            name: float(UNKNOWN_CODE) for name in _columns_with_rules(rules, CONSTANT)
        }
        for rule, estimator in _ESTIMATORS.items():
            if columns := _columns_with_rules(rules, rule):
                values.update(estimator(df, columns))
        return cls(dict(rules), values)

    @property
    def needs_neighbours(self) -> bool:
        """Whether any column uses forward or backward fill."""
        return bool(_columns_with_rules(self.rules, FORWARD, BACKWARD))

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Mean- and median-filled columns become doubles to avoid rounding."""
        filled_df = fill_with_values(
            df, self.values, as_double=_columns_with_rules(self.rules, MEAN, MEDIAN)
        )
        for rule in (FORWARD, BACKWARD):
            if columns := _columns_with_rules(self.rules, rule):
                filled_df = fill_from_neighbour(
                    filled_df, columns, backward=rule == BACKWARD
                )
        return filled_df


def _columns_with_rules(rules: Mapping[str, str], *target_rules: str) -> list[str]:
    return [name for name, rule in rules.items() if rule in target_rules]
