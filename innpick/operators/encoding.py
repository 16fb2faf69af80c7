"""Encode (tag code, service code) pairs as feature crosses and target-encoded booking rates.

Rates are keyed by value pair because cross codes can collide: (0, 10) and (1, 0) both map to 10.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import derive_columns, keep
from innpick.operators.grouping import (
    GROUP_ROWS,
    join_group_stats,
    join_materialized_stats,
    compute_group_stats,
)
from innpick.operators.imputation import fill_with_values
from innpick.schema import BOOKED, UNKNOWN_CODE
from innpick.sources.tables import staged

# The tags and services whose 16 column pairs are encoded.
TAGS = (1, 4)
SERVICES = (1, 2, 3, 4, 5, 6, 7, 8)

COLUMN_PAIRS = tuple(product(TAGS, SERVICES))
INPUT_COLUMNS = (
    *(f"roomtag_{i}" for i in TAGS),
    *(f"roomservice_{j}" for j in SERVICES),
)
PAIR_KEY = ("tag_no", "service_no", "tag_code", "service_code")
CODE_RADIX = 10

CODE_COLUMNS = {pair: "roomtag_service_{}_{}".format(*pair) for pair in COLUMN_PAIRS}
RATE_COLUMNS = {pair: f"{name}_tri_ratio" for pair, name in CODE_COLUMNS.items()}
ENCODED_COLUMNS = tuple(
    name for pair in COLUMN_PAIRS for name in (CODE_COLUMNS[pair], RATE_COLUMNS[pair])
)


def _code_exprs(tag_no: int, service_no: int) -> tuple[str, str]:
    return (
        f"coalesce(roomtag_{tag_no}, {UNKNOWN_CODE})",
        f"coalesce(roomservice_{service_no}, {UNKNOWN_CODE})",
    )


def _explode_value_pairs() -> str:
    """Build a ``stack`` expression that emits one :data:`PAIR_KEY` row per column pair."""
    pairs = ", ".join(
        ", ".join(map(str, (*pair, *_code_exprs(*pair)))) for pair in COLUMN_PAIRS
    )
    return f"stack({len(COLUMN_PAIRS)}, {pairs}) AS ({', '.join(PAIR_KEY)})"


def cross_code(tag: str, service: str, radix: int = CODE_RADIX) -> str:
    """Build the SQL for a cross code, which is unique only if service codes are below ``radix``."""
    return f"{tag} * {radix}L + {service}"


def add_cross_codes(df: DataFrame, radix: int = CODE_RADIX) -> DataFrame:
    """Append the 16 cross code columns."""
    return derive_columns(
        df,
        {name: cross_code(*_code_exprs(*p), radix) for p, name in CODE_COLUMNS.items()},
    )


def merge_rates(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum ``n_rows`` and ``n_booked`` by ``group_cols`` and value pair, then compute ``rate``."""
    totals_df = counts_df.groupBy(*group_cols, *PAIR_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_booked").alias("n_booked")
    )
    return totals_df.selectExpr("*", "n_booked / n_rows AS rate")


def fit_rates(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the unsmoothed booking rate per value pair for all column pairs in one pass.

    ``df`` may be a streaming DataFrame.
    """
    counts_df = df.selectExpr(
        *group_cols, _explode_value_pairs(), "1 AS n_rows", f"int({BOOKED}) AS n_booked"
    )
    return merge_rates(counts_df, group_cols)


def fit_out_of_fold_rates(df: DataFrame, fold_col: str, n_folds: int) -> DataFrame:
    """Compute each fold's rates from all other folds combined to prevent target leakage."""
    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col(fold_col))
    )
    return merge_rates(
        fit_rates(df, [fold_col]).withColumn(fold_col, other_folds), [fold_col]
    )


def add_rates(
    df: DataFrame, rates_df: DataFrame, fold_col: str | None = None
) -> DataFrame:
    """Append the 16 rate columns, with null for unmatched pairs. No rows are added or dropped.

    ``rates_df`` must have one row per value pair, or per value pair and ``fold_col`` if given.
    Rates are looked up once per distinct code combination, so ``df`` needs only one join.
    Hot keys (combinations and pairs) are detected from ``df``, regardless of training counts.
    """
    group_cols = [fold_col] if fold_col else []
    lookup_df = _build_rate_lookup(df, rates_df, group_cols)
    return join_group_stats(df, lookup_df, [*group_cols, *INPUT_COLUMNS]).drop(
        GROUP_ROWS
    )


def _build_rate_lookup(
    df: DataFrame, rates_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize the row count and 16 rates for each distinct code combination in ``df``."""
    combination_keys = [*group_cols, *INPUT_COLUMNS]
    pair_keys = [*group_cols, *PAIR_KEY]
    combinations_df = staged(compute_group_stats(df, combination_keys, {}))
    exploded_df = combinations_df.selectExpr(
        "struct(*) AS pattern", *group_cols, _explode_value_pairs()
    )
    pair_rates_df = compute_group_stats(exploded_df, pair_keys, {}).join(
        rates_df.select(*pair_keys, "rate"), pair_keys, "left"
    )
    pivot_exprs = [
        F.expr(
            f"max(rate) FILTER (WHERE tag_no = {tag} AND service_no = {service}) AS {name}"
        )
        for (tag, service), name in RATE_COLUMNS.items()
    ]
    pivoted_df = (
        join_group_stats(exploded_df, pair_rates_df, pair_keys, "pattern")
        .groupBy("pattern")
        .agg(*pivot_exprs)
    )
    return staged(pivoted_df.select("pattern.*", *RATE_COLUMNS.values()))


def encode(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Append the 16 cross codes and rates. Both are null for pairs unseen in training."""
    encoded_df = add_cross_codes(add_rates(df, rates_df))
    masked_code_exprs = {
        code: f"IF({RATE_COLUMNS[pair]} IS NULL, NULL, {code})"
        for pair, code in CODE_COLUMNS.items()
    }
    return keep(
        derive_columns(encoded_df, masked_code_exprs), [*df.columns, *ENCODED_COLUMNS]
    )


def add_encoded_features(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add or replace the 32 encoded columns, imputing the overall booking rate for unseen pairs."""
    (overall_rate,) = rates_df.selectExpr("sum(n_booked) / sum(n_rows)").first()
    base_df = df.drop(*ENCODED_COLUMNS)
    with_rates_df = join_materialized_stats(
        base_df, _build_rate_lookup(base_df, rates_df), INPUT_COLUMNS
    )
    encoded_df = add_cross_codes(with_rates_df.drop(GROUP_ROWS))
    return fill_with_values(
        encoded_df, dict.fromkeys(RATE_COLUMNS.values(), overall_rate or 0.0)
    )
