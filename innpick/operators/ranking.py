"""Select the best row per group.

The best row has the highest score, with ties broken by lowest ``seq``; null and NaN rank last.
It is computed as an aggregate, so each task reduces its part of a group to one row before the
shuffle, and partial results from batches or micro-batches can be merged by the same rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innpick.functions.expressions import quoted
from innpick.schema import SCORE, SEQ


def _ranking_exprs(score: str) -> tuple[str, str, str]:
    """Return SQL expressions that sort the rows of a group from best to worst."""
    valid_score = f"nanvl(double({score}), NULL)"
    return f"{valid_score} IS NULL", f"coalesce(-{valid_score}, 0D)", SEQ


def best_row_expr(value: str, score: str = SCORE) -> str:
    """Build an aggregate returning ``value`` for the best row; both arguments are SQL expressions."""
    return f"min_by({value}, struct({', '.join(_ranking_exprs(score))}))"


def select_best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    extra_aggs: Mapping[str, str] | None = None,
    score: str = SCORE,
) -> DataFrame:
    """Return each group's keys, ``columns`` from its best row, and aggregates over all its rows."""
    extra_aggs = extra_aggs or {}
    agg_exprs = {
        "_pick": best_row_expr(f"struct({', '.join(map(quoted, columns))})", score)
    }
    agg_exprs.update(extra_aggs)
    best_df = df.groupBy(*keys).agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
    return best_df.select(*keys, "_pick.*", *extra_aggs)


def flag_best(
    df: DataFrame, keys: Sequence[str], score: str = SCORE, drop_repeats: bool = False
) -> DataFrame:
    """Add a ``picked`` column: 1 for the best row of each group, otherwise 0.

    ``seq`` must be unique, unless ``drop_repeats`` is set to deduplicate redelivered rows.
    Duplicates cannot change the best row, so only the left side is deduplicated, reusing the
    join's shuffle.
    """
    best_df = select_best_per_group(df, keys, [SEQ], score=score).select(
        SEQ, F.lit(1).alias("picked")
    )
    unique_df = df.dropDuplicates([SEQ]) if drop_repeats else df
    return unique_df.join(best_df, SEQ, "left").fillna(0, ["picked"])


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, score: str = SCORE
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the ``row_number`` filter before the shuffle, so each task emits at most
    ``k`` rows per group. This only holds up to a configured threshold; a larger ``k`` is rejected.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if not 1 <= k <= int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(f"k must be from 1 to the value of {conf_key}, not {k}")
    window = Window.partitionBy(*keys).orderBy(*map(F.expr, _ranking_exprs(score)))
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def keep_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the lowest ``seq``; ``dropDuplicates`` keeps an arbitrary row."""
    value_columns = [name for name in df.columns if name not in keys]
    first_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_columns), SEQ).alias("_first")
    )
    return first_df.select(*keys, "_first.*").select(df.columns)
