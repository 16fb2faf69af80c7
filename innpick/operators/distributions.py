"""Compute statistics for many columns at once: means, modes, medians and frequent values.

Columns are unpivoted into ``(column_no, value)`` rows and grouped. This keeps the generated code
small enough for the JIT compiler, and distributes the final merge over one task per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import quoted
from innpick.operators.running_totals import with_running_total
from innpick.session import create_local_dataframe

COLUMN_NO = "column_no"
COLUMN_NAME = "column_name"
VALUE = "value"

_MERGE_BUCKETS = 512


def unpivot_non_null_values(
    rows: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(*carry, column_no, value)`` rows, dropping nulls and NaNs."""
    value_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    return (
        rows.selectExpr(
            *carry, f"CAST(array({value_exprs}) AS array<double>) AS _cells"
        )
        .selectExpr(*carry, f"posexplode_outer(_cells) AS ({COLUMN_NO}, {VALUE})")
        .filter(f"{VALUE} IS NOT NULL AND NOT isnan({VALUE})")
    )


def attach_column_names(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``, returning one row per column even if it is empty."""
    names = create_local_dataframe(
        stats.sparkSession, enumerate(columns), f"{COLUMN_NO} int, {COLUMN_NAME} string"
    )
    return names.join(F.broadcast(stats), COLUMN_NO, "left").drop(COLUMN_NO)


@dataclass(frozen=True)
class ColumnProfile:
    """A column's missing and non-missing counts, and the mean of its non-missing values."""

    n_missing: int
    n_present: int
    mean: float | None

    @property
    def n_rows(self) -> int:
        """The total row count."""
        return self.n_missing + self.n_present

    @property
    def missing_share(self) -> float | None:
        """The fraction of missing values, or ``None`` for an empty table."""
        return self.n_missing / self.n_rows if self.n_rows else None


def profile_columns(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnProfile]:
    """Profile all columns in one pass, using a constant column to count the rows."""
    values = unpivot_non_null_values(
        rows.withColumn("_row", F.lit(1)), ["_row", *columns]
    )
    stats = values.groupBy(COLUMN_NO).agg(F.count("*"), F.avg(VALUE)).collect()
    stats_by_index = {index: (n_present, mean) for index, n_present, mean in stats}
    (n_rows, _), *per_column = (
        stats_by_index.get(i, (0, None)) for i in range(len(columns) + 1)
    )
    return {
        name: ColumnProfile(n_rows - n_present, n_present, mean)
        for name, (n_present, mean) in zip(columns, per_column)
    }


def _value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_non_null_values(rows, columns)
        .groupBy(COLUMN_NO, VALUE)
        .agg(F.count("*").alias("n"))
    )


def _aggregate_per_column(
    values: DataFrame, columns: Sequence[str], agg_expr: str
) -> dict:
    results = (
        dict(values.groupBy(COLUMN_NO).agg(F.expr(agg_expr)).collect())
        if columns
        else {}
    )
    return {name: results.get(index) for index, name in enumerate(columns)}


def means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's mean, or ``None`` if it has no values."""
    return _aggregate_per_column(
        unpivot_non_null_values(rows, columns), columns, f"avg({VALUE})"
    )


def modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's most frequent value, choosing the smallest on a tie.

    Values are counted first because Spark's ``mode`` holds all distinct values in one task.
    """
    return _aggregate_per_column(
        _value_counts(rows, columns), columns, f"min_by({VALUE}, (-n, {VALUE}))"
    )


def medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, averaging the two middle values for an even count.

    Uses a running count because Spark's ``median`` holds all distinct values in one task.
    """
    running_counts = with_running_total(
        _value_counts(rows, columns), [COLUMN_NO], [VALUE], "n"
    )
    middle_values = running_counts.filter(
        "2 * before <= total AND 2 * (before + n) >= total"
    )
    return _aggregate_per_column(middle_values, columns, f"avg({VALUE})")


def _merge_bucket() -> Column:
    """Bucket partitions for a two-stage merge, so no single task has to merge every sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS)).alias("_lane")


def approx_medians(
    rows: DataFrame, columns: Sequence[str], sketch_size: int = 6000
) -> DataFrame:
    """Return the exact ``n_present`` and a KLL sketch estimate of ``median`` per ``column_name``.

    Raw values are not shuffled. The rank error is about ``3 / sketch_size`` at 99% confidence.
    """
    partial_sketches = (
        unpivot_non_null_values(
            rows.select(*columns, _merge_bucket()), columns, carry=["_lane"]
        )
        .groupBy(COLUMN_NO, "_lane")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"kll_sketch_agg_double({VALUE}, {sketch_size}) AS s"),
        )
    )
    merged_sketch = f"kll_merge_agg_double(s, {sketch_size})"
    stats = partial_sketches.groupBy(COLUMN_NO).agg(
        F.expr("sum(n) AS n_present"),
        F.expr(f"kll_sketch_get_quantile_double({merged_sketch}, 0.5) AS median"),
    )
    return attach_column_names(stats, columns).fillna(0, ["n_present"])


def approx_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float], error: float
) -> list:
    """Return approximate quantiles at ``probabilities``, or an empty list if there are no values.

    The column must be a double or a bigint; the sketch preserves all 64 bits. The rank error is at
    most the larger of ``error`` and 0.00005, at 99% confidence.
    """
    dtype = dict(rows.dtypes)[column]
    sketch_size = min(max(ceil(3 / error), 8), 65535)
    sketch = F.expr(f"kll_sketch_agg_{dtype}({quoted(column)}, {sketch_size}) AS s")
    partial_sketches = (
        rows.dropna(subset=column)
        .select(column, _merge_bucket())
        .groupBy("_lane")
        .agg(sketch)
    )
    ranks = f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})"
    quantiles = f"kll_sketch_get_quantile_{dtype}(kll_merge_agg_{dtype}(s, {sketch_size}), {ranks})"
    results = (
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.expr(quantiles).alias(VALUE))
        .collect()
    )
    return results[0][VALUE] if results else []


def approx_frequent_keys(
    rows: DataFrame, keys: Sequence[str], min_share: float, count_col: str = "n_rows"
) -> DataFrame:
    """Find key combinations in at least ``min_share`` of rows, with estimated counts, in one pass.

    A fixed-size frequent-items sketch avoids shuffling all distinct keys. Its count error is less
    than a quarter of ``min_share`` times the row count, so every key that meets the threshold is
    returned and every key below half of it is excluded.
    """
    if not 0.00002 <= min_share <= 1:
        raise ValueError(f"the share must be from 0.00002 to 1, not {min_share}")
    max_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = (
        rows.select(F.to_json(F.struct(*keys)).alias("item"), _merge_bucket())
        .groupBy("_lane")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"approx_top_k_accumulate(item, {max_tracked}) AS s"),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(s, {max_tracked}), {top_k})"
    )
    # Without a grouping key, approx_top_k_combine fails on every empty partition.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"{top_k_expr} AS top"), F.expr("sum(n) AS n")
    )
    return (
        merged.selectExpr("inline(top)", "n")
        .filter(F.col("count") >= 0.75 * min_share * F.col("n"))
        .select(F.from_json("item", rows.select(*keys).schema).alias("key"), "count")
        .select("key.*", F.col("count").alias(count_col))
    )
