"""Operations over a table's global arrival order that avoid a single-partition window.

The table is partitioned into ``seq`` ranges of roughly equal size, one per task. Windows run
within each range, and per-range summaries propagate counts and values across range boundaries.
Positional splits (holdout, slice, chunks) are translated into ``seq`` values, so they become plain
filters and expressions that can be pushed down to the scan and never shuffle the wide rows.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from innpick.functions.expressions import derive_columns, number
from innpick.operators.distributions import approx_quantiles
from innpick.operators.grouping import GroupFeatures, add_group_features
from innpick.schema import SEQ

TRAIN = "train"
HOLDOUT = "holdout"
TRAIN_FRACTION = 0.7

# Limits on data collected to the driver. Beyond these limits, ranges get larger and chunks are
# assigned by row number instead.
MAX_RANGES = 100_000
MAX_CHUNK_BOUNDARIES = 100_000

MIN_ROWS_PER_RANGE = 4_000
MAX_ROWS_PER_RANGE = 1_000_000

_RANGE = "_range"
_MAX_INLINE_BOUNDARIES = 64


def _array_literal(values: Iterable[float], sql_type: str = "bigint") -> str:
    return f"from_json('{json.dumps(list(values))}', 'array<{sql_type}>')"


def bucketize(
    boundaries: Sequence[float], name: str = SEQ, sql_type: str = "bigint"
) -> Column:
    """Binary-search for the bucket index: the number of ascending boundaries <= the row's value."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        is_below = f"{name} < {number(boundaries[middle], sql_type)}"
        return f"IF({is_below}, {build_search_expr(low, middle)}, {build_search_expr(middle + 1, high)})"

    if len(boundaries) <= _MAX_INLINE_BOUNDARIES:
        return F.expr(build_search_expr(0, len(boundaries)))
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    can_advance = (
        f"get({_array_literal(boundaries, sql_type)}, found + step - 1) <= {name}"
    )
    return F.expr(
        f"aggregate(array({steps}), 0, (found, step) -> found + IF({can_advance}, step, 0))"
    )


def _choose_num_ranges(df: DataFrame) -> int:
    """Choose one range per shuffle partition, unless the ranges would be too small or too large."""
    n_rows = df.count()
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_size = min(
        max(ceil(n_rows / n_partitions), MIN_ROWS_PER_RANGE), MAX_ROWS_PER_RANGE
    )
    return min(max(ceil(n_rows / range_size), 1), MAX_RANGES)


class ArrivalOrder:
    """A DataFrame with a range index over its unique ``seq`` column.

    Building the index shuffles the ``seq`` column once and collects each range's start and size.
    """

    def __init__(self, df: DataFrame, n_ranges: int | None = None):
        partitioned_df = df.select(SEQ).repartitionByRange(
            n_ranges or _choose_num_ranges(df), SEQ
        )
        range_stats_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
            F.min(SEQ), F.count("*")
        )
        ranges = sorted((start, size) for _, start, size in range_stats_df.collect())
        self.rows = df
        self._starts = [start for start, _ in ranges] or [0]
        self._rows_before = [0, *accumulate(size for _, size in ranges)]
        self.n_rows = self._rows_before[-1]

    def numbered(self, name: str = "row_no") -> DataFrame:
        """Add consecutive 1-based row numbers in arrival order."""
        return self._number(self.rows, name)

    def seq_at(self, positions: Iterable[int]) -> list[int]:
        """Return the sorted ``seq`` values at the 1-based positions, ignoring any out of range."""
        valid_positions = sorted(
            {position for position in positions if 1 <= position <= self.n_rows}
        )
        if not valid_positions:
            return []
        range_ids = ", ".join(
            map(str, sorted({self._range_of(position) for position in valid_positions}))
        )
        seq_df = self._with_range(self.rows.select(SEQ)).filter(
            f"{_RANGE} IN ({range_ids})"
        )
        matched_df = self._number(seq_df, "place").filter(
            f"place IN ({', '.join(map(str, valid_positions))})"
        )
        return sorted(row[SEQ] for row in matched_df.collect())

    def among_first(self, fraction: float) -> str:
        """Return a SQL predicate that matches the first ``floor(fraction * n)`` rows."""
        if not 0 <= fraction <= 1:
            raise ValueError(f"the share must be from 0 to 1, not {fraction}")
        cutoff = self.seq_at([int(fraction * self.n_rows)])
        return f"{SEQ} <= {cutoff[0]}L" if cutoff else "false"

    def chunk_size_for(self, n_chunks: int) -> int:
        """Return the smallest chunk size that covers the table in ``n_chunks`` chunks."""
        return max(1, -(-self.n_rows // n_chunks))

    def chunked(self, chunk_size: int, name: str = "chunk_no") -> DataFrame:
        """Add a 0-based chunk number, with ``chunk_size`` consecutive rows per chunk."""
        if chunk_size < 1:
            raise ValueError(f"the chunk size must be at least 1, not {chunk_size}")
        starts = range(chunk_size + 1, self.n_rows + 1, chunk_size)
        if len(starts) > MAX_CHUNK_BOUNDARIES:
            return derive_columns(
                self.numbered(name), {name: f"int(({name} - 1) DIV {chunk_size})"}
            )
        return self.rows.withColumn(name, bucketize(self.seq_at(starts)))

    def chunk(self, chunk_size: int, skip: int = 0) -> DataFrame:
        """Skip ``skip`` chunks and return the next one, using a ``seq`` range filter."""
        if chunk_size < 1 or skip < 0:
            raise ValueError(
                "the chunk size must be at least 1 and the chunks to skip at least 0"
            )
        start = skip * chunk_size + 1
        if start > self.n_rows:
            return self.rows.filter("false")
        bounds = self.seq_at([start, min(start + chunk_size - 1, self.n_rows)])
        return self.rows.filter(f"{SEQ} >= {bounds[0]}L AND {SEQ} <= {bounds[-1]}L")

    def numbered_chunk(
        self, chunk_size: int, skip: int = 0, name: str = "row_no"
    ) -> DataFrame:
        """Return a :meth:`chunk` with global row numbers. Only the chunk is sorted."""
        numbered_df = ArrivalOrder(self.chunk(chunk_size, skip)).numbered(name)
        return numbered_df.withColumn(name, F.col(name) + skip * chunk_size)

    def with_nearest(
        self, exprs: Mapping[str, str], following: bool = False
    ) -> DataFrame:
        """Append the nearest preceding non-null value of each named expression.

        With ``following``, use the next non-null value instead. The search is unbounded: each
        range's last values (one row per range) are propagated across ranges and broadcast.
        """
        direction, last_by = (F.desc, "min_by") if following else (F.asc, "max_by")

        def get_last_non_null(window: WindowSpec) -> dict[str, Column]:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in exprs
            }

        df = self._with_range(derive_columns(self.rows, exprs))
        last_exprs = (
            f"{last_by}({n}, {SEQ}) FILTER (WHERE {n} IS NOT NULL) AS {n}"
            for n in exprs
        )
        last_values_df = df.groupBy(_RANGE).agg(*map(F.expr, last_exprs))
        carryover_df = last_values_df.withColumns(
            get_last_non_null(Window.orderBy(direction(_RANGE)))
        ).select(_RANGE, F.struct(*exprs).alias("_handed_over"))
        return (
            self._one_range_per_task(df)
            .withColumns(
                get_last_non_null(Window.partitionBy(_RANGE).orderBy(direction(SEQ)))
            )
            .join(F.broadcast(carryover_df), _RANGE)
            .withColumns(
                {name: F.coalesce(name, F.col("_handed_over")[name]) for name in exprs}
            )
            .drop(_RANGE, "_handed_over")
        )

    def _range_of(self, position: int) -> int:
        return bisect_left(self._rows_before, position) - 1

    def _with_range(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_RANGE, bucketize(self._starts) - 1)

    def _one_range_per_task(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(len(self._starts), _RANGE)

    def _number(self, complete_ranges_df: DataFrame, name: str) -> DataFrame:
        range_offset = F.expr(f"{_array_literal(self._rows_before)}[{_RANGE}]")
        local_row_number = F.row_number().over(Window.partitionBy(_RANGE).orderBy(SEQ))
        partitioned_df = self._one_range_per_task(self._with_range(complete_ranges_df))
        return partitioned_df.withColumn(name, range_offset + local_row_number).drop(
            _RANGE
        )


def split_label_expr(condition: str) -> str:
    """Return SQL that evaluates to ``'train'`` if ``condition`` is true, else ``'holdout'``."""
    return f"IF({condition}, '{TRAIN}', '{HOLDOUT}')"


def split_groups(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    name: str = "side",
) -> DataFrame:
    """Split into train and holdout in arrival order, assigning each group by its first row."""
    train_condition = ArrivalOrder(df).among_first(train_fraction)
    split_family = GroupFeatures(
        tuple(keys),
        {"_starts_early": f"bool_or({train_condition})"},
        {name: split_label_expr("_starts_early")},
    )
    return add_group_features(df, [split_family])


def split_rows_approx(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    error: float = 0.0002,
    name: str = "side",
) -> DataFrame:
    """Split in arrival order at an approximate ``seq`` quantile, in one pass with no row shuffle.

    The training fraction is accurate to within ``error`` at 99% confidence.
    """
    cutoff = approx_quantiles(df, SEQ, [train_fraction], error)
    train_condition = f"{SEQ} <= {cutoff[0]}L" if cutoff else "false"
    return df.withColumn(name, F.expr(split_label_expr(train_condition)))


def assign_stratified_folds(
    df: DataFrame, positive_condition: str, n_folds: int = 2, name: str = "fold"
) -> DataFrame:
    """Split each of two classes, in arrival order, into folds whose sizes differ by at most one."""
    is_positive = F.expr(f"coalesce({positive_condition}, false)")

    def build_fold_expr(class_df: DataFrame) -> Column:
        order = ArrivalOrder(class_df)
        fold_size, remainder = divmod(order.n_rows, n_folds)
        starts = [
            fold * fold_size + min(fold, remainder) + 1 for fold in range(1, n_folds)
        ]
        return bucketize(order.seq_at(starts))

    fold_expr = F.when(is_positive, build_fold_expr(df.filter(is_positive)))
    return df.withColumn(
        name, fold_expr.otherwise(build_fold_expr(df.filter(~is_positive)))
    )
