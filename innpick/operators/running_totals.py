"""Running totals over sorted groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innpick.session import checkpointed

VALUE_RANGE = "_value_range"


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``sum_col`` over a group's preceding rows, and the group ``total``.

    Rows must be unique on ``keys`` and ``order_by``. A large group is summed per range partition,
    so only its subtotals, at most one per shuffle partition, are combined in a single task.
    """
    # Range boundaries are sampled, so checkpoint to give both reads the same partitioning.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    ranged_df = checkpointed(
        partitioned_df.withColumn(VALUE_RANGE, F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    range_totals = ranged_df.groupBy(*keys, VALUE_RANGE).agg(
        F.sum(sum_col).alias(sum_col)
    )
    offsets = range_totals.select(
        *keys,
        VALUE_RANGE,
        (F.sum(sum_col).over(group_window.orderBy(VALUE_RANGE)) - F.col(sum_col)).alias(
            "before"
        ),
        F.sum(sum_col).over(group_window).alias("total"),
    )
    range_window = Window.partitionBy(*keys, VALUE_RANGE).orderBy(*order_by)
    return (
        ranged_df.join(offsets, [*keys, VALUE_RANGE])
        .withColumn(
            "before",
            F.col("before") + F.sum(sum_col).over(range_window) - F.col(sum_col),
        )
        .drop(VALUE_RANGE)
    )
