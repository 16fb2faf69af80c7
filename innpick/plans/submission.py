"""Build, publish, update and validate predictions from scored offers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import nan_to_null
from innpick.functions.ids import ORDER_PREFIX, ROOM_PREFIX, format_id
from innpick.operators.grouping import find_duplicate_keys, anti_join_on_keys
from innpick.operators.ranking import keep_first, select_best_per_group
from innpick.schema import ORDER, ROOM, SCORE, SEQ
from innpick.session import checkpointed
from innpick.sources.predictions import PREDICTED_ROOM, PredictionFile
from innpick.sources.tables import KeyedTable, Table

BATCH = "batch_no"


def format_predictions(df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Format numeric ids as prefixed ``orderid`` and ``predict_roomid`` strings."""
    return df.selectExpr(
        f"{format_id(ORDER_PREFIX, ORDER)} AS {ORDER}",
        f"{format_id(ROOM_PREFIX, ROOM)} AS {PREDICTED_ROOM}",
        *also,
    )


def build_predictions(scores: DataFrame) -> DataFrame:
    """Return the highest-scoring room for each order."""
    return format_predictions(select_best_per_group(scores, [ORDER], [ROOM]))


def publish_predictions(predictions: DataFrame, file: PredictionFile) -> DataFrame:
    """Write the predictions, read them back, and raise if any order is duplicated."""
    written_df = file.replace(predictions)
    duplicate = find_duplicate_keys(written_df, [ORDER]).first()
    if duplicate is not None:
        order_id, n_rows = duplicate
        raise ValueError(f"{order_id} comes {n_rows} times in {file.current_path()}")
    return written_df


def repair(predictions: DataFrame, file: PredictionFile) -> DataFrame:
    """Deduplicate and rewrite predictions appended in chunks, keeping each order's first row."""
    return file.replace(keep_first(predictions, [ORDER]))


def upsert(table: Table, updates_df: DataFrame) -> DataFrame:
    """Upsert new predictions into ``table``, recording the ``outcome`` for each order."""
    existing_df = table.read().select(
        ORDER, F.col(PREDICTED_ROOM).alias("previous_roomid")
    )
    joined_df = existing_df.join(
        updates_df.select(ORDER, F.col(PREDICTED_ROOM).alias("fresh")), ORDER, "full"
    )
    outcome_expr = """CASE
        WHEN previous_roomid IS NULL THEN 'inserted'
        WHEN fresh IS NULL THEN 'kept'
        WHEN fresh = previous_roomid THEN 'unchanged'
        ELSE 'updated'
    END"""
    return table.replace(
        joined_df.selectExpr(
            ORDER,
            f"coalesce(fresh, previous_roomid) AS {PREDICTED_ROOM}",
            "previous_roomid",
            f"{outcome_expr} AS outcome",
        )
    )


def list_batch_numbers(scores: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ``scores``, in ascending order."""
    return sorted(row[BATCH] for row in scores.select(BATCH).distinct().collect())


def merge_batches(
    scores: DataFrame, table: KeyedTable, batches: Sequence[int] | None = None
) -> DataFrame:
    """Merge score batches (all by default) into the stored best offers, skipping committed ones.

    A batch is marked as committed in the same write as its data, so an interrupted batch leaves no
    partial results and is reprocessed. Duplicate rows within a batch count once. ``table`` is keyed
    by order, and each batch reads and writes only its own orders.
    """
    columns = [SEQ, BATCH, ROOM, SCORE]

    def select_best_offers(df: DataFrame) -> DataFrame:
        count_aggs = {"n_offers": "count(*)", "n_batches": "max(1L)"}
        return select_best_per_group(
            nan_to_null(df.select(ORDER, *columns)).distinct(),
            [ORDER],
            columns,
            count_aggs,
        )

    committed_labels = table.labels()
    for batch in list_batch_numbers(scores) if batches is None else batches:
        label = f"batch-{batch}"
        if label not in committed_labels:
            updates_df = checkpointed(
                select_best_offers(scores.filter(F.col(BATCH) == batch))
            )
            sum_aggs = {"n_offers": "sum(n_offers)", "n_batches": "sum(n_batches)"}
            union_df = updates_df.union(table.rows_like(updates_df))
            table.upsert(
                select_best_per_group(union_df, [ORDER], columns, sum_aggs), label
            )
            committed_labels.add(label)
    return (
        table.read() if committed_labels else select_best_offers(scores.filter("false"))
    )


def filter_unpredicted_orders(scores: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return scored rows whose order has no prediction yet, for resuming an interrupted job."""
    keyed_df = scores.withColumn("_order", F.expr(format_id(ORDER_PREFIX, ORDER)))
    predicted_orders = predictions.select(F.col(ORDER).alias("_order"))
    return anti_join_on_keys(keyed_df, predicted_orders, ["_order"]).drop("_order")


def find_validation_errors(predictions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per order and error: missing, unknown or duplicate order, or room not offered.

    The inputs are unioned and aggregated per room, then per order, to avoid a join.
    """
    predicted_df = predictions.selectExpr(
        ORDER, PREDICTED_ROOM, "1 AS n_picks", "false AS offered"
    )
    offered_df = format_predictions(scores, also=["0 AS n_picks", "true AS offered"])
    room_stats = (
        predicted_df.union(offered_df)
        .groupBy(ORDER, PREDICTED_ROOM)
        .agg(F.sum("n_picks").alias("n_picks"), F.bool_or("offered").alias("offered"))
    )
    order_stats = room_stats.groupBy(ORDER).agg(
        F.sum("n_picks").alias("n_all"),
        F.sum(F.when(~F.col("offered"), F.col("n_picks"))).alias("n_not_offered"),
        F.bool_or("offered").alias("scored"),
    )
    checks_expr = """stack(4,
        'missing', n_all, n_all = 0,
        'unknown_order', n_all, NOT scored,
        'repeated', n_all, n_all > 1,
        'room_not_offered', n_not_offered, scored AND n_not_offered > 0
    ) AS (problem, n_picks, applies)"""
    return order_stats.selectExpr(ORDER, checks_expr).filter("applies").drop("applies")
