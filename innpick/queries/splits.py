"""Split the training offers into train and holdout sets, chunks and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import keep
from innpick.functions.ids import id_number
from innpick.models.tuning import order_fold
from innpick.operators.grouping import join_group_stats, compute_group_stats
from innpick.operators.ordering import (
    TRAIN_FRACTION,
    ArrivalOrder,
    split_label_expr,
    split_rows_approx,
    assign_stratified_folds,
)
from innpick.queries.overview import OUTPUT_VALUE_COLUMNS
from innpick.schema import BOOKED, KEY_COLUMNS, LABEL, ORDER, SEQ
from innpick.sources.catalog import read_table

N_CHUNKS = 8
SKIPPED_CHUNKS = 2

# Fold assignment for a raw order id; ids with no numeric part are treated as order 0.
RAW_ORDER_FOLD = order_fold(f"coalesce({id_number(ORDER)}, 0)")


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 70/30 in arrival order, both by exact row count and grouped by order id."""
    offers_df = read_table(spark, data_dir, "train_offers").select(SEQ, ORDER)
    arrival_order = ArrivalOrder(offers_df)
    is_train = arrival_order.among_first(TRAIN_FRACTION)
    order_stats_df = compute_group_stats(
        offers_df, [ORDER], {"starts_early": f"bool_or({is_train})"}
    )
    return join_group_stats(
        arrival_order.numbered(), order_stats_df, [ORDER]
    ).selectExpr(
        SEQ,
        ORDER,
        "row_no",
        f"{split_label_expr(is_train)} AS row_side",
        f"{split_label_expr('starts_early')} AS order_side",
    )


def ordered_holdout_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split roughly 70/30 in arrival order in a single pass, when no exact boundary is needed."""
    return split_rows_approx(read_table(spark, data_dir, "train_offers").select(SEQ))


def training_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third of eight consecutive chunks as a training subset with row numbers."""
    arrival_order = ArrivalOrder(read_table(spark, data_dir, "train_offers"))
    chunk_df = arrival_order.numbered_chunk(
        arrival_order.chunk_size_for(N_CHUNKS), SKIPPED_CHUNKS
    )
    return keep(chunk_df, [SEQ, "row_no", *KEY_COLUMNS, LABEL, *OUTPUT_VALUE_COLUMNS])


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign two folds in two ways: stratified by label, and grouped so no order spans folds."""
    offers_df = read_table(spark, data_dir, "train_offers").select(SEQ, ORDER, LABEL)
    folds_df = assign_stratified_folds(offers_df, BOOKED, name="label_fold")
    return folds_df.selectExpr(SEQ, "label_fold", f"{RAW_ORDER_FOLD} AS order_fold")
