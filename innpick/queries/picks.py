"""Predict a room for each order, and write, repair, upsert and validate the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import derive_columns, nan_to_null
from innpick.operators.grouping import find_duplicate_keys
from innpick.operators.ranking import flag_best, keep_first, select_best_per_group
from innpick.plans import submission
from innpick.plans.cleaning import parse_valid_ids
from innpick.schema import ORDER, PRICE, REBATE, ROOM, SCORE, SEQ
from innpick.session import new_run_folder
from innpick.sources.catalog import read_table
from innpick.sources.predictions import PREDICTED_ROOM, PredictionFile
from innpick.sources.tables import KeyedTable, Table


def rule_based_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's cheapest offer after the rebate, without using a model."""
    offers_df = read_table(spark, data_dir, "test_offers").select(
        SEQ, ORDER, ROOM, PRICE, REBATE
    )
    scores_df = derive_columns(
        parse_valid_ids(offers_df, [ORDER, ROOM]), {SCORE: f"{REBATE} - {PRICE}"}
    )
    picks_df = select_best_per_group(nan_to_null(scores_df), [ORDER], [ROOM, SCORE])
    return submission.format_predictions(picks_df, also=[SCORE])


def pick_top1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scored offers and flag each order's top-scoring offer as ``picked``."""
    scores_df = read_table(spark, data_dir, "offer_scores").select(
        SEQ, ORDER, ROOM, SCORE
    )
    return flag_best(scores_df, [ORDER], drop_repeats=True).drop(SCORE)


def write_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's top-scoring room to the prediction file and read it back."""
    predictions_df = submission.build_predictions(
        read_table(spark, data_dir, "offer_scores")
    )
    prediction_file = PredictionFile(spark, new_run_folder(spark, "predictions"))
    return submission.publish_predictions(predictions_df, prediction_file)


def repair_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite a prediction file, keeping the first row per order."""
    prediction_file = PredictionFile(spark, new_run_folder(spark, "predictions"))
    return submission.repair(
        read_table(spark, data_dir, "draft_picks"), prediction_file
    )


def resume_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the picks incrementally by batch, resuming across restarts.

    The first run processes half the batches, the second processes the rest, and the third is
    a no-op. The result matches a single uninterrupted run.
    """
    scores_df = read_table(spark, data_dir, "offer_scores")
    path = new_run_folder(spark, "picks")
    batches = submission.list_batch_numbers(scores_df)
    for run_batches in (batches[: len(batches) // 2], batches, batches):
        picks_df = submission.merge_batches(
            scores_df, KeyedTable(spark, path, [ORDER]), run_batches
        )
    return picks_df


def upsert_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new predictions into the stored table and report the outcome for each order."""
    table = Table(spark, new_run_folder(spark, "predictions"))
    table.replace(
        keep_first(read_table(spark, data_dir, "draft_picks"), [ORDER]).drop(SEQ)
    )
    updates_df = submission.build_predictions(
        read_table(spark, data_dir, "offer_scores")
    )
    return submission.upsert(table, updates_df)


def uncovered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct scored offers for orders that have no saved prediction."""
    scores_df = read_table(spark, data_dir, "offer_scores").select(
        SEQ, submission.BATCH, ORDER, ROOM
    )
    unpredicted_df = submission.filter_unpredicted_orders(
        scores_df, read_table(spark, data_dir, "draft_picks")
    )
    return unpredicted_df.distinct()


def duplicate_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders in a prediction file; ``n_rooms`` above 1 means the rows conflict."""
    aggregations = {
        "n_rooms": f"count(DISTINCT {PREDICTED_ROOM})",
        "first_seq": f"min({SEQ})",
        "last_seq": f"max({SEQ})",
    }
    return find_duplicate_keys(
        read_table(spark, data_dir, "draft_picks"), [ORDER], aggregations
    )


def validate_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each scored order has exactly one prediction, for a room it was offered."""
    return submission.find_validation_errors(
        read_table(spark, data_dir, "draft_picks"),
        read_table(spark, data_dir, "offer_scores"),
    )
