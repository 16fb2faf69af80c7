"""Run each streaming job on a stored table replayed in micro-batches and return its output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import keep
from innpick.operators import encoding
from innpick.plans.booking_model import BookingModel
from innpick.plans.cleaning import fit_imputer, parse_valid_ids
from innpick.plans.prediction import train_and_save
from innpick.queries.overview import OUTPUT_UNLABELLED_COLUMNS
from innpick.schema import LABEL, PRICE, USER
from innpick.session import new_run_folder
from innpick.sources.catalog import read_table
from innpick.streaming import offers, scores
from innpick.streaming.replay import replay


def _prepare_backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> tuple[DataFrame, str]:
    """Return a stream that replays the table and a new output directory for the job."""
    output_dir = new_run_folder(spark, "stream")
    return (
        replay(spark, data_dir, table_name, f"{output_dir}/landing", columns),
        output_dir,
    )


def stream_clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of unlabelled offers using an imputer fitted on the training offers."""
    imputer = fit_imputer(parse_valid_ids(read_table(spark, data_dir, "train_offers")))
    stream_df, output_dir = _prepare_backfill(spark, data_dir, "test_offers")
    return keep(
        offers.clean(stream_df, imputer, output_dir).finish(), OUTPUT_UNLABELLED_COLUMNS
    )


def stream_score_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of unlabelled offers with a saved model using only row-level features."""
    stream_df, output_dir = _prepare_backfill(spark, data_dir, "test_offers")
    train_and_save(
        read_table(spark, data_dir, "train_offers"), output_dir, for_streams=True
    )
    return offers.score(
        stream_df, BookingModel.load(spark, f"{output_dir}/model"), output_dir
    ).finish()


def stream_user_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running min, max and mean offer price for each user."""
    stream_df, output_dir = _prepare_backfill(
        spark, data_dir, "train_offers", [USER, PRICE]
    )
    return offers.track_user_prices(stream_df, output_dir).finish()


def stream_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the booking rate of each tag and service value pair as labelled offers arrive."""
    stream_df, output_dir = _prepare_backfill(
        spark, data_dir, "train_offers", [LABEL, *encoding.INPUT_COLUMNS]
    )
    return offers.track_booking_rates(stream_df, output_dir).finish()


def stream_pick_top1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's top-scoring offer, accepting arbitrarily late scores."""
    return scores.track_picks(
        *_prepare_backfill(spark, data_dir, "offer_scores")
    ).finish()


def stream_session_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track one pick per order and session window, so a rescored order gets a new pick."""
    return scores.track_session_picks(
        *_prepare_backfill(spark, data_dir, "offer_scores")
    ).finish()


def stream_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each trial's hit rate as its holdout scores arrive."""
    return scores.track_hit_rates(
        *_prepare_backfill(spark, data_dir, "holdout_scores")
    ).finish()
