"""Predict the booked room of each order: with a saved model, or end to end from delivered files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from innpick.models.boosting import BoostedTrees
from innpick.models.examples import Learner
from innpick.operators.ordering import ArrivalOrder
from innpick.operators.ranking import select_best_per_group
from innpick.plans import submission, training
from innpick.plans.booking_model import BookingModel
from innpick.plans.cleaning import quarantine_malformed, validate_offer_schema
from innpick.plans.features import scoring_features
from innpick.plans.ingest import ingest_delivery
from innpick.plans.selection import TuningPlan, tune
from innpick.plans.training import InputConfig
from innpick.schema import ORDER, ROOM, SCORE, SEQ
from innpick.session import run_concurrently
from innpick.sources.predictions import PredictionFile
from innpick.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSlice:
    """Restrict training to one chunk of ``chunk_size`` rows, after skipping ``skip`` chunks."""

    chunk_size: int
    skip: int = 0


@dataclass(frozen=True)
class PredictionResult:
    """The rows and directory of the output CSV, the top offer per order, and the model used."""

    rows: DataFrame
    path: str
    picks: DataFrame
    model: BookingModel


def score_offers(offers: DataFrame, model: BookingModel, output: str) -> DataFrame:
    """Score raw offers. Their group features and malformed rows are saved under ``output``."""
    spark = offers.sparkSession
    validate_offer_schema(offers)
    group_table = Table(spark, f"{output}/group_features")
    features, _ = run_concurrently(
        spark,
        [
            lambda: scoring_features(offers, model.recipe, group_table),
            lambda: quarantine_malformed(offers, output),
        ],
    )
    return model.score(features)


def predict(offers: DataFrame, model: BookingModel, output: str) -> PredictionResult:
    """Write each order's most likely room to ``<output>/predictions`` as CSV.

    ``<output>/picks`` stores each prediction with its ``seq``, score and the order's offer count.
    """
    spark = offers.sparkSession
    scores = score_offers(offers, model, f"{output}/scoring")
    best_df = select_best_per_group(
        scores, [ORDER], [ROOM, SEQ, SCORE], {"n_offers": "count(*)"}
    )
    predictions = Table(spark, f"{output}/picks").replace(
        submission.format_predictions(best_df, also=[SEQ, SCORE, "n_offers"])
    )
    file = PredictionFile(spark, f"{output}/predictions")
    return PredictionResult(
        file.replace(predictions), file.current_path(), predictions, model
    )


def train_and_save(
    offers: DataFrame,
    output: str,
    learner: Learner | TuningPlan = BoostedTrees(),
    training_slice: TrainingSlice | None = None,
    input_config: InputConfig = InputConfig(),
    for_streams: bool = False,
) -> BookingModel:
    """Fit or tune a model on raw labelled offers, and save it as ``<output>/model``.

    With ``for_streams``, the model uses only row-level features.
    """
    spark = offers.sparkSession
    if training_slice is not None:
        offers = ArrivalOrder(offers).chunk(
            training_slice.chunk_size, training_slice.skip
        )
    group_table = (
        None if for_streams else Table(spark, f"{output}/training/group_features")
    )
    training_set = training.prepare_training_set(
        offers, group_table, choices=input_config
    )
    if isinstance(learner, TuningPlan):
        tune(training_set, learner, output)
        model = BookingModel.load(spark, f"{output}/model")
    else:
        model = training.train(training_set, learner)
        model.save(spark, f"{output}/model")
    log.info("holdout hit rate: %s", model.metrics["holdout_hit_rate"])
    return model


def train_and_predict(
    spark: SparkSession,
    input_path: str,
    output: str,
    learner: Learner | TuningPlan = BoostedTrees(),
    training_slice: TrainingSlice | None = None,
    input_config: InputConfig = InputConfig(),
) -> PredictionResult:
    """Run the main job: ingest the delivery, fit a model on ``train*``, and predict on ``test*``.

    ``input_path`` is a directory of tab-separated files or a Parquet table of their lines. If
    ``learner`` is a tuning plan, the best model is used. Test rows never influence the fit. To
    resume an interrupted job, rerun it with the same ``output``: ingested files and saved group
    features are reused, and readers see the last complete predictions throughout.
    """
    delivery = ingest_delivery(spark, input_path, f"{output}/ingested")
    model = train_and_save(
        delivery.train, output, learner, training_slice, input_config
    )
    return predict(delivery.test, model, output)
