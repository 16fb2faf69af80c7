"""Command-line interface. Run with ``python -m innpick <job> ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from innpick.models.boosting import BoostedTrees
from innpick.models.examples import Learner
from innpick.models.stacking import Stacked
from innpick.operators.imputation import FALLBACK_METHODS, MEAN
from innpick.plans import prediction, submission
from innpick.plans.booking_model import BookingModel
from innpick.plans.cleaning import load_fill_values
from innpick.plans.ingest import IngestResult, ingest_delivery
from innpick.plans.selection import TuningPlan
from innpick.plans.training import RAW_INPUTS, InputConfig
from innpick.queries import find_queries
from innpick.session import get_job_session
from innpick.sources.predictions import PredictionFile, read_draft
from innpick.sources.tables import Table
from innpick.streaming import offers, scores
from innpick.streaming.replay import watch_folder

# Streaming jobs that need no model, mapped to their start function and input table type.
STREAM_TRACKERS = {
    "user-prices": (offers.track_user_prices, "train_offers"),
    "booking-rates": (offers.track_booking_rates, "train_offers"),
    "picks": (scores.track_picks, "offer_scores"),
    "session-picks": (scores.track_session_picks, "offer_scores"),
    "hit-rates": (scores.track_hit_rates, "holdout_scores"),
}

_INPUT_FILES_HELP = (
    "folder of train* and test* files, or a .parquet table of their lines"
)
_STREAM_SOURCE_HELP = "folder in which Parquet files arrive"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("innpick").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)


def _train_and_predict(options: argparse.Namespace) -> None:
    """Fit a model on the training files and predict the orders of the test files."""
    fit_args = (
        _build_learner(options),
        _get_training_slice(options),
        _get_input_options(options),
    )
    result = prediction.train_and_predict(
        get_job_session(), options.input, options.output, *fit_args
    )
    print(json.dumps({"predictions": result.path, **result.model.metrics}))


def _ingest(options: argparse.Namespace) -> None:
    """Load the delivered files into typed tables, and count the rejected lines by reason."""
    ingested = _ingest_input(options)
    rejected = dict(ingested.quarantine.groupBy("reason").count().collect())
    counts = {
        "train": ingested.train.count(),
        "test": ingested.test.count(),
        "rejected": rejected,
    }
    print(json.dumps(counts))


def _train(options: argparse.Namespace) -> None:
    """Fit or tune a model on the training files, and save it."""
    fit_args = (
        _build_learner(options),
        _get_training_slice(options),
        _get_input_options(options),
    )
    model = prediction.train_and_save(
        _ingest_input(options).train,
        options.output,
        *fit_args,
        for_streams=options.for_streams,
    )
    print(
        json.dumps(
            {"model": f"{options.output}/model", **model.settings, **model.metrics}
        )
    )


def _predict(options: argparse.Namespace) -> None:
    """Predict the orders of the test files with a saved model."""
    model = BookingModel.load(get_job_session(), options.model)
    result = prediction.predict(_ingest_input(options).test, model, options.output)
    print(json.dumps({"predictions": result.path}))


def _deduplicate_predictions(options: argparse.Namespace) -> None:
    """Rewrite a prediction file that repeats orders, keeping the first row of each."""
    spark = get_job_session()
    prediction_file = PredictionFile(spark, f"{options.output}/predictions")
    submission.repair(read_draft(spark, options.input), prediction_file)
    print(json.dumps({"predictions": prediction_file.current_path()}))


def _score_stream(options: argparse.Namespace) -> None:
    """Score unlabelled offers as they arrive, with a model trained for streams."""
    spark = get_job_session()
    model = BookingModel.load(spark, options.model)
    stream = watch_folder(spark, options.input, "test_offers", options.files_per_batch)
    offers.score(stream, model, options.output, options.interval).finish()


def _track(options: argparse.Namespace) -> None:
    """Keep a table of picks or statistics current as offers or scores arrive."""
    start_tracker, table = STREAM_TRACKERS[options.what]
    stream = watch_folder(
        get_job_session(), options.input, table, options.files_per_batch
    )
    start_tracker(stream, options.output, interval=options.interval).finish().show()


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables, and show or store its result."""
    spark = get_job_session()
    result = find_queries()[options.name](spark, options.data_dir)
    if options.output is None:
        result.show()
    else:
        Table(spark, options.output).replace(result)


def _ingest_input(options: argparse.Namespace) -> IngestResult:
    return ingest_delivery(
        get_job_session(), options.input, f"{options.output}/ingested"
    )


def _build_learner(options: argparse.Namespace) -> Learner | TuningPlan:
    if options.plan is None:
        trees = BoostedTrees().with_settings(options.settings)
        return Stacked(trees) if options.stacked else trees
    if options.settings or options.stacked:
        raise SystemExit("--plan cannot be combined with --settings or --stacked")
    return TuningPlan.from_document(json.loads(options.plan.read_text()))


def _get_training_slice(options: argparse.Namespace) -> prediction.TrainingSlice | None:
    return prediction.TrainingSlice(*options.slice) if options.slice else None


def _get_input_options(options: argparse.Namespace) -> InputConfig:
    fill_values = options.fill_values and load_fill_values(
        Table(get_job_session(), options.fill_values)
    )
    return InputConfig(
        tuple(options.raw_inputs), fill_values or options.fill, options.booking_rates
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="innpick", description="Predict booked hotel offers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, input_help: str | None
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        if input_help:
            job.add_argument("input", help=input_help)
            job.add_argument("output", help="folder for everything that the job writes")
        return job

    main_job = add_job("train-and-predict", _train_and_predict, _INPUT_FILES_HELP)
    add_job("ingest", _ingest, _INPUT_FILES_HELP)
    train = add_job("train", _train, _INPUT_FILES_HELP)
    predict = add_job("predict", _predict, _INPUT_FILES_HELP)
    add_job(
        "repair",
        _deduplicate_predictions,
        "CSV file of predictions, or a folder of such files",
    )
    score_stream = add_job("score-stream", _score_stream, _STREAM_SOURCE_HELP)
    track = add_job("track", _track, _STREAM_SOURCE_HELP)
    query = add_job("query", _run_query, None)

    for job in (main_job, train):
        job.add_argument(
            "--settings", type=json.loads, default={}, help="tree settings as JSON"
        )
        job.add_argument(
            "--stacked", action="store_true", help="feed stacked regressions to trees"
        )
        job.add_argument("--plan", type=Path, help="tune by the plan in this JSON file")
        job.add_argument(
            "--raw-inputs", nargs="*", default=RAW_INPUTS, help="offer columns to use"
        )
        job.add_argument(
            "--booking-rates", action="store_true", help="use rates of code pairs"
        )
        fill_group = job.add_mutually_exclusive_group()
        fill_group.add_argument(
            "--fill", choices=FALLBACK_METHODS, default=MEAN, help="fallback method"
        )
        fill_group.add_argument(
            "--fill-values", help="folder of saved fill values to use"
        )
        job.add_argument(
            "--slice",
            type=int,
            nargs=2,
            metavar=("SIZE", "SKIP"),
            help="train only on the chunk of SIZE rows that follows SKIP such chunks",
        )
    train.add_argument(
        "--for-streams", action="store_true", help="use no group features"
    )
    for job in (predict, score_stream):
        job.add_argument("--model", required=True, help="folder of a saved model")
    for job in (score_stream, track):
        job.add_argument("--interval", help="keep running, such as every '1 minute'")
        job.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
    track.add_argument("--what", required=True, choices=STREAM_TRACKERS)
    query.add_argument(
        "name", choices=sorted(find_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument("--output", help="folder to store the result in, as Parquet")
    return parser
