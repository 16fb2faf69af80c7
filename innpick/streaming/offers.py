"""Streaming jobs for offers: cleaning, scoring and running aggregates.

Each job writes under its own ``output`` folder and resumes from the checkpoints there. With a
trigger ``interval`` such as ``"1 minute"`` it runs until stopped; without one it processes the
available data and terminates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import nan_to_null_expr
from innpick.operators.encoding import fit_rates
from innpick.operators.imputation import Imputer
from innpick.plans.booking_model import BookingModel
from innpick.plans.cleaning import (
    validate_offer_schema,
    parse_valid_ids,
    filter_malformed_ids,
)
from innpick.plans.features import featurize
from innpick.schema import PRICE, USER
from innpick.sources.tables import KeyedTable, Table
from innpick.streaming.sinks import StreamingJob, append_files, start_foreach_batch


def _append_with_quarantine(
    offers: DataFrame,
    result_df: DataFrame,
    output: str,
    table_name: str,
    interval: str | None,
) -> StreamingJob:
    queries = [
        append_files(result_df, output, table_name, interval),
        append_files(filter_malformed_ids(offers), output, "quarantine", interval),
    ]
    reader = offers.sparkSession.read.schema(result_df.schema)
    return StreamingJob(queries, lambda: reader.parquet(f"{output}/{table_name}"))


def clean(
    offers: DataFrame, imputer: Imputer, output: str, interval: str | None = None
) -> StreamingJob:
    """Clean offers with the imputer fitted in training and append them to ``<output>/offers``."""
    validate_offer_schema(offers)
    cleaned_df = imputer.apply(parse_valid_ids(offers))
    return _append_with_quarantine(offers, cleaned_df, output, "offers", interval)


def score(
    offers: DataFrame, model: BookingModel, output: str, interval: str | None = None
) -> StreamingJob:
    """Append each offer's booking probability to ``<output>/scores``.

    Groups are never complete in a stream, so the model must use only row-level features.
    """
    if not model.scores_single_rows:
        raise ValueError(
            "a stream needs a model without group features, neighbour fills or rates"
        )
    validate_offer_schema(offers)
    scores_df = model.score(featurize(parse_valid_ids(offers), model.recipe))
    return _append_with_quarantine(offers, scores_df, output, "scores", interval)


def track_user_prices(
    offers: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Maintain the minimum, maximum and mean price shown to each user in ``<output>/users``."""
    price = F.expr(nan_to_null_expr(PRICE))
    user_stats_df = offers.groupBy(USER).agg(
        F.count("*").alias("n_rows"),
        F.count(price).alias("n_priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
    )
    table = KeyedTable(offers.sparkSession, f"{output}/users", [USER])
    query = start_foreach_batch(user_stats_df, "update", table.upsert, output, interval)
    return StreamingJob([query], table.read)


def track_booking_rates(
    offers: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Maintain the booking rate of each tag-and-service value pair in ``<output>/rates``."""
    table = Table(offers.sparkSession, f"{output}/rates")
    query = start_foreach_batch(
        fit_rates(offers), "complete", table.replace, output, interval
    )
    return StreamingJob([query], table.read)
