"""Target encoding (booking rates) and feature crosses for tag and service code pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import derive_columns, keep
from innpick.models.tuning import N_FOLDS
from innpick.operators import encoding
from innpick.plans.encodings import load_encodings, save_encodings
from innpick.queries.splits import RAW_ORDER_FOLD
from innpick.schema import LABEL, ORDER, SEQ
from innpick.session import new_run_folder
from innpick.sources.catalog import read_table
from innpick.sources.tables import Table


def _read_labelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = read_table(spark, data_dir, "train_offers")
    return keep(offers, [SEQ, ORDER, LABEL, *encoding.INPUT_COLUMNS])


def target_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking rate for each (tag code, service code) pair."""
    return encoding.fit_rates(_read_labelled_codes(spark, data_dir))


def encode_training_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 16 feature crosses and booking rates to the training offers and save the encodings."""
    offers = _read_labelled_codes(spark, data_dir)
    rates = save_encodings(offers, Table(spark, new_run_folder(spark, "encodings")))
    return keep(encoding.encode(offers, rates), [SEQ, *encoding.ENCODED_COLUMNS])


def encode_test_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved training encodings to the unlabelled offers; unseen pairs encode as null."""
    table = Table(spark, new_run_folder(spark, "encodings"))
    save_encodings(_read_labelled_codes(spark, data_dir), table)
    offers = keep(
        read_table(spark, data_dir, "test_offers"), [SEQ, *encoding.INPUT_COLUMNS]
    )
    return keep(
        encoding.encode(offers, load_encodings(table)), [SEQ, *encoding.ENCODED_COLUMNS]
    )


def target_rate_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold booking rates to prevent target leakage from an order's own labels."""
    offers = derive_columns(
        _read_labelled_codes(spark, data_dir), {"fold": RAW_ORDER_FOLD}
    )
    rates = encoding.fit_out_of_fold_rates(offers, "fold", N_FOLDS)
    encoded_df = encoding.add_rates(offers, rates, "fold")
    return keep(encoded_df, [SEQ, "fold", *encoding.RATE_COLUMNS.values()])
