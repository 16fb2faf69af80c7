"""Data quality reports for checking the offer data before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innpick.plans import audits
from innpick.sources.catalog import read_table


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid training orders.

    A valid order has exactly one booking, one user, no duplicate offers and contiguous rows.
    """
    return audits.find_invalid_orders(read_table(spark, data_dir, "train_offers"))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw column's univariate AUC against the booking label, for feature selection."""
    return audits.compute_column_aucs(read_table(spark, data_dir, "train_offers"))


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test missing rates and means, to check that the fill values still apply."""
    return audits.compute_column_drift(
        read_table(spark, data_dir, "train_offers"),
        read_table(spark, data_dir, "test_offers"),
    )


def unseen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test order, user, room type and offer ids that are absent from the training set."""
    return audits.count_unseen_ids(
        read_table(spark, data_dir, "train_offers"),
        read_table(spark, data_dir, "test_offers"),
    )
