"""Compute each row-level feature family on the raw training offers, without imputation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from innpick.functions import row_features as features
from innpick.functions.expressions import nan_to_null
from innpick.schema import SEQ
from innpick.sources.catalog import read_table


def _compute_feature_family(
    spark: SparkSession, data_dir: str, feature_exprs: Mapping[str, str]
) -> DataFrame:
    offers_df = nan_to_null(read_table(spark, data_dir, "train_offers"))
    return offers_df.selectExpr(
        SEQ, *(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    )


def price_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices within the user's historical range per horizon and compute the discount ratio."""
    return _compute_feature_family(
        spark, data_dir, {**features.PRICE_RANGE_FLAGS, **features.DISCOUNT}
    )


def same_as_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the offer's ids, rank, star, services and tags that match the user's last booking."""
    return _compute_feature_family(spark, data_dir, features.SAME_AS_LAST_ORDER)


def preference_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user's lifetime booking ratio for each of the offer's service codes."""
    return _compute_feature_family(spark, data_dir, features.LIFETIME_PREFERENCES)


def preference_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user's booking ratio per horizon for each of the offer's service codes."""
    return _compute_feature_family(spark, data_dir, features.HORIZON_PREFERENCES)


def deal_price_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and rebate deltas from the user's historical deal averages."""
    return _compute_feature_family(spark, data_dir, features.DEAL_PRICE_DELTAS)


def profile_price_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price with the mean, min, max and dispersion of the user's lifetime prices."""
    return _compute_feature_family(spark, data_dir, features.PROFILE_PRICE_DELTAS)


def horizon_price_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price deltas from the user's mean, median, min and max price per horizon."""
    return _compute_feature_family(spark, data_dir, features.HORIZON_PRICE_DELTAS)


def last_order_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and rebate deltas from the user's last booking."""
    return _compute_feature_family(spark, data_dir, features.LAST_ORDER_DELTAS)
