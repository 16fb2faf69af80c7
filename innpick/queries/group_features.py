"""Compute each family of group features on the raw training offers.

Ids are compared as raw strings, null ids form their own group, and no imputation is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import keep, nan_to_null
from innpick.operators import group_features as features
from innpick.operators.distributions import approx_frequent_keys
from innpick.operators.grouping import GroupFeatures, add_group_features
from innpick.operators.ordering import ArrivalOrder
from innpick.queries.splits import N_CHUNKS
from innpick.schema import ORDER, ROOM, ROOM_TYPE, SEQ
from innpick.sources.catalog import read_table

FREQUENT_OFFER_SHARE = 0.001


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = read_table(spark, data_dir, "train_offers")
    return nan_to_null(keep(offers, [SEQ, *features.GROUP_FEATURE_INPUTS]))


def _compute_feature_family(
    spark: SparkSession, data_dir: str, family: GroupFeatures
) -> DataFrame:
    return keep(
        add_group_features(_offers(spark, data_dir), [family]), [SEQ, *family.features]
    )


def user_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's difference from the min, max and mean price shown to the same user."""
    return _compute_feature_family(spark, data_dir, features.USER_PRICE_SPREAD)


def order_popularity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's difference from its order's maximum for seven popularity ratios."""
    return _compute_feature_family(spark, data_dir, features.ORDER_POPULARITY_GAP)


def offer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each row's offer was shown across all orders."""
    return _compute_feature_family(spark, data_dir, features.OFFER_FREQUENCY)


def type_popularity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's difference from its room type's maximum popularity across all orders."""
    return _compute_feature_family(spark, data_dir, features.TYPE_POPULARITY_GAP)


def best_offer_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference from the best rebate, price and discount per order and room type."""
    return _compute_feature_family(spark, data_dir, features.BEST_OFFER_GAP)


def group_extreme_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the offers with the min price, max price and max rebate in each order, including ties."""
    return _compute_feature_family(spark, data_dir, features.ORDER_EXTREME_FLAGS)


def group_features_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group features within each of eight chunks to simulate a chunked run.

    ``split_order`` flags orders that span more than one chunk.
    """
    ordering = ArrivalOrder(_offers(spark, data_dir))
    families = [
        features.USER_PRICE_SPREAD.within("chunk_no"),
        features.BEST_OFFER_GAP.within("chunk_no"),
        features.OFFER_FREQUENCY.within("chunk_no"),
        features.TYPE_POPULARITY_GAP.within("chunk_no"),
        GroupFeatures(
            (ORDER,), {"_cut": "min(chunk_no) < max(chunk_no)"}, {"split_order": "_cut"}
        ),
    ]
    return add_group_features(
        ordering.chunked(ordering.chunk_size_for(N_CHUNKS)), families
    ).select(
        SEQ,
        "chunk_no",
        "price_diff_ordermin",
        "basic_size",
        features.OFFER_COUNT,
        "diff_basic_max_real",
        "split_order",
    )


def frequent_offers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers that account for at least 0.1% of all rows, with approximate counts."""
    offers = (
        read_table(spark, data_dir, "train_offers").select(ROOM_TYPE, ROOM).dropna()
    )
    return approx_frequent_keys(
        offers, [ROOM_TYPE, ROOM], FREQUENT_OFFER_SHARE, features.OFFER_COUNT
    )
