"""Build, save and reuse the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innpick.functions.expressions import keep
from innpick.operators.group_features import GROUP_FEATURE_INPUTS, OFFER_FEATURES
from innpick.plans import feature_store, features
from innpick.plans.cleaning import parse_and_impute
from innpick.queries.overview import OUTPUT_SCORING_FEATURES, OUTPUT_TRAINING_FEATURES
from innpick.queries.splits import N_CHUNKS
from innpick.schema import ID_COLUMNS, ORDER, SEQ
from innpick.session import new_run_folder, run_concurrently
from innpick.sources.catalog import read_table
from innpick.sources.tables import Table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: cleaned offers with all 85 features, imputed and cast to 32 bits."""
    offers = read_table(spark, data_dir, "train_offers")
    features_df = features.build_training_features(
        offers, new_run_folder(spark, "features")
    )
    return keep(features_df, OUTPUT_TRAINING_FEATURES)


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same features for the unlabelled offers, imputed with training set statistics."""
    output = new_run_folder(spark, "scoring-features")
    recipe, _ = features.fit_recipe(
        read_table(spark, data_dir, "train_offers"), Table(spark, f"{output}/training")
    )
    offers = read_table(spark, data_dir, "test_offers")
    return keep(
        features.build_scoring_features(offers, recipe, output), OUTPUT_SCORING_FEATURES
    )


def build_features_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table in eight chunks, each using only its own statistics."""
    offers = read_table(spark, data_dir, "train_offers")
    features_df = features.build_chunked_features(
        offers, N_CHUNKS, new_run_folder(spark, "features")
    )
    return keep(features_df, [*OUTPUT_TRAINING_FEATURES, "chunk_no"])


def _read_cleaned_inputs(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    required_columns = dict.fromkeys([SEQ, *ID_COLUMNS, *GROUP_FEATURE_INPUTS])
    return parse_and_impute(
        keep(read_table(spark, data_dir, f"{dataset}_offers"), required_columns)
    )


def feature_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 order and room-type features once, and save them for later runs."""
    table = Table(spark, new_run_folder(spark, "group-features"))
    return table.replace(
        feature_store.offer_features(_read_cleaned_inputs(spark, data_dir, "train"))
    )


def feature_table_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse the saved training features for each dataset they cover; otherwise recompute them."""
    output = new_run_folder(spark, "group-features")
    saved_table = Table(spark, f"{output}/saved")
    train_df = _read_cleaned_inputs(spark, data_dir, "train")
    saved_table.replace(feature_store.offer_features(train_df))

    def join_features(dataset: str, df: DataFrame) -> DataFrame:
        dataset_table = Table(spark, f"{output}/{dataset}")
        result = feature_store.load_or_compute_features(
            df, feature_store.offer_features, dataset_table, saved_table
        )
        return feature_store.join_by_seq_checked(
            df.select(SEQ, ORDER), result.rows
        ).select(
            F.lit(dataset).alias("dataset"),
            SEQ,
            ORDER,
            F.lit(result.reused).alias("reused"),
            *OFFER_FEATURES,
        )

    train_features, test_features = run_concurrently(
        spark,
        [
            lambda: join_features("train", train_df),
            lambda: join_features(
                "test", _read_cleaned_inputs(spark, data_dir, "test")
            ),
        ],
    )
    return train_features.union(test_features)


def merge_offer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-offer statistics on the training offers, then upsert the test offers as a batch.

    The batch is merged twice to simulate at-least-once delivery and is counted only once.
    """
    table = Table(spark, new_run_folder(spark, "offer-stats"))
    feature_store.merge_offer_stats(
        table, read_table(spark, data_dir, "train_offers"), "train"
    )
    batch_df = read_table(spark, data_dir, "test_offers")
    feature_store.merge_offer_stats(table, batch_df, "test")
    return feature_store.merge_offer_stats(table, batch_df, "test")
