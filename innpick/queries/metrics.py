"""Evaluation metrics for previous tuning trials and rule-based baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innpick.functions.row_features import SAME_AS_LAST_ORDER
from innpick.operators import metrics
from innpick.schema import PRICE, REBATE
from innpick.sources.catalog import read_table

TRIAL = "trial_no"
TOP_K_VALUES = (1, 2, 3, 5, 10)

# Maps each rule-based baseline to the SQL expression that scores an offer.
BASELINE_RULES = {
    "cheapest": f"-{PRICE}",
    "cheapest_after_rebate": f"{REBATE} - {PRICE}",
    "top_rank": "-double(rank)",
    "most_popular": "room_30days_ordnumratio",
    "same_as_last": SAME_AS_LAST_ORDER["is_last_roomid"],
}


def hit_rate_by_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's fraction of orders whose top pick was booked; flag the best trial."""
    hit_rates_df = metrics.hit_rates(
        read_table(spark, data_dir, "holdout_scores"), [TRIAL]
    )
    # These unpartitioned windows process only one row per trial.
    rank_window = Window.orderBy(F.desc("hit_rate"), TRIAL)
    return hit_rates_df.select(
        "*",
        F.max("hit_rate").over(Window.orderBy(TRIAL)).alias("best_so_far"),
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )


def hit_rate_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's fraction of orders whose booked offer ranks in the top k."""
    scores_df = read_table(spark, data_dir, "holdout_scores")
    return metrics.hit_rates_at_k(scores_df, TOP_K_VALUES, [TRIAL])


def hit_rate_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's hit rate by offer count, since small orders are easier to predict."""
    return metrics.hit_rates_by_order_size(
        read_table(spark, data_dir, "holdout_scores"), [TRIAL]
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's confusion matrix and accuracy; scores above 0.5 predict a booking."""
    return metrics.confusion_counts(
        read_table(spark, data_dir, "holdout_scores"), [TRIAL]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's exact ROC AUC."""
    return metrics.roc_auc(read_table(spark, data_dir, "holdout_scores"), [TRIAL])


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each trial's ROC AUC to within 0.005 without shuffling the scores."""
    return metrics.roc_auc_approx(
        read_table(spark, data_dir, "holdout_scores"), [TRIAL]
    )


def baseline_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of each rule-based baseline on the training orders."""
    offers_df = read_table(spark, data_dir, "train_offers")
    return metrics.hit_rates_by_rule(offers_df, BASELINE_RULES, "baseline")
