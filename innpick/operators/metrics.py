"""Evaluation metrics: order-level hit rates, and row-level accuracy and AUC.

Metrics accept ``by`` columns, such as a trial or a tree count, and evaluate all groups in one
pass. Without ``by``, a metric returns one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innpick.functions.expressions import flag
from innpick.operators.distributions import approx_quantiles
from innpick.operators.grouping import broadcast_if_small
from innpick.operators.ordering import bucketize
from innpick.operators.ranking import (
    top_k_per_group,
    best_row_expr,
    select_best_per_group,
)
from innpick.schema import BOOKED, LABEL, LABELLED, ORDER, SCORE
from innpick.session import checkpointed

_HIT_RATE = "try_divide(n_hits, n_orders) AS hit_rate"
_CLASS_COUNTS = ("n_positive", "n_negative")
_SUM_CLASSES = tuple(f"sum({name}) AS {name}" for name in _CLASS_COUNTS)
_TIED_WINS = "double(n_positive) * n_negative / 2 AS wins"
_AUC = "try_divide(wins, double(n_positive) * n_negative) AS auc"


def _aggregate(df: DataFrame, by: Sequence[str], *aggregates: str) -> DataFrame:
    return df.groupBy(*by).agg(*map(F.expr, aggregates))


def hit_rates(
    scored_df: DataFrame, by: Sequence[str] = (), score: str = SCORE
) -> DataFrame:
    """Compute the fraction of orders whose top offer was booked. Orders with no booking are misses."""
    picks_df = select_best_per_group(scored_df, [*by, ORDER], [LABEL], score=score)
    counts_df = _aggregate(
        picks_df, by, "count(*) AS n_orders", f"count_if({BOOKED}) AS n_hits"
    )
    return counts_df.selectExpr("*", _HIT_RATE)


def update_hit_rates(
    rates_df: DataFrame | None,
    added_df: DataFrame,
    removed_df: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Incrementally update previous :func:`hit_rates`, if any, with added and removed labelled picks."""
    partial_counts_df = added_df.selectExpr(
        *by, "1 AS n_orders", f"{flag(BOOKED)} AS n_hits"
    )
    partial_counts_df = partial_counts_df.union(
        removed_df.selectExpr(*by, "-1", f"-{flag(BOOKED)}")
    )
    if rates_df is not None:
        partial_counts_df = partial_counts_df.union(
            rates_df.select(partial_counts_df.columns)
        )
    counts_df = _aggregate(
        partial_counts_df, by, "sum(n_orders) AS n_orders", "sum(n_hits) AS n_hits"
    )
    return counts_df.selectExpr("*", _HIT_RATE)


def hit_rates_by_rule(df: DataFrame, rules: Mapping[str, str], name: str) -> DataFrame:
    """Compute the hit rate of each named score expression in a single pass."""
    hit_exprs = ", ".join(best_row_expr(BOOKED, score) for score in rules.values())
    orders_df = _aggregate(df, [ORDER], f"array({hit_exprs}) AS hit")
    rule_structs = [
        F.struct(F.lit(rule).alias(name), F.count_if(F.col("hit")[i]).alias("n_hits"))
        for i, rule in enumerate(rules)
    ]
    totals_df = orders_df.agg(
        F.count("*").alias("n_orders"), F.array(*rule_structs).alias("rules")
    )
    return totals_df.selectExpr("n_orders", "inline(rules)").selectExpr(
        name, "n_orders", "n_hits", _HIT_RATE
    )


def hit_rates_at_k(
    scored_df: DataFrame, k_values: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """For each ``k``, compute the fraction of orders with a booked row in their top ``k``."""
    top_k_df = top_k_per_group(scored_df, [*by, ORDER], max(k_values))
    orders_df = _aggregate(
        top_k_df, [*by, ORDER], f"min(place) FILTER (WHERE {BOOKED}) AS booked_place"
    )
    per_k_df = orders_df.withColumn("k", F.explode(F.lit(sorted(set(k_values)))))
    counts_df = _aggregate(
        per_k_df,
        [*by, "k"],
        "count(*) AS n_orders",
        "count_if(booked_place <= k) AS n_hits",
    )
    return counts_df.selectExpr("*", _HIT_RATE)


def hit_rates_by_order_size(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the hit rate by number of offers per order, with a uniform random baseline."""
    order_aggregates = {"n_offers": "count(*)", "n_booked": f"count_if({BOOKED})"}
    counts_df = _aggregate(
        select_best_per_group(scored_df, [*by, ORDER], [LABEL], order_aggregates),
        [*by, "n_offers"],
        "count(*) AS n_orders",
        f"count_if({BOOKED}) AS n_hits",
        "sum(n_booked) / sum(n_offers) AS random_rate",
    )
    return counts_df.selectExpr(
        *by, "n_offers", "n_orders", "n_hits", _HIT_RATE, "random_rate"
    )


def _has_score_and_label(score: str) -> str:
    """Return the SQL filter for row-level metrics: a non-missing score and a label of 0 or 1."""
    return f"{LABELLED} AND {score} IS NOT NULL AND NOT isnan({score})"


def confusion_counts(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    score: str = SCORE,
) -> DataFrame:
    """Compute the confusion matrix and accuracy. A score above the threshold predicts 1."""
    above_threshold = f"{score} > {float(threshold)!r}D"
    conditions = {
        "true_pos": f"{above_threshold} AND {LABEL} = 1",
        "false_pos": f"{above_threshold} AND {LABEL} = 0",
        "true_neg": f"NOT {above_threshold} AND {LABEL} = 0",
        "false_neg": f"NOT {above_threshold} AND {LABEL} = 1",
    }
    counts_df = _aggregate(
        scored_df,
        by,
        *(
            f"count_if({_has_score_and_label(score)} AND {condition}) AS {name}"
            for name, condition in conditions.items()
        ),
    )
    accuracy_expr = (
        f"try_divide(true_pos + true_neg, {' + '.join(conditions)}) AS accuracy"
    )
    return counts_df.selectExpr("*", accuracy_expr)


def _class_counts(scored_df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Select the score as ``level`` with class indicators. Invalid rows get zeros to retain their group."""
    return scored_df.selectExpr(
        *by,
        f"IF({_has_score_and_label(score)}, double({score}), NULL) AS level",
        f"{flag(f'{_has_score_and_label(score)} AND {LABEL} = 1')} AS n_positive",
        f"{flag(f'{_has_score_and_label(score)} AND {LABEL} = 0')} AS n_negative",
    )


def _merge_ranges(
    ranges_df: DataFrame, by: Sequence[str], order: str, *extra_aggregates: str
) -> DataFrame:
    """Merge ordered score ranges into one row per group, adding cross-range pairs to ``wins``.

    Each range has class counts and ``wins``, the Mann-Whitney U statistic: the number of (positive,
    negative) pairs where the positive scores higher, with ties as half. Pairs are never enumerated.
    """
    cumulative_window = (
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = F.sum("n_negative").over(cumulative_window) - F.col("n_negative")
    return _aggregate(
        ranges_df.withColumn("negatives_below", negatives_below),
        by,
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _CLASS_COUNTS),
        "sum(wins + double(n_positive) * negatives_below) AS wins",
        *extra_aggregates,
    )


def roc_auc(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = SCORE,
    read_once: bool = False,
) -> DataFrame:
    """Compute the exact ROC AUC and class counts. The AUC is null if either class is absent.

    Rows are aggregated by score, and the distinct scores are bucketed at approximate quantiles so
    that a high-cardinality group is still summed in parallel. This takes two passes; if scores are
    expensive to compute, set ``read_once`` to checkpoint the counts and reuse them.
    """
    counts = _class_counts(scored_df, by, score)
    if read_once:
        counts = checkpointed(_aggregate(counts, [*by, "level"], *_SUM_CLASSES))
    return _exact_wins(counts, by).selectExpr(*by, *_CLASS_COUNTS, _AUC)


def _exact_wins(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    n_ranges = 2 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = approx_quantiles(counts, "level", probabilities, error=0.25 / n_ranges)
    levels_df = _aggregate(counts, [*by, "level"], *_SUM_CLASSES).selectExpr(
        "*", _TIED_WINS
    )
    bucketed_df = levels_df.withColumn(
        "range_no", bucketize(boundaries, "level", "double")
    )
    return _merge_ranges(
        _merge_ranges(bucketed_df, [*by, "range_no"], "level"), by, "range_no"
    )


def roc_auc_approx(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    max_error: float = 0.005,
    n_bins: int = 2048,
    score: str = SCORE,
) -> DataFrame:
    """Approximate the ROC AUC to within ``max_error`` from a histogram of probabilities.

    Pairs within a bin count as ties, so the histogram itself bounds the error. If a group's scores
    are too concentrated to meet ``max_error``, the pairs in its highest-error bins are counted
    exactly. No other bins or groups are recomputed.
    """
    bin_expr = f"floor(sqrt(least(greatest(level, 0D), 1D)) * {n_bins}) AS bin_no"
    bin_key_expr = f"struct({', '.join([*by, 'bin_no'])}) AS bin"
    binned_df = _class_counts(scored_df, by, score).selectExpr("*", bin_expr)
    bins_df = _aggregate(
        binned_df, [*by, "bin_no"], *_SUM_CLASSES, "min(level) < max(level) AS mixed"
    )
    bins_df = checkpointed(bins_df.selectExpr("*", _TIED_WINS, bin_key_expr))
    bins_to_refine_df = _select_bins_to_refine(bins_df, by, max_error).select("bin")
    bins_to_refine_df = broadcast_if_small(bins_to_refine_df, bins_to_refine_df.count())
    exact_df = _exact_wins(
        binned_df.selectExpr("*", bin_key_expr).join(
            bins_to_refine_df, "bin", "left_semi"
        ),
        ["bin"],
    )
    refined_df = bins_df.join(
        exact_df.selectExpr("bin", "wins AS exact_wins"), "bin", "left"
    )
    refined_df = refined_df.withColumn("wins", F.coalesce("exact_wins", "wins"))
    return _merge_ranges(refined_df, by, "bin_no").selectExpr(*by, *_CLASS_COUNTS, _AUC)


def _select_bins_to_refine(
    bins_df: DataFrame, by: Sequence[str], max_error: float
) -> DataFrame:
    """Select the fewest bins that need exact counts to keep each group within ``max_error``."""
    group_window = Window.partitionBy(*by)
    bin_error = F.when(F.col("mixed"), F.col("wins")).otherwise(0.0)
    error_budget = (
        max_error
        * F.sum("n_positive").over(group_window)
        * F.sum("n_negative").over(group_window)
    )
    exceeds_budget = (
        F.sum(bin_error).over(group_window.orderBy(bin_error, "bin_no")) > error_budget
    )
    return bins_df.withColumn("doubtful", exceeds_budget).filter("doubtful")


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Return one row with labelled, booked and correctly classified counts, accuracy and AUC."""
    scores_df = checkpointed(scored_df.select(LABEL, SCORE))
    counts = confusion_counts(scores_df).first()
    n_correct = counts.true_pos + counts.true_neg
    return roc_auc(scores_df).selectExpr(
        "n_positive + n_negative AS n_rows",
        "n_positive",
        f"{n_correct}L AS n_correct",
        f"try_divide({n_correct}L, n_positive + n_negative) AS accuracy",
        "auc",
    )
