from __future__ import annotations

from math import inf, nan
from random import Random

import pytest

from innpick.operators import metrics
from innpick.operators.ranking import top_k_per_group, flag_best, keep_first
from tests.helpers import column, make_dataframe, pairwise_auc, collect_sorted_tuples

SCORED_SCHEMA = "seq long, orderid long, score double, orderlabel int"


def scored(spark, *rows):
    return make_dataframe(
        spark, SCORED_SCHEMA, *((seq, *row) for seq, row in enumerate(rows))
    )


def test_ties_break_by_lowest_seq_and_unbooked_orders_count_as_misses(spark):
    df = scored(spark, (1, 0.7, 1), (2, 0.1, 0), (1, 0.7, 0), (2, 0.4, 0))
    assert column(flag_best(df, ["orderid"]), "picked") == [1, 0, 0, 1]
    assert collect_sorted_tuples(metrics.hit_rates(df)) == [(2, 1, 0.5)]


@pytest.mark.parametrize(
    ("scores", "picked"),
    [
        ((nan, None, -inf), [0, 0, 1]),
        ((None, nan), [1, 0]),
        ((nan, None), [1, 0]),
        ((-0.0, 0.0), [1, 0]),
        ((0.0, -0.0), [1, 0]),
    ],
)
def test_null_and_nan_scores_rank_last_and_tie(spark, scores, picked):
    df = scored(spark, *((1, score, 0) for score in scores))
    assert column(flag_best(df, ["orderid"]), "picked") == picked
    assert column(top_k_per_group(df, ["orderid"], 1), "seq") == [picked.index(1)]


def test_top_k_rejects_k_too_large_for_pre_shuffle_limit(spark):
    with pytest.raises(ValueError, match="k must be"):
        top_k_per_group(scored(spark), ["orderid"], 10**6)


def test_deduplication_keeps_row_with_lowest_seq(spark):
    duplicates = [(3, 1, "c"), (1, 1, None), (2, 1, "b")]
    df = make_dataframe(spark, "seq long, orderid int, room string", *duplicates)
    assert collect_sorted_tuples(keep_first(df, ["orderid"])) == [(1, 1, None)]


@pytest.mark.parametrize(
    "spread",
    [
        pytest.param(lambda x: x / 2, id="probabilities"),
        pytest.param(lambda x: round(x / 2, 1), id="heavy ties"),
        pytest.param(lambda x: 0.5 + x * 1e-9, id="crowded into one bin"),
        pytest.param(lambda x: 1000 * (x - 1), id="far outside 0 to 1"),
    ],
)
def test_auc_matches_pairwise_reference(spark, as_if_large, spread):
    rng = Random(5)
    labels = [int(rng.random() < 0.2) for _ in range(3000)]
    scores = [spread(rng.random() + 0.3 * label) for label in labels]
    df = scored(
        spark, *((1, *row) for row in zip(scores, labels)), (1, nan, 1), (1, 0.9, None)
    )
    expected = pairwise_auc(scores, labels)
    exact = metrics.roc_auc(df).first()
    estimate = metrics.roc_auc_approx(df).first()
    assert exact[:2] == estimate[:2] == (sum(labels), len(labels) - sum(labels))
    assert exact.auc == pytest.approx(expected, abs=1e-12)
    assert estimate.auc == pytest.approx(expected, abs=0.005)


def test_classification_report_counts_only_labelled_rows(spark):
    df = scored(
        spark, (1, 0.9, 1), (1, 0.5, 1), (1, 0.5, 0), (1, 0.1, 0), (1, 0.9, None)
    )
    assert collect_sorted_tuples(metrics.classification_report(df)) == [
        (4, 2, 3, 0.75, 0.875)
    ]
