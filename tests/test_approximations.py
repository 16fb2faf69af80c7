"""Check that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

from unittest.mock import Mock

import pandas as pd
import pytest

from innpick.operators import metrics as auc
from innpick.operators.distributions import approx_medians, approx_frequent_keys
from innpick.operators.ordering import split_rows_approx
from innpick.queries import cleaning, group_features, metrics, metrics_sql, splits
from innpick.schema import VALUE_COLUMNS
from tests.helpers import column, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_median(values: pd.Series, n_non_null: int, estimate: float | None):
    values = values.dropna()
    assert n_non_null == len(values)
    if values.empty:
        assert estimate is None
    else:
        assert values.min() <= estimate <= values.max()
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * n_non_null + 1
        )


def assert_approx_split_ratio(split_labels: list[str]):
    assert split_labels == sorted(split_labels, reverse=True)
    assert (
        abs(split_labels.count("train") - 0.7 * len(split_labels))
        <= 0.001 * len(split_labels) + 1
    )


def assert_frequency_estimates(estimates: dict, exact_counts: pd.Series):
    n_rows = exact_counts.sum()
    assert set(exact_counts[exact_counts >= 0.001 * n_rows].index) <= set(estimates)
    assert all(exact_counts[key] >= 0.0005 * n_rows for key in estimates)
    assert all(
        abs(exact_counts[key] - estimate) <= 0.0005 * n_rows
        for key, estimate in estimates.items()
    )


def test_approx_median_fill_values_within_tolerance(spark, data_dir):
    offers_pdf = pd.read_parquet(f"{data_dir}/train_offers.parquet")
    estimates = cleaning.fit_medians_approx(spark, data_dir).collect()
    assert sorted(row.column_name for row in estimates) == sorted(VALUE_COLUMNS)
    for name, n_non_null, estimate in estimates:
        assert_near_median(offers_pdf[name], n_non_null, estimate)


def test_approx_medians_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 400_000, 1, 7).selectExpr(
        "exp(id / 1e4) AS rising", "hash(id) AS mixed"
    )
    pdf = df.toArrow().to_pandas()
    for name, n_non_null, estimate in approx_medians(df, df.columns).collect():
        assert_near_median(pdf[name], n_non_null, estimate)


def test_approx_auc_per_trial_within_tolerance(spark, data_dir):
    exact = run_sql(f"{metrics_sql.ROC_AUC} ORDER BY trial_no", data_dir).to_pylist()
    estimates = [
        row.asDict()
        for row in sorted(metrics.roc_auc_approx(spark, data_dir).collect())
    ]
    assert estimates == [pytest.approx(trial, abs=0.005) for trial in exact]


def test_approx_auc_recomputes_only_dense_bins_of_skewed_trials(spark, monkeypatch):
    scores_df = spark.range(0, 4000, 1, 3).selectExpr(
        "id % 2 AS trial",
        "int(id + pmod(hash(id), 2000) > 3500) AS orderlabel",
        "IF(trial = 0 OR id < 100, id / 4000, 0.5 + id * 1E-12) AS score",
    )
    exact = sorted(auc.roc_auc(scores_df, ["trial"]).collect())
    exact_wins_spy = Mock(wraps=auc._exact_wins)
    monkeypatch.setattr(auc, "_exact_wins", exact_wins_spy)
    estimates = sorted(auc.roc_auc_approx(scores_df, ["trial"]).collect())
    assert list(map(tuple, estimates)) == [
        pytest.approx(tuple(row), abs=0.005) for row in exact
    ]
    assert dict(
        exact_wins_spy.call_args.args[0].groupBy("trial").count().collect()
    ) == {1: 1950}


def test_approx_holdout_split_within_tolerance(spark, data_dir):
    assert_approx_split_ratio(
        column(splits.ordered_holdout_approx(spark, data_dir), "side")
    )


@pytest.mark.parametrize("seq", ["id * id * id", f"{2**62} + id"])
def test_approx_holdout_split_handles_nonuniform_or_large_seq(spark, seq):
    df = spark.range(0, 100_000, 1, 5).selectExpr(f"{seq} AS seq")
    assert_approx_split_ratio(column(split_rows_approx(df), "side"))


def test_approx_frequent_offers_within_tolerance(spark, data_dir):
    offers_pdf = pd.read_parquet(f"{data_dir}/train_offers.parquet")
    estimates = group_features.frequent_offers_approx(spark, data_dir).collect()
    exact_counts = offers_pdf.groupby(["basicroomid", "roomid"]).size()
    assert_frequency_estimates(
        {(basic_room_id, room_id): n for basic_room_id, room_id, n in estimates},
        exact_counts,
    )


def test_approx_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "IF(pmod(hash(id), 2) = 0, -id, floor(sqrt(pmod(hash(id, 1), 640000))))"
    df = spark.range(0, 400_000, 1, 6).selectExpr(f"{key_expr} AS key")
    estimates = dict(approx_frequent_keys(df, ["key"], 0.001).collect())
    assert len(estimates) > 100
    assert_frequency_estimates(
        estimates, df.toArrow().to_pandas()["key"].value_counts()
    )
    assert approx_frequent_keys(df.where("key > 1000"), ["key"], 0.001).collect() == []
