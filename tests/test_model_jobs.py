"""Check holdout metrics and invariants of the model jobs on the sample data."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from innpick.models.examples import scored
from innpick.plans import prediction, training
from innpick.queries import streams
from innpick.queries.common_sql import valid_offers_sql
from innpick.queries.ingest_sql import LOAD_TEST_FILES
from innpick.sources.catalog import read_table
from innpick.sources.tables import Table
from tests.helpers import column, hit_rate, pairwise_auc, run_sql

MIN_AUC = 0.7
MIN_LIFT = 1.8


def read_valid_offers(data_dir: str, table_name: str) -> pd.DataFrame:
    return run_sql(
        f"SELECT * FROM {valid_offers_sql(table_name)} ORDER BY seq", data_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def labelled(sample_dir) -> pd.DataFrame:
    return read_valid_offers(sample_dir, "train_offers")[
        ["seq", "orderid", "roomid", "orderlabel"]
    ]


@pytest.fixture(scope="module")
def holdout(labelled) -> pd.DataFrame:
    train_order_ids = labelled.orderid[: int(0.7 * len(labelled))]
    return labelled[~labelled.orderid.isin(train_order_ids)].reset_index(drop=True)


@pytest.fixture(scope="module")
def bar(holdout) -> float:
    """Return the minimum acceptable hit rate: MIN_LIFT times the random baseline."""
    return MIN_LIFT * (holdout.orderlabel == 1).groupby(holdout.orderid).mean().mean()


def to_pandas_sorted_by_seq(df) -> pd.DataFrame:
    return df.toArrow().sort_by("seq").to_pandas()


def test_streaming_scores_match_batch_scores(spark, sample_dir, tmp_path):
    training_set = training.prepare_training_set(
        read_table(spark, sample_dir, "train_offers"), group_table=None
    )
    model = training.train(training_set)
    holdout_pdf = to_pandas_sorted_by_seq(
        scored(model.classifier, training_set.holdout)
    )
    assert pairwise_auc(holdout_pdf.score, holdout_pdf.orderlabel) >= MIN_AUC
    test_df = read_table(spark, sample_dir, "test_offers")
    pd.testing.assert_frame_equal(
        to_pandas_sorted_by_seq(streams.stream_score_offers(spark, sample_dir)),
        to_pandas_sorted_by_seq(prediction.score_offers(test_df, model, str(tmp_path))),
    )


def test_rerun_with_training_slice_and_custom_estimator_reuses_features(
    spark, tiny_dir, tmp_path
):
    first_run, second_run = (
        prediction.train_and_predict(
            spark,
            f"{tiny_dir}/offer_lines.parquet",
            str(tmp_path),
            LogisticRegression(maxIter=3),
            prediction.TrainingSlice(chunk_size=50, skip=1),
        )
        for _ in range(2)
    )
    assert first_run.model.recipe.n_training_rows == 50
    assert sorted(first_run.rows.collect()) == sorted(second_run.rows.collect())
    versions = [path.name for path in tmp_path.glob("*/group_features/v*")]
    assert versions == ["v00000001-snapshot"] * 2
