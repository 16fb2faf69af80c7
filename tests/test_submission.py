from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from innpick.plans import submission
from innpick.queries.picks_sql import RESUME_SUBMISSION
from innpick.sources.catalog import read_table
from innpick.sources.predictions import PredictionFile
from innpick.sources.tables import KeyedTable, Table
from tests.helpers import (
    assert_same_rows,
    with_failing_column,
    make_dataframe,
    run_sql,
    collect_sorted_tuples,
)

PREDICTIONS_SCHEMA = "orderid string, predict_roomid string"


def test_resume_retries_failed_batch_and_skips_committed_batches(
    spark, awkward_dir, tmp_path
):
    scores_df = read_table(spark, awkward_dir, "offer_scores")
    table = KeyedTable(spark, str(tmp_path), ["orderid"])
    first_batch, second_batch, _ = submission.list_batch_numbers(scores_df)
    with pytest.raises(SparkRuntimeException):
        submission.merge_batches(
            with_failing_column(scores_df, "roomid", f"batch_no = {second_batch}"),
            table,
        )
    assert table.labels() == {f"batch-{first_batch}"}
    resumed_df = submission.merge_batches(
        with_failing_column(scores_df, "roomid", f"batch_no = {first_batch}"), table
    )
    assert_same_rows(resumed_df.toArrow(), run_sql(RESUME_SUBMISSION, awkward_dir))


def test_incremental_batch_writes_only_affected_orders(spark, tmp_path):
    scores_df = spark.range(1002).selectExpr(
        "id AS seq",
        "id DIV 1000 AS batch_no",
        "id % 1000 AS orderid",
        "id AS roomid",
        "double(id) AS score",
    )
    table = KeyedTable(spark, str(tmp_path), ["orderid"])
    assert submission.merge_batches(scores_df, table).count() == 1000
    written_df = spark.read.parquet(table.folder.latest().path)
    assert collect_sorted_tuples(
        written_df.select("orderid", "roomid", "n_offers")
    ) == [(0, 1000, 2), (1, 1001, 2)]


def test_upsert_is_atomic_and_rerun_leaves_predictions_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_dataframe(spark, PREDICTIONS_SCHEMA, ("a", "1"), ("b", "1")))
    updates_df = make_dataframe(spark, PREDICTIONS_SCHEMA, ("b", "2"), ("c", "3"))
    with pytest.raises(SparkRuntimeException):
        submission.upsert(
            table, with_failing_column(updates_df, "predict_roomid", "orderid = 'c'")
        )
    assert collect_sorted_tuples(table.read()) == [("a", "1"), ("b", "1")]
    assert collect_sorted_tuples(submission.upsert(table, updates_df)) == [
        ("a", "1", "1", "kept"),
        ("b", "2", "1", "updated"),
        ("c", "3", None, "inserted"),
    ]
    assert collect_sorted_tuples(submission.upsert(table, updates_df)) == [
        ("a", "1", "1", "kept"),
        ("b", "2", "2", "unchanged"),
        ("c", "3", "3", "unchanged"),
    ]


def test_failed_repair_preserves_all_orders(spark, tmp_path):
    prediction_file = PredictionFile(spark, str(tmp_path))
    draft_df = make_dataframe(
        spark,
        f"seq long, {PREDICTIONS_SCHEMA}",
        (1, "a", "1"),
        (2, "b", "1"),
        (3, "a", "2"),
    )
    prediction_file.replace(draft_df)
    with pytest.raises(SparkRuntimeException):
        submission.repair(
            with_failing_column(draft_df, "predict_roomid", "seq = 2"), prediction_file
        )
    assert prediction_file.read().count() == 3
    assert collect_sorted_tuples(submission.repair(draft_df, prediction_file)) == [
        ("a", "1"),
        ("b", "1"),
    ]


def test_publish_predictions_raises_on_duplicate_order_id(spark, tmp_path):
    duplicates_df = make_dataframe(spark, PREDICTIONS_SCHEMA, ("a", "1"), ("a", "2"))
    with pytest.raises(ValueError, match="a comes 2 times"):
        submission.publish_predictions(
            duplicates_df, PredictionFile(spark, str(tmp_path))
        )
