from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from innpick.session import get_shared_folder
from innpick.sources.folders import VersionedFolder
from innpick.sources.predictions import PredictionFile
from innpick.sources.tables import KeyedTable, Table
from tests.helpers import (
    with_failing_column,
    get_final_plan,
    make_dataframe,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_failed_write_preserves_table_and_retry_replaces_it(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 1)), "first")
    new_df = make_dataframe(spark, KEY_VALUE_SCHEMA, ("b", 2), ("c", 3))
    with pytest.raises(SparkRuntimeException):
        table.replace(with_failing_column(new_df, "value", "value = 3"), "second")
    assert (collect_sorted_tuples(table.read()), table.labels()) == (
        [("a", 1)],
        {"first"},
    )
    table.replace(new_df, "second")
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == [
        ("b", 2),
        ("c", 3),
    ]


def test_table_does_not_exist_without_success_marker(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.range(3).write.option(marker_option, False).parquet(
        table.folder.next_path("snapshot")
    )
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path)).replace(spark.range(1), "x/../../elsewhere")


def test_upserts_replace_all_rows_for_matching_keys_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
    table.upsert(
        make_dataframe(
            spark, KEY_VALUE_SCHEMA, ("a", 1), ("a", 2), ("b", 1), (None, 1)
        ),
        "first",
    )
    for value in range(2, 6):
        table.upsert(
            make_dataframe(spark, KEY_VALUE_SCHEMA, ("b", value), (None, value))
        )
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1),
        ("a", 2),
        ("b", 5),
        (None, 5),
    ]
    table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 3)))
    assert collect_sorted_tuples(
        table.read(keys_of=make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 0), (None, 0)))
    ) == [
        ("a", 3),
        (None, 5),
    ]
    assert table.labels() == {"first", "upsert", "snapshot"}


def test_upsert_and_read_do_not_relist_version_history(spark, tmp_path, monkeypatch):
    for version in range(1, 5001):
        (tmp_path / f"v{version:08d}-snapshot").mkdir()
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 1), ("b", 1)))
    monkeypatch.setattr(
        VersionedFolder, "_glob", lambda *_: pytest.fail("listed the history")
    )
    table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, ("b", 2)), "next")
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert (table.folder.latest().number, table.folder.ends_with("next")) == (
        5002,
        True,
    )


def test_truncated_head_file_causes_no_data_loss(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for value, key in enumerate("ab"):
        table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, (key, value)))
        (tmp_path / "_head.json").write_text('["v0000')
    assert collect_sorted_tuples(table.read()) == [("a", 0), ("b", 1)]


def test_lookup_pushes_down_key_range_filters(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(1000))
    matched_df = table.read(keys_of=spark.range(7, 8))
    assert "GreaterThanOrEqual(id,7),LessThanOrEqual(id,7)" in get_final_plan(
        matched_df
    )
    assert collect_sorted_tuples(matched_df) == [(7,)]


def test_current_pointer_references_latest_committed_predictions(spark, tmp_path):
    prediction_file = PredictionFile(spark, str(tmp_path))
    for room_id in ("ROOM_1", "ROOM_2"):
        df = make_dataframe(
            spark, "orderid string, predict_roomid string", ("ORDER_1", room_id)
        )
        prediction_file.replace(df)
    with pytest.raises(SparkRuntimeException):
        prediction_file.replace(
            with_failing_column(df, "orderid", "orderid = 'ORDER_1'")
        )
    current_path = tmp_path / (tmp_path / "_CURRENT").read_text().strip()
    assert collect_sorted_tuples(spark.read.csv(str(current_path), header=True)) == [
        ("ORDER_1", "ROOM_2")
    ]


def test_every_prediction_part_file_has_header(spark, tmp_path):
    rows = [(f"ORDER_{n}", f"ROOM_{n}") for n in range(9)]
    prediction_file = PredictionFile(spark, str(tmp_path))
    written_df = prediction_file.replace(
        make_dataframe(spark, "orderid string, predict_roomid string", *rows)
    )
    assert collect_sorted_tuples(written_df) == rows
    parts = [part.read_text().splitlines() for part in tmp_path.glob("*/*.csv")]
    assert {part[0] for part in parts} == {"orderid,predict_roomid"}
    assert sorted(line for part in parts for line in part[1:]) == [
        ",".join(row) for row in rows
    ]


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master, since tests cannot start a cluster."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///x/"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))
