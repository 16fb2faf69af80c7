"""Check that feature pipelines minimize shuffles of wide rows and pack columns losslessly."""

from __future__ import annotations

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from innpick.operators import encoding, grouping, layout
from innpick.plans import feature_store, features, training
from innpick.plans.cleaning import parse_and_impute, parse_valid_ids
from innpick.session import METHOD_LIMIT, checkpointed, short_methods
from innpick.sources.tables import Table, staged
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_dataframe,
    offers,
    get_shuffle_columns,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def shown(spark):
    """Build ten orders of four offers each, including some null and zero prices."""
    rows = (
        {
            "orderid": f"ORDER_{i // 4}",
            "uid": f"USER_{i // 8}",
            "roomid": f"ROOM_{i % 7}",
            "orderlabel": int(i % 4 == 0),
            "price_deduct": None if i % 9 == 0 else i % 11 * 10.1,
            "returnvalue": i / 3,
        }
        for i in range(40)
    )
    return checkpointed(offers(spark, *rows))


def test_encoding_broadcasts_small_rate_table_to_avoid_shuffle(
    spark, as_if_large, monkeypatch
):
    code_exprs = (
        f"int(nullif(id % 4, 3)) AS {name}" for name in encoding.INPUT_COLUMNS
    )
    df = spark.range(40).selectExpr(
        "id AS seq", "int(id % 3 = 0) AS orderlabel", *code_exprs
    )
    rates_df = checkpointed(encoding.fit_rates(df.filter("seq % 4 > 0")))
    broadcast_join_df = encoding.add_encoded_features(df, rates_df)
    assert get_shuffle_columns(broadcast_join_df) == []
    monkeypatch.setattr(grouping, "MAX_BROADCAST_CELLS", 0)
    shuffle_join_df = encoding.add_encoded_features(df, rates_df)
    assert any("seq" in columns for columns in get_shuffle_columns(shuffle_join_df))
    assert_same_rows(broadcast_join_df.toArrow(), shuffle_join_df.toArrow())


def test_column_packing_round_trips(spark):
    schema = "a float, seq long, b int, c double, d float, e long"
    df = make_dataframe(
        spark,
        schema,
        (0.1, 1, None, 0.1, float("inf"), 2**40),
        (None, 1, 7, 0.2, 1.5, 3),
    )
    repartitioned_df = layout.by_seq(df, 2, df.columns)
    assert (repartitioned_df.dtypes, collect_sorted_tuples(repartitioned_df)) == (
        df.dtypes,
        collect_sorted_tuples(df),
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"train_share": 1},
        {"train_share": 1, "choices": training.InputConfig(raw_inputs=())},
    ],
)
def test_training_examples_shuffle_packed_inputs_once(
    spark, shown, tmp_path, as_if_large, monkeypatch, options
):
    monkeypatch.setattr(layout, "partitions_for", lambda n_rows: 2)
    group_table = Table(spark, str(tmp_path))
    training_set = training.prepare_training_set(shown, group_table, **options)
    monkeypatch.setattr(training, "checkpointed", lambda df: df)
    shuffles = get_shuffle_columns(training_set.examples)
    assert sum("orderlabel" in columns for columns in shuffles) == 1
    assert not {"features", "user_avgprice", "price_diff_ordermin"} & set().union(
        *shuffles
    )
    group_features_df = group_table.read().drop("inputs_hash")
    joined_df = feature_store.join_by_seq(parse_valid_ids(shown), group_features_df)
    assert collect_sorted_tuples(
        training_set.rows.drop("side")
    ) == collect_sorted_tuples(features.featurize(joined_df, training_set.recipe))


def test_seq_range_join_colocates_adjacent_rows_with_one_shuffle_per_side(
    spark, as_if_large
):
    left_df = spark.range(30_000).selectExpr("nullif(id, 5) AS seq", "id AS own")
    right_df = spark.range(40_000).selectExpr(
        "id DIV 2 AS seq", "id AS added", "0 AS own"
    )
    joined_df = layout.join_by_seq_range(left_df, right_df, 30_000)
    assert len(get_shuffle_columns(joined_df)) == 2
    assert_same_rows(
        joined_df.toArrow(), feature_store.join_by_seq(left_df, right_df).toArrow()
    )
    range_id = F.expr(f"seq DIV {layout.RUN_LENGTH}")
    range_partitions = (
        checkpointed(joined_df)
        .select(range_id, F.spark_partition_id())
        .distinct()
        .collect()
    )
    assert len(range_partitions) == len(dict(range_partitions))
    assert set(dict(range_partitions).values()) == {0, 1}


def test_chunked_features_shuffle_wide_rows_once_without_staging_them(
    shown, as_if_large, monkeypatch
):
    staged_columns = []
    original_staged = features.staged
    monkeypatch.setattr(
        features,
        "staged",
        lambda df: staged_columns.extend(df.columns) or original_staged(df),
    )
    chunked_df = parse_valid_ids(shown).withColumn(
        "chunk_no", F.expr("nullif(seq DIV 16, 1)")
    )
    shuffles = get_shuffle_columns(
        features.build_features_by_scope(chunked_df, "chunk_no")
    )
    assert sum("user_avgprice" in columns for columns in shuffles) == 1
    assert "user_avgprice" not in staged_columns


def test_group_inputs_hash_is_saved_but_not_shuffled(
    spark, shown, tmp_path, as_if_large, monkeypatch
):
    table, saved_dfs = Table(spark, str(tmp_path)), []
    monkeypatch.setattr(table, "replace", lambda df: saved_dfs.append(df) or df)
    feature_store.load_or_compute_group_features(parse_and_impute(shown), table)
    assert "inputs_hash" in saved_dfs[0].columns
    assert not any(
        "inputs_hash" in columns for columns in get_shuffle_columns(saved_dfs[0])
    )


def test_group_stats_join_does_not_shuffle_hash_columns(spark, as_if_large):
    df = spark.range(20).selectExpr("id AS seq", "id DIV 4 AS key")
    stats_df = checkpointed(grouping.compute_group_stats(df, ["key"], {}))
    shuffles = get_shuffle_columns(grouping.join_group_stats(df, stats_df, ["key"]))
    assert sorted(map(sorted, shuffles)) == [["_any", "_key0"], ["_hot", "key", "seq"]]


def test_saved_and_staged_tables_are_compressed_with_zstandard(spark, tmp_path):
    df = spark.range(0, 10, 1, 1)
    for stored_df in (staged(df), Table(spark, str(tmp_path)).replace(df)):
        (file_uri,) = stored_df.inputFiles()
        assert (
            pq.read_metadata(urlparse(file_uri).path).row_group(0).column(0).compression
            == "ZSTD"
        )
        assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(df)


def test_adjacent_offers_are_written_to_same_file(shown, tmp_path, as_if_large):
    features_df = features.build_training_features(shown, str(tmp_path))
    assert [
        size for _, size in features_df.groupBy(F.input_file_name()).count().collect()
    ] == [40]


def test_inputs_stay_packed_during_sort(
    spark, shown, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(layout, "partitions_for", lambda n_rows: 2)
    training_set = training.prepare_training_set(shown, Table(spark, str(tmp_path)))
    sort_inputs = re.findall(
        r"\) Sort(?: .*)?\nInput \[\d+\]: (.*)", get_final_plan(training_set.rows)
    )
    sort_input_columns = set(re.findall(r"(\w+)#", " ".join(sort_inputs)))
    assert "orderlabel" in sort_input_columns
    assert not {"discount_ratio", "price_diff_ordermin"} & sort_input_columns


def test_split_reuses_parsed_order_ids_from_group_table(
    spark, shown, tmp_path, monkeypatch
):
    expected = [(seq, "train" if seq <= 28 else "holdout") for seq in range(1, 41)]
    assert (
        sorted(
            collect_sorted_tuples(
                training.prepare_training_set(shown, None).rows.select("seq", "side")
            )
        )
        == expected
    )
    monkeypatch.setattr(
        training, "staged", lambda df: pytest.fail("ids were parsed again")
    )
    training_set = training.prepare_training_set(shown, Table(spark, str(tmp_path)))
    assert (
        sorted(collect_sorted_tuples(training_set.rows.select("seq", "side")))
        == expected
    )


def test_codegen_method_limit_is_temporary_and_respects_session_config(spark):
    session = spark.newSession()
    session.conf.unset(METHOD_LIMIT)
    with short_methods(session):
        assert session.conf.get(METHOD_LIMIT) == "8000"
    assert session.conf.get(METHOD_LIMIT, None) is None
    session.conf.set(METHOD_LIMIT, "9000")
    with short_methods(session):
        assert session.conf.get(METHOD_LIMIT) == "9000"
    assert session.conf.get(METHOD_LIMIT) == "9000"


@pytest.fixture
def short_runs(monkeypatch):
    """Force three partitions and seq ranges of length eight, even for small inputs."""
    monkeypatch.setattr(layout, "partitions_for", lambda n_rows: 3)
    monkeypatch.setattr(layout, "RUN_LENGTH", 8)


def test_seq_range_partitioning_preserves_examples(
    spark, shown, tmp_path, as_if_large, short_runs
):
    table = Table(spark, str(tmp_path))
    baseline, colocated = (
        training.prepare_training_set(shown, table, 1, in_runs=x) for x in (False, True)
    )
    assert sorted(colocated.examples.collect()) == sorted(baseline.examples.collect())
    with pytest.raises(ValueError, match="no holdout"):
        training.prepare_training_set(shown, table, in_runs=True)


def test_model_group_features_shuffle_rows_once(
    spark, shown, tmp_path, as_if_large, short_runs, monkeypatch
):
    table = Table(spark, str(tmp_path))
    monkeypatch.setattr(table, "replace", lambda df: df)
    shuffles = get_shuffle_columns(
        feature_store.load_or_compute_group_features(
            parse_and_impute(shown), table
        ).rows
    )
    assert sum("seq" in columns for columns in shuffles) == 1


def test_group_features_joined_by_seq_range_handle_skew_null_keys_and_duplicates(
    spark, as_if_large
):
    df = spark.range(120_000).selectExpr(
        "nullif(id DIV 2, 5) AS seq",
        "IF(id % 4 > 0, 0, nullif(id % 1000, 8)) AS key",
        "nullif(id % 3, 1) AS part",
        "nullif(string(id % 7), '2') AS other",
    )
    feature_families = [
        grouping.GroupFeatures(
            keys, {f"_sum{i}": "sum(seq)"}, {f"rest{i}": f"_sum{i} - seq"}
        )
        for i, keys in enumerate([("key",), ("key", "part"), ("other",)])
    ]
    result_df = checkpointed(
        grouping.add_group_features(df, feature_families, in_runs=True)
    )
    assert_same_rows(
        result_df.toArrow(), grouping.add_group_features(df, feature_families).toArrow()
    )
    assert (
        max(
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 30_000
    )


def test_bit_packed_flags_round_trip(spark):
    flag_exprs = {f"flag{i}": f"pmod(hash(id, {i}), 2) AS flag{i}" for i in range(40)}
    df = spark.range(50).selectExpr(
        "id AS seq", "int(nullif(id, 3)) AS code", *flag_exprs.values()
    )
    packed_df, unpack_exprs = layout.pack_columns(df, df.columns, "own", flag_exprs)
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        "int",
        "array<int>",
    ]
    unpacked_df = checkpointed(packed_df).selectExpr(
        *(unpack_exprs.get(x, x) for x in df.columns)
    )
    assert_same_rows(unpacked_df.toDF(*df.columns).toArrow(), df.toArrow())


def test_derived_inputs_are_packed_without_int_array(
    spark, shown, tmp_path, as_if_large, short_runs
):
    derived_only = training.InputConfig(raw_inputs=())
    training_set = training.prepare_training_set(
        shown, Table(spark, str(tmp_path)), 1, derived_only
    )
    shuffles = get_shuffle_columns(training_set.rows.select(*training_set.inputs))
    assert {"_seq", "_own_flags0", "_own_floats"} in shuffles
