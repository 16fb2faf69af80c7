from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException

from innpick.functions.expressions import derive_columns
from innpick.models.examples import assemble_features
from innpick.operators.group_features import GROUP_FEATURES, OFFER_COUNT
from innpick.plans import feature_store, features
from innpick.plans.cleaning import parse_and_impute, parse_valid_ids
from innpick.queries.feature_tables_sql import TRAINING_FEATURE_TABLE
from innpick.schema import SchemaError
from innpick.sources.catalog import read_table
from innpick.sources.tables import Table
from tests.helpers import (
    assert_same_rows,
    column,
    with_failing_column,
    make_dataframe,
    offers,
    run_sql,
    collect_sorted_tuples,
)

KEYS_SCHEMA = "seq long, orderid long"


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("features"))
    features.build_training_features(
        read_table(spark, awkward_dir, "train_offers"), output_dir
    )
    return output_dir


def test_all_196_stored_columns_match_reference_sql(spark, awkward_dir, built):
    actual = Table(spark, f"{built}/features").read().toArrow()
    expected = run_sql(TRAINING_FEATURE_TABLE, awkward_dir)
    assert actual.num_columns == expected.num_columns == 196
    assert_same_rows(actual.select(expected.column_names), expected)
    n_quarantined = Table(spark, f"{built}/quarantine").read().count()
    assert (
        actual.num_rows + n_quarantined
        == read_table(spark, awkward_dir, "train_offers").count()
    )


def test_saved_recipe_reproduces_training_columns_for_scoring(
    spark, awkward_dir, built, tmp_path
):
    recipe = features.FeatureRecipe.load(spark, f"{built}/recipe")
    test_df = read_table(spark, awkward_dir, "test_offers")
    scoring_df = features.build_scoring_features(test_df, recipe, str(tmp_path))
    training_dtypes = dict(
        Table(spark, f"{built}/features").read().drop("orderlabel").dtypes
    )
    assert scoring_df.dtypes == list(
        {**training_dtypes, "basic_room_size": "float"}.items()
    )
    assert not any(values.null_count for values in scoring_df.toArrow())


def test_rejects_recipe_with_mismatched_features(spark, built, tmp_path):
    recipe = features.FeatureRecipe.load(spark, f"{built}/recipe")
    reordered_recipe = replace(recipe, features=recipe.features[::-1])
    with pytest.raises(SchemaError, match="differ from those of training"):
        features.build_scoring_features(
            offers(spark, {}), reordered_recipe, str(tmp_path)
        )


@pytest.mark.parametrize(
    ("rows", "covered"),
    [
        ([(2, 20), (1, 10)], True),
        ([(1, 10)], False),
        ([(1, 10), (2, 20), (3, 20)], False),
        ([(1, 20), (2, 10)], False),
    ],
)
def test_has_same_keys_requires_exact_match(spark, rows, covered):
    saved_df = make_dataframe(spark, KEYS_SCHEMA, (1, 10), (2, 20))
    assert (
        feature_store.has_same_keys(saved_df, make_dataframe(spark, KEYS_SCHEMA, *rows))
        is covered
    )


def test_saved_features_with_matching_keys_are_not_recomputed(spark, tmp_path):
    df = make_dataframe(spark, KEYS_SCHEMA, (1, 10))
    output_table = Table(spark, f"{tmp_path}/own")
    precomputed_table = Table(spark, f"{tmp_path}/offered")
    precomputed_table.replace(derive_columns(df, {"feature": "5"}))
    result = feature_store.load_or_compute_features(
        df, pytest.fail, output_table, precomputed_table
    )
    assert (
        result.reused,
        collect_sorted_tuples(result.rows),
        output_table.exists(),
    ) == (True, [(1, 10, 5)], False)


def test_saved_group_features_are_reused_until_an_input_changes(spark, tmp_path):
    table = Table(spark, str(tmp_path))

    def run_with_prices(*prices):
        df = offers(
            spark, *({"orderid": "O_1", "price_deduct": price} for price in prices)
        )
        result = feature_store.load_or_compute_group_features(
            parse_and_impute(df), table
        )
        return result.reused, column(result.rows, "diff_basic_min_price")

    assert run_with_prices(100.0, 400.0) == (False, [0, 300])
    assert run_with_prices(100.0, 400.0) == (True, [0, 300])
    assert run_with_prices(100.0, 250.0) == (False, [0, 150])


def test_feature_join_rejects_fan_out(spark):
    saved_df = make_dataframe(spark, "seq long, feature int", (1, 5), (1, 6))
    with pytest.raises(ValueError, match="turned 1 rows into 2"):
        feature_store.join_by_seq_checked(
            make_dataframe(spark, KEYS_SCHEMA, (1, 10)), saved_df
        )


def test_batch_merge_is_idempotent_across_failure_and_late_replay(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    monday_df = offers(spark, {"roomid": "R_1", "room_30days_realratio": 0.5})
    tuesday_df = offers(spark, {"roomid": "R_1", "room_30days_realratio": 0.25}, {})
    feature_store.merge_offer_stats(table, monday_df, "monday")
    with pytest.raises(SparkRuntimeException):
        feature_store.merge_offer_stats(
            table, with_failing_column(tuesday_df, "roomid", "seq = 2"), "tuesday"
        )
    feature_store.merge_offer_stats(table, tuesday_df, "tuesday")
    assert collect_sorted_tuples(
        feature_store.merge_offer_stats(table, monday_df, "monday")
    ) == [
        (None, "R_1", 2, None, 0.5, "updated"),
        (None, None, 1, None, None, "inserted"),
    ]


def test_large_count_is_featurized_consistently_in_training_and_scoring(spark, built):
    recipe = features.FeatureRecipe.load(spark, f"{built}/recipe")
    base_df = derive_columns(
        parse_valid_ids(offers(spark, {})), dict.fromkeys(GROUP_FEATURES, "0L")
    )
    for raw_or_scaled_count in (f"{2**36}L", f"{2**36}D"):
        features_df = features.featurize(
            derive_columns(base_df, {OFFER_COUNT: raw_or_scaled_count}), recipe
        )
        assert list(
            assemble_features(features_df, [OFFER_COUNT], []).first().features
        ) == [2**12]


def test_malformed_row_counts_toward_chunk_size_and_is_quarantined(spark, tmp_path):
    df = offers(
        spark, *({"orderid": order_id} for order_id in ("broken", "O_1", "O_1", "O_1"))
    )
    features_df = features.build_chunked_features(df, 2, str(tmp_path))
    actual = collect_sorted_tuples(features_df.select("seq", "chunk_no", "basic_size"))
    assert actual == [(2, 0, 1), (3, 1, 2), (4, 1, 2)]
    assert column(Table(spark, f"{tmp_path}/quarantine").read(), "orderid") == [
        "broken"
    ]
