"""Check that query plans and partitioning scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from innpick.operators import encoding
from innpick.operators.group_features import (
    GROUP_FEATURE_INPUTS,
    MODEL_FEATURE_FAMILIES,
)
from innpick.operators.grouping import (
    GroupFeatures,
    add_group_features,
    anti_join_on_keys,
)
from innpick.operators.ordering import ArrivalOrder
from innpick.session import checkpointed
from innpick.sources.catalog import read_table
from tests.helpers import get_shuffle_columns

N_ROWS = 60_000


def get_initial_and_final_plan(df) -> str:
    """Execute the query and return its initial and final physical plans as one string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    partition_counts_df = checkpointed(df).groupBy(F.spark_partition_id()).count()
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, as_if_large):
    """Set 16 shuffle partitions and yield a DataFrame whose keys are 1/3 zero and 1/3 null."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 30 + 1 END"
    yield spark.range(N_ROWS).selectExpr("id AS seq", f"{key_expr} AS key")
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_skewed_groups_have_balanced_partitions_and_correct_stats(skewed):
    max_seq_feature = GroupFeatures(("key",), {"_max": "max(seq)"}, {"latest": "_max"})
    result_df = add_group_features(skewed, [max_seq_feature])
    assert "ReusedExchange" in get_initial_and_final_plan(result_df)
    assert max_partition_fraction(result_df) < 0.08
    result_pdf = result_df.toArrow().to_pandas()
    assert len(result_pdf) == N_ROWS
    assert result_pdf["latest"].equals(
        result_pdf.groupby("key", dropna=False)["seq"].transform("max")
    )


def test_five_feature_families_shuffle_rows_three_times(spark, tiny_dir, as_if_large):
    df = read_table(spark, tiny_dir, "train_offers").select(
        "seq", *GROUP_FEATURE_INPUTS
    )
    shuffles = get_shuffle_columns(add_group_features(df, MODEL_FEATURE_FAMILIES))
    assert sum("seq" in columns for columns in shuffles) == 3


def test_anti_join_balances_hot_keys_across_partitions(spark, skewed):
    unmatched_df = anti_join_on_keys(
        skewed, spark.range(1, 1001).selectExpr("id AS key"), ["key"]
    )
    assert unmatched_df.count() == N_ROWS - 10_000
    assert max_partition_fraction(unmatched_df) < 0.08


def test_rate_join_balances_hot_keys_unseen_in_training(spark, skewed):
    def select_encoding_inputs(df, code_expr):
        return df.selectExpr(
            "seq", *(f"int({code_expr}) AS {x}" for x in encoding.INPUT_COLUMNS)
        )

    train_df = select_encoding_inputs(skewed.where("key > 0"), "key + 100").withColumn(
        "orderlabel", F.lit(1)
    )
    result_df = encoding.add_rates(
        select_encoding_inputs(skewed, "key + 100"), encoding.fit_rates(train_df)
    )
    assert max_partition_fraction(result_df) < 0.08
    counts_by_rate = dict(
        result_df.groupBy("roomtag_service_4_8_tri_ratio").count().collect()
    )
    assert counts_by_rate == {1.0: N_ROWS // 3, None: 2 * N_ROWS // 3}


def test_row_numbering_balances_partitions_with_nonuniform_seq(skewed):
    nonuniform_df = skewed.selectExpr("IF(seq < 59000, seq, seq * seq * seq) AS seq")
    assert max_partition_fraction(ArrivalOrder(nonuniform_df).numbered()) < 0.1


def test_chunk_uses_predicate_pushdown_without_shuffle(spark, tiny_dir):
    plan = get_initial_and_final_plan(
        ArrivalOrder(read_table(spark, tiny_dir, "train_offers")).chunk(100, skip=2)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(seq,\d+\), LessThanOrEqual\(seq", plan
    )
    assert "Exchange" not in plan
