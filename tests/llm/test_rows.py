from __future__ import annotations

from pyspark.sql import functions as F

from innpick.llm import rows
from innpick.llm.exact_dedup import find_exact_duplicates
from tests.helpers import get_final_plan
from tests.llm.corpora import collect_multiset


def test_heavily_duplicated_row_is_replicated_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(rows, "REPEATS_PER_LOT", 100)
    docs = spark.range(3050).selectExpr(
        "IF(id < 9, id, NULL) AS doc_id", "string(doc_id) AS text"
    )
    result = find_exact_duplicates(docs).withColumn("task", F.spark_partition_id())
    assert collect_multiset(result, "group_size", "kept") == {
        (1, True): 9,
        (3041, True): 1,
        (3041, False): 3040,
    }
    assert max(collect_multiset(result, "task").values()) < 1000


def test_small_replication_counts_avoid_shuffle(spark):
    row_counts = spark.range(1, 3).toDF("n_rows")
    replicated = rows.replicate_rows(row_counts, row_counts)
    assert sorted(replicated.collect()) == [(1, 0), (2, 0), (2, 1)]
    assert "Exchange" not in get_final_plan(replicated)
