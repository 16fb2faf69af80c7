"""Validate the corpus queries on the sample tables against reference SQL or held-out labels."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from innpick.llm import queries, queries_sql
from innpick.sources.catalog import table_path
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    simulate_executor_loss,
    pairwise_auc,
    run_sql,
)


def with_labels(df, data_dir: str) -> pd.DataFrame:
    return df.toPandas().merge(pd.read_parquet(table_path(data_dir, "labels")))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rules, queries_sql.QUALITY_RULES_SQL),
        (queries.jaccard_join, queries_sql.SHINGLE_CLUSTERS_SQL),
        (queries.warc_index, queries_sql.ARCHIVED_PAYLOADS_SQL),
        (queries.mix_sources, queries_sql.SOURCE_SIZES_SQL),
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATE_GROUPS_SQL),
    ],
    ids=["quality rules", "jaccard join", "warc", "mixing", "exact dedup"],
)
def test_results_match_reference_sql_before_and_after_executor_loss(
    spark, sample_dir, query, sql
):
    expected = run_sql(sql, sample_dir, ["documents", "pages"])
    result = query(spark, sample_dir).select(expected.column_names)
    assert_same_rows(result.toArrow(), expected)
    simulate_executor_loss(spark)
    assert_same_rows(result.toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "split"),
    [
        (queries.toxicity, queries.TOXICITY_LABELS),
        (queries.quality_classifier, queries.QUALITY_LABELS),
    ],
    ids=["toxicity", "quality"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, split
):
    scored = query(spark, sample_dir)
    assert "Exchange" not in get_final_plan(scored)
    held_out = with_labels(scored.where("held_out"), sample_dir)
    assert pairwise_auc(held_out.score, held_out[split.column]) >= 0.9
    assert (held_out.predicted == held_out[split.column]).mean() >= 0.93
    label = F.col(split.column)
    flipped_label = F.when(split.held_out, 1 - label).otherwise(label)
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    labels.withColumn(split.column, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)).toArrow(), scored.toArrow())


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, sample_dir):
    result = with_labels(queries.quality_rules(spark, sample_dir), sample_dir)
    assert result[(result.quality == 1) & ~result.base_failed].kept.mean() >= 0.97
    assert result[result.quality == 0].kept.mean() <= 0.2


def test_detected_language_matches_url_path(spark, sample_dir):
    pages = pd.read_parquet(table_path(sample_dir, "pages"))
    result = pages.merge(queries.language_id(spark, sample_dir).toPandas())
    expected = [re.search(r"/(de|en|es|fr)/", url)[1] for url in result.url]
    assert len(result) == len(pages)
    assert (result.lang == expected).mean() >= 0.97


def test_tokenization_round_trips_every_document(spark, sample_dir):
    result = queries.sentence_pieces(spark, sample_dir).drop("token_ids").toPandas()
    assert (
        result.round_trip.sum() == queries.read_corpus_table(spark, sample_dir).count()
    )
    assert result.n_chunks.max() > 1


def test_line_dedup_removes_chunks_only_from_later_duplicates(spark, sample_dir):
    docs = pd.read_parquet(table_path(sample_dir, "documents")).sort_values("doc_id")
    result = docs.merge(queries.line_dedup(spark, sample_dir).drop("text").toPandas())
    is_duplicate = result.text.duplicated() & (result.n_lines > 5)
    assert (result.n_removed_lines[is_duplicate] > 0).all() and is_duplicate.any()
    lines = result.text.str.split("\n").explode()
    has_duplicate_line = lines.duplicated().groupby(level=0).any()
    assert (result.n_removed_lines[~has_duplicate_line] == 0).all()


def test_queries_handle_invalid_utf8(spark, tiny_dir, tmp_path):
    # Append synthetic invalid UTF-8 bytes to these columns.
    columns_to_corrupt = {"documents": ["text"], "pages": ["url", "html"], "labels": []}
    for table, columns in columns_to_corrupt.items():
        corrupted = {
            name: F.expr(f"{name} || string(X'20FFC320E282')") for name in columns
        }
        df = queries.read_corpus_table(spark, tiny_dir, table).withColumns(corrupted)
        df.write.parquet(table_path(str(tmp_path), table))
    python_udf_queries = {
        "documents": [
            queries.quality_rules,
            queries.jaccard_join,
            queries.sentence_pieces,
            queries.toxicity,
        ],
        "pages": [queries.language_id, queries.warc_index],
    }
    for table, table_queries in python_udf_queries.items():
        n_rows = queries.read_corpus_table(spark, tiny_dir, table).count()
        assert {
            query(spark, str(tmp_path)).toArrow().num_rows for query in table_queries
        } == {n_rows}
