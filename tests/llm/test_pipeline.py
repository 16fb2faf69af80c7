from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from innpick.llm.queries import read_corpus_table
from innpick.llm.sentence_pieces import SentencePieceTokenizer
from tests.helpers import make_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    with_conflicting_columns,
)


def run_stages(spark, docs, data_dir: str, output_dir) -> list:
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{output_dir}/{name}")
        results.append(spark.read.parquet(f"{output_dir}/{name}"))
    return results


@pytest.fixture(scope="module")
def good_texts(spark, sample_dir) -> list[str]:
    labels = read_corpus_table(spark, sample_dir, "labels")
    labelled = read_corpus_table(spark, sample_dir).join(labels, "doc_id")
    good_docs = labelled.where(
        "quality = 1 AND length(text) BETWEEN 1500 AND 4000"
    ).orderBy("doc_id")
    return [row.text for row in good_docs.take(4)]


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, good_texts
):
    # The spam text and duplicates are synthetic.
    spam = " ".join(word + "$$$" for word in good_texts[0].split())
    texts = [*good_texts, spam, good_texts[0] + "\n", good_texts[1] + " And more."]
    rows = [
        (*row, "ab"[i % 2])
        for i, row in enumerate([*enumerate(texts, 100), *EDGE_CASE_ROWS])
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, f"{DOCS_SCHEMA}, source string", *rows), "score", "kept"
    )
    *tables, encoded = run_stages(spark, docs, sample_dir, tmp_path)
    assert [table.dtypes for table in tables] == [docs.dtypes] * 5
    test_rows_by_stage = (
        table.where("doc_id BETWEEN 100 AND 106").collect() for table in tables[1:4]
    )
    assert [
        sorted(row.doc_id for row in stage_rows) for stage_rows in test_rows_by_stage
    ] == [
        [100, 101, 102, 103, 105, 106],
        [101, 102, 103, 105, 106],
        [101, 102, 103, 105],
    ]
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_multiset(table, "doc_id", "text") for table in tables
    )
    assert raw > filtered > exact_deduped > near_deduped
    assert near_deduped != mixed <= near_deduped + near_deduped
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=SentencePieceTokenizer.load().model
    )
    decoded = Counter(
        (row.doc_id, processor.decode(row.token_ids)) for row in encoded.collect()
    )
    assert decoded == mixed


def test_all_stages_handle_empty_corpus(spark, tiny_dir, tmp_path):
    docs = read_corpus_table(spark, tiny_dir).where("false")
    assert [table.count() for table in run_stages(spark, docs, tiny_dir, tmp_path)] == [
        0
    ] * 6


def test_pipeline_tokenizes_sample_corpus(spark, tiny_dir):
    encoded = corpus_pipeline.run(spark, tiny_dir).toPandas()
    assert encoded.round_trip.all()
    assert encoded.doc_id.nunique() > 100
    assert encoded.doc_id.value_counts().max() == 2
