from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from innpick.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import get_final_plan, make_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    id_sort_key,
    corpus,
    generate_sentences,
    with_conflicting_columns,
    split_words,
)

LONG_DOC_SENTENCES = generate_sentences(20, 400)
ROWS = [
    *EDGE_CASE_ROWS,
    (20, " ".join(LONG_DOC_SENTENCES)),
    (21, "\r\n".join(LONG_DOC_SENTENCES)),
    (22, "\n".join(LONG_DOC_SENTENCES)),
    (23, " ".join(LONG_DOC_SENTENCES[200:] + LONG_DOC_SENTENCES[:200])),
    (24, " ".join(LONG_DOC_SENTENCES) + "!"),
    (25, "O n e"),
    (26, "o n e"),
]


def brute_force_exact_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))
    ):
        groups["".join(split_words(text))].append(doc_id)
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "chunk_hash",
    [F.xxhash64, lambda chunk: F.xxhash64(chunk) % 2],
    ids=["usual", "colliding"],
)
def test_groups_match_brute_force_regardless_of_hash(spark, as_if_large, chunk_hash):
    docs = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, *ROWS), "kept", "recipe", "hash", "chunk"
    )
    result = find_exact_duplicates(docs, chunk_hash)
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert collect_multiset(result, *columns) == brute_force_exact_dedup(ROWS)


def test_chunks_cover_text_and_insertion_changes_few_chunks(spark):
    texts = [
        "".join(LONG_DOC_SENTENCES),
        "".join(["A new start.", *LONG_DOC_SENTENCES]),
    ]
    chunked = corpus(spark, *texts).select(
        "doc_id", split_content_defined_chunks(F.col("text"))
    )
    (_, before), (_, after) = sorted(chunked.collect())
    assert ["".join(before), "".join(after)] == texts
    assert len(before) > 5
    assert len(set(after) - set(before)) <= 2
    assert not re.search("Python|Arrow", get_final_plan(chunked))


def test_drops_duplicates_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, *ROWS), "kept", "choice"
    )
    deduped = drop_exact_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert collect_multiset(deduped, "doc_id") == Counter(
        (row[0],) for row in brute_force_exact_dedup(ROWS) if row[3]
    )
    assert collect_multiset(deduped, "*") <= collect_multiset(docs, "*")


def test_handles_skewed_duplicate_group(spark, as_if_large):
    text_expr = "IF(id % 3 = 1, 'a common text', string(id)) AS text"
    result = find_exact_duplicates(
        spark.range(9000).selectExpr("id AS doc_id", text_expr)
    )
    assert collect_multiset(
        result.filter("group_size > 1"), "keep_id", "group_size", "kept"
    ) == {
        (1, 3000, True): 1,
        (1, 3000, False): 2999,
    }


def test_empty_input(spark):
    assert drop_exact_duplicates(corpus(spark)).collect() == []
