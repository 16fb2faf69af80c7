from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from innpick.llm.line_dedup import (
    MAX_CHUNK_LINES,
    get_line_chunk_spans,
    remove_duplicate_chunks,
)
from tests.helpers import make_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    id_sort_key,
    corpus,
    generate_sentences,
    with_conflicting_columns,
    generate_words,
    split_words,
)

PASSAGE = generate_sentences(100, 40)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            n,
            "\n".join(
                generate_sentences(n, n - 20) + PASSAGE + generate_sentences(2 * n, 3)
            ),
        )
        for n in range(20, 26)
    ),
]


def get_chunk_ranges(spark, *texts: str) -> list[list[range]]:
    lines = corpus(spark, *texts).select("doc_id", F.split("text", "\n").alias("lines"))
    rows = sorted(
        lines.select("doc_id", get_line_chunk_spans(F.col("lines"))).collect()
    )
    return [[range(*span) for span in spans] for _, spans in rows]


def generate_paragraphs(seed: int, *lengths: int) -> list[str]:
    return [
        " ".join(generate_words(1000 * seed + i, length))
        for i, length in enumerate(lengths)
    ]


def find_repeated_passage_lines(
    texts: list[list[str]], keep_first: bool
) -> list[set[int]]:
    """Return each text's line indices in repeated passages of over 50 words and 2+ non-blank lines.

    Passages of over 60 non-blank lines are skipped, since their shorter subpassages cover them.
    """
    occurrences_by_passage = defaultdict(list)
    for text_idx, lines in enumerate(texts):
        word_counts = [len(split_words(line)) for line in lines]
        non_blank_indices = [i for i, count in enumerate(word_counts) if count]
        for pos, start in enumerate(non_blank_indices):
            for last in non_blank_indices[pos + 1 : pos + 60]:
                if sum(word_counts[start : last + 1]) > 50:
                    occurrences_by_passage[tuple(lines[start : last + 1])].append(
                        (text_idx, start, last + 1)
                    )
    removed_indices = [set() for _ in texts]
    for occurrences in occurrences_by_passage.values():
        first_text_idx, _, first_end = occurrences[0]
        for text_idx, start, end in occurrences:
            if (
                (text_idx, start) >= (first_text_idx, first_end)
                or len(occurrences) > 1
                and not keep_first
            ):
                removed_indices[text_idx].update(range(start, end))
    return removed_indices


def brute_force_line_dedup(spark, rows, keep_first: bool) -> Counter:
    """Compute the expected output by comparing every chunk and passage against all others."""
    non_null_rows = sorted(
        (row for row in rows if row[1] is not None), key=lambda row: id_sort_key(row[0])
    )
    chunked = [
        (doc_id, text.split("\n"), spans)
        for (doc_id, text), spans in zip(
            non_null_rows, get_chunk_ranges(spark, *(text for _, text in non_null_rows))
        )
    ]
    counts = Counter(
        tuple(lines[x.start : x.stop]) for _, lines, spans in chunked for x in spans
    )
    seen = set()
    result = Counter(row for row in rows if row[1] is None)
    passage_indices = find_repeated_passage_lines(
        [lines for _, lines, _ in chunked], keep_first
    )
    for (doc_id, lines, spans), removed_indices in zip(chunked, passage_indices):
        for span in spans:
            chunk = tuple(lines[span.start : span.stop])
            if chunk in seen or counts[chunk] > 1 and not keep_first:
                removed_indices.update(span)
            seen.add(chunk)
        result[
            doc_id,
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices),
        ] += 1
    return result


@pytest.mark.parametrize(
    ("keep_first", "chunk_hash"),
    [(True, F.xxhash64), (True, F.length), (False, F.length)],
    ids=["usual", "colliding hashes", "no first occurrence"],
)
def test_line_dedup_matches_brute_force(spark, as_if_large, keep_first, chunk_hash):
    docs = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, *ROWS), "lines", "removed", "suspects"
    )
    result = remove_duplicate_chunks(docs, keep_first, chunk_hash)
    assert collect_multiset(result, "doc_id", "text") == brute_force_line_dedup(
        spark, ROWS, keep_first
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_overlapping_passage_removal_matches_brute_force(spark, keep_first):
    rng = random.Random(0)
    line_pool = [*generate_paragraphs(1, 1, 10, 25, 26, 49, 50, 120), "", " \t"]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14)))) for n in range(80)
    ]
    result = remove_duplicate_chunks(
        make_dataframe(spark, DOCS_SCHEMA, *rows), keep_first
    )
    assert collect_multiset(result, "doc_id", "text") == brute_force_line_dedup(
        spark, rows, keep_first
    )


def test_fully_removes_short_duplicate_passage_regardless_of_context(spark):
    passage_word_counts = [
        *([27] * n for n in range(2, 7)),
        [25, 26],
        [1, 200],
        [30, 0, 0, 30, 2],
        [1] * 51,
    ]
    texts, expected = [], []
    for i, word_counts in enumerate(passage_word_counts):
        for copy_idx in range(4):
            before = generate_sentences(2 * len(texts), copy_idx)
            after = generate_sentences(2 * len(texts) + 1, 3)
            texts.append(
                "\n".join(before + generate_paragraphs(i + 1, *word_counts) + after)
            )
            expected.append("\n".join(before + after) if copy_idx else texts[-1])
    result = sorted(remove_duplicate_chunks(corpus(spark, *texts)).collect())
    assert [row.text for row in result] == expected
    assert [row.removed for row in result[1::4]] == [
        [(1, 1 + len(word_counts))] for word_counts in passage_word_counts
    ]


def test_chunk_boundaries_are_independent_of_preceding_text(spark):
    offsets = range(5)
    chunk_ranges = get_chunk_ranges(
        spark, *("\n".join([*generate_sentences(n, n), *PASSAGE]) for n in offsets)
    )
    inner_starts = [
        {x.start - n for x in spans if x.start >= n + 2}
        for n, spans in zip(offsets, chunk_ranges)
    ]
    assert len(inner_starts[0]) > 8
    assert all(starts == inner_starts[0] for starts in inner_starts)


def test_splits_identical_lines_into_bounded_chunks(spark):
    (spans,) = get_chunk_ranges(
        spark, "\n".join(["the same line"] * 10 * MAX_CHUNK_LINES)
    )
    assert [len(span) for span in spans] == [MAX_CHUNK_LINES] * 10


def test_removes_duplicate_passage_but_keeps_first_occurrence_and_isolated_common_lines(
    spark,
):
    intros = [["Introduction", *generate_sentences(n, 4)] for n in range(4)]
    texts = [
        intros[0] + PASSAGE,
        intros[1] + PASSAGE + generate_sentences(9, 2),
        intros[2],
        intros[3],
    ]
    first, second, *others = sorted(
        remove_duplicate_chunks(corpus(spark, *map("\n".join, texts))).collect()
    )
    assert [row.text.split("\n") for row in (first, *others)] == [texts[0], *texts[2:]]
    assert set(texts[1]) - set(second.text.split("\n")) <= set(PASSAGE)
    assert second.n_lines - second.n_removed_lines == len(second.text.split("\n"))
    assert second.n_removed_lines >= 30


def test_keeps_only_first_chunk_of_million_identical_lines(spark):
    result = remove_duplicate_chunks(corpus(spark, "\n".join("a" * 1_000_000)))
    assert collect_multiset(result, "text", "n_repeated_chunks") == {
        ("\n".join("a" * 16), 62_500): 1
    }


def test_empty_input(spark):
    assert remove_duplicate_chunks(corpus(spark)).collect() == []
