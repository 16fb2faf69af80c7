from __future__ import annotations

from collections import Counter

from innpick.llm.quality_rules import QualityRules
from tests.helpers import get_final_plan, make_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    corpus,
    generate_text,
    with_conflicting_columns,
    generate_words,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def apply_quality_rules(spark, *texts, rules=QualityRules()):
    return sorted(rules.apply(corpus(spark, *texts)).collect())


def test_each_rule_removes_only_matching_lines(spark):
    body = generate_text(1, 12) + '\n\nShe said: "It ends here."\r'
    bad_lines = [
        "Home | News | Shop.",
        "All Rights Reserved.",
        "no full stop",
        "BUY!! NOW!! $$$ YES!!",
    ]
    (result,) = apply_quality_rules(
        spark, "\n".join([bad_lines[0], body, *bad_lines[1:]])
    )
    assert (result.clean_text, result.kept) == (body, True)
    assert (result.n_navigation_lines, result.n_boilerplate_lines) == (1, 1)
    assert (result.n_punctuation_lines, result.lost_chars) == (
        2,
        sum(map(len, bad_lines)),
    )


def test_keeps_long_line_with_boilerplate_separators_and_no_terminal_punctuation(spark):
    line = " ".join(
        [*generate_words(2, 60), "a | b > c", "privacy policy.", "Read more"]
    )
    assert [(row.clean_text, row.kept) for row in apply_quality_rules(spark, line)] == [
        (line, True)
    ]


def test_rejects_document_exceeding_max_lost_percent(spark):
    sentence = " ".join(generate_words(3, 200))[:599] + "."
    texts = [f"{sentence}\n{'y' * lost_chars}" for lost_chars in (400, 401)]
    assert [row.kept for row in apply_quality_rules(spark, *texts)] == [True, False]
    assert all(
        row.kept
        for row in apply_quality_rules(
            spark, *texts, rules=QualityRules(max_lost_percent=50)
        )
    )


def test_base_thresholds_at_boundary_values(spark):
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        unique_words[:19],
        unique_words[:20],
        unique_words[:15] + unique_words[:85],
        unique_words[:15] + unique_words[:84],
    ]
    result = apply_quality_rules(spark, *(" ".join(text) + "." for text in texts))
    assert [(row.n_repeat_words, row.base_failed, row.kept) for row in result] == [
        (0, True, False),
        (0, False, True),
        (30, False, True),
        (30, True, False),
    ]


def test_edge_case_metrics_match_brute_force_without_shuffle(spark):
    docs = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, *EDGE_CASE_ROWS), "KEPT", "n_words"
    )
    result = QualityRules().apply(docs)
    expected = Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_multiset(result, "doc_id", *METRIC_COLUMNS) == expected
    null_text_docs = result.filter("text IS NULL")
    assert collect_multiset(null_text_docs, "kept", "clean_text", "row") == {
        (False, "", "clash"): 2
    }
    assert "Exchange" not in get_final_plan(
        QualityRules().apply(spark.range(9).toDF("text"))
    )


def test_empty_input(spark):
    assert apply_quality_rules(spark) == []
