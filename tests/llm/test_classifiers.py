"""Tests for the toxicity and quality classifiers. All insults and spam text are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from innpick.llm.factorization import TrainingConfig
from innpick.llm.quality_classifier import CompressionClassifier, fit_platt_scaling
from innpick.llm.samples import sample_labelled_docs
from innpick.llm.scores import sigmoid
from innpick.llm.toxicity import ToxicityModel, term_sets
from tests.helpers import make_dataframe, collect_sorted_tuples
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    corpus,
    generate_text,
    with_conflicting_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, label int"


def fit_classifier(spark, model_cls, examples: list[tuple[str, int]], **fit_kwargs):
    labels = make_dataframe(
        spark, LABELS_SCHEMA, *enumerate(label for _, label in examples)
    )
    return model_cls.fit(
        corpus(spark, *(text for text, _ in examples)), labels, **fit_kwargs
    )


def compute_accuracy(spark, model, examples: list[tuple[str, int]]) -> float:
    scored = sorted(
        model.score(corpus(spark, *(text for text, _ in examples))).collect()
    )
    return np.equal(
        [row.predicted for row in scored], [label for _, label in examples]
    ).mean()


def remark(seed: int) -> tuple[str, int]:
    """Generate an example labelled by its adjective-group pair, so no single word is predictive."""
    rng = random.Random(seed)
    adjective = rng.randrange(2)
    group = rng.randrange(2)
    words = [
        *generate_words(seed, 12),
        ("slimy", "dusty")[adjective],
        ("Martians,", "Venusians!")[group],
    ]
    rng.shuffle(words)
    return " ".join(words), int(adjective == group)


def make_toxicity_example(seed: int) -> tuple[str, int]:
    is_toxic = seed % 5 == 0
    return generate_text(
        seed, 2 + seed % 7
    ) + " You nitwit, you blockhead." * is_toxic, int(is_toxic)


def page(seed: int) -> tuple[str, int]:
    spam = " ".join(f"{word.upper()}!! $$$" for word in generate_words(seed, 40))
    return (spam, 0) if seed % 4 == 0 else (generate_text(seed), 1)


@pytest.fixture(scope="module")
def toxicity(spark) -> ToxicityModel:
    return fit_classifier(
        spark, ToxicityModel, [make_toxicity_example(seed) for seed in range(300)]
    )


@pytest.fixture(scope="module")
def quality(spark) -> CompressionClassifier:
    return fit_classifier(
        spark, CompressionClassifier, [page(seed) for seed in range(300)]
    )


def test_factors_learn_interaction_that_linear_model_cannot(spark):
    train_set = list(map(remark, range(1500)))
    test_set = list(map(remark, range(2000, 2300)))
    assert (
        compute_accuracy(
            spark, fit_classifier(spark, ToxicityModel, train_set), test_set
        )
        > 0.97
    )
    linear_model = fit_classifier(
        spark, ToxicityModel, train_set, training=TrainingConfig(n_factors=0)
    )
    assert compute_accuracy(spark, linear_model, test_set) < 0.8


def test_learns_interaction_of_terms_neither_predictive_nor_most_frequent(spark):
    def make_example_with_signature(seed: int) -> tuple[str, int]:
        text, label = remark(seed)
        return (
            f"{text} Sent from my phone, so please excuse any typing mistakes.",
            label,
        )

    model = fit_classifier(
        spark,
        ToxicityModel,
        list(map(make_example_with_signature, range(1500))),
        n_terms=16,
    )
    interaction_terms = term_sets(
        pa.array(["slimy dusty Martians Venusians"])
    ).flatten()
    assert not np.isin(interaction_terms, model.terms).any()
    assert (
        compute_accuracy(
            spark, model, list(map(make_example_with_signature, range(2000, 2300)))
        )
        > 0.97
    )


def test_detects_insult_at_end_of_long_text_without_length_bias(spark, toxicity):
    test_set = [make_toxicity_example(seed) for seed in range(1000, 1100)]
    test_set += [
        (generate_text(1, 3000), 0),
        (generate_text(1, 3000) + " you NITWITS, you (blockhead)", 1),
    ]
    assert compute_accuracy(spark, toxicity, test_set) == 1


def test_quality_score_uses_full_text(spark, quality):
    test_set = [page(seed) for seed in range(1000, 1100)]
    spam = "\n".join(text for text, label in test_set if not label)
    test_set += [
        (generate_text(1, 40) + spam, 0),
        (spam[:2000] + generate_text(1, 3000), 1),
    ]
    assert compute_accuracy(spark, quality, test_set) == 1


def test_text_too_short_to_compress_is_classified_like_other_short_texts(spark):
    def make_short_example(seed: int) -> tuple[str, int]:
        return f"{generate_words(seed, 1)[0]}.", 1

    model = fit_classifier(
        spark,
        CompressionClassifier,
        [*map(page, range(200)), *map(make_short_example, range(20))],
    )
    assert (
        compute_accuracy(
            spark,
            model,
            [*map(make_short_example, range(50, 60)), *map(page, range(900, 940))],
        )
        == 1
    )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.1, 20_000)
    is_good = rng.random(len(margins)) < sigmoid(1 + 20 * margins)
    assert fit_platt_scaling(margins, is_good) == pytest.approx((1, 20), rel=0.08)
    assert np.isfinite(fit_platt_scaling(margins, margins > 0)).all()


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_edge_case_scores_depend_only_on_text(spark, request, name):
    docs = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, *EDGE_CASE_ROWS),
        "SCORE",
        "predicted",
        "label",
    )
    result = request.getfixturevalue(name).score(docs).collect()
    scores = {row.text: row.score for row in result}
    assert len(result) == len(EDGE_CASE_ROWS)
    assert scores[None] == scores[""] < 0.5
    for row in result:
        assert 0 <= row.score == scores[row.text] <= 1
        assert (row.predicted, row.label) == (row.score >= 0.5, "clash")


def test_keep_good_returns_passing_rows_unchanged(spark, quality):
    docs = with_conflicting_columns(
        corpus(spark, page(1)[0], page(4)[0], None), "score", "predicted"
    )
    assert collect_multiset(quality.keep_good(docs.union(docs)), "*") == {
        tuple(min(docs.collect())): 2
    }


@pytest.mark.parametrize("kind", [ToxicityModel, CompressionClassifier])
def test_handles_no_labels_single_class_and_empty_input(spark, kind):
    untrained_model = fit_classifier(spark, kind, [])
    assert untrained_model.score(corpus(spark)).collect() == []
    assert untrained_model.score(corpus(spark, generate_text(1))).first().score == 0.5
    positive_examples = [(generate_text(seed), 1) for seed in range(5)]
    assert (
        compute_accuracy(
            spark,
            fit_classifier(spark, kind, positive_examples),
            [(generate_text(9), 1)],
        )
        == 1
    )


def test_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    valid_rows = [(n, f"t{n}") for n in range(500)]
    docs = make_dataframe(
        spark, DOCS_SCHEMA, *valid_rows, (0, "u"), (None, "v"), (500, None)
    )
    edge_case_labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (500, 1),
        (501, 1),
    ]
    assert collect_sorted_tuples(
        sample_labelled_docs(
            docs, make_dataframe(spark, LABELS_SCHEMA, *edge_case_labels), 9
        ).drop("lot")
    ) == [(1, "t0")]
    labels = make_dataframe(spark, LABELS_SCHEMA, *((n, n % 2) for n in range(500)))
    sample = collect_sorted_tuples(sample_labelled_docs(docs, labels, 20))
    assert len(sample) == 20
    assert (
        collect_sorted_tuples(
            sample_labelled_docs(docs.repartition(5), labels.repartition(2), 20)
        )
        == sample
    )
