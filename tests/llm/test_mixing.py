from __future__ import annotations

import random
from collections import Counter
from math import ceil, floor

import pytest

from innpick.llm.mixing import SourceMixture
from tests.helpers import make_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    with_conflicting_columns,
    split_words,
)

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"
MIX = SourceMixture(weights=(5, 2, 1), total_share=1.5, max_repeats=2)


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "B", "a", "", "\uffff", "😀", "😀", "😀", None, None]
    return [
        (n, "word " * int(rng.expovariate(1 / 40)), rng.choice(sources))
        for n in range(3000)
    ]


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    active_weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while active_weights:
        shares = {
            name: remaining * w / sum(active_weights.values())
            for name, w in active_weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
        active_weights = {
            name: w for name, w in active_weights.items() if name not in targets
        }
    return targets


def assert_mixed_to_targets(plan: list, rows: list[tuple]):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    expected = Counter(
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    )
    assert Counter((row.doc_id, row.size, row.source_size) for row in plan) == expected
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / max(sizes[source], 1)
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.copies for row in source_rows} <= {floor(rate), ceil(rate)}
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sources_meet_targets_regardless_of_partitioning(spark, as_if_large):
    docs = make_dataframe(spark, DOCS_WITH_SOURCE_SCHEMA, *generate_skewed_rows())
    plan = sorted(MIX.plan(docs).collect())
    assert_mixed_to_targets(plan, generate_skewed_rows())
    assert {row.copies for row in plan} == {0, 1, 2}
    assert sorted(MIX.plan(docs.repartition(7, "source")).collect()) == plan


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [(*row, [None, "a", "b"][len(row[1] or "") % 3]) for row in EDGE_CASE_ROWS]
    rows += [(20, "", "blank")] + [(21, "the same row", "b")] * 9
    docs = with_conflicting_columns(
        make_dataframe(spark, DOCS_WITH_SOURCE_SCHEMA, *rows),
        "size",
        "target",
        "weight",
        "before",
    )
    plan = MIX.plan(docs).collect()
    assert_mixed_to_targets(plan, rows)
    mixed = MIX.emit(docs)
    assert mixed.dtypes == docs.dtypes
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert collect_multiset(mixed, "doc_id", "source") == expected


def test_named_weights_exclude_unlisted_sources_and_seed_changes_sample(spark):
    rows = [(n, "two words", ["a", None, "unnamed"][n % 3]) for n in range(300)]
    mixes = (
        SourceMixture({"a": 3, None: 1}, total_share=0.2, seed=seed) for seed in (0, 1)
    )
    first, second = (
        mix.emit(make_dataframe(spark, DOCS_WITH_SOURCE_SCHEMA, *rows)).collect()
        for mix in mixes
    )
    for mixed in (first, second):
        assert Counter(row.source for row in mixed) == {"a": 45, None: 15}
    assert set(first) != set(second)


@pytest.mark.parametrize("settings", [{"weights": ()}, {"weights": (1, -1)}])
def test_rejects_invalid_weights(settings):
    with pytest.raises(ValueError, match="needs weights"):
        SourceMixture(**settings)


def test_empty_input(spark):
    assert MIX.emit(make_dataframe(spark, DOCS_WITH_SOURCE_SCHEMA)).collect() == []
