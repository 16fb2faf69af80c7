from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innpick.llm.components import connected_components
from innpick.llm.jaccard_join import JaccardJoin
from innpick.llm.prefix_tree import PrefixTree, SetFamily
from innpick.llm.set_pages import MIN_SET_TOKENS, SetPages
from tests.helpers import make_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    id_sort_key,
    corpus,
    with_conflicting_columns,
    generate_words,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept", "n_links")


def meets_jaccard_threshold(a: set, b: set, threshold: Fraction) -> bool:
    return bool(a) and len(a & b) >= threshold * len(a | b)


def get_shingles(text: str | None, n: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_jaccard_dedup(rows, n: int, threshold: str) -> list[tuple]:
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    sets = [get_shingles(text, n) for _, text in rows]
    roots, n_links = list(range(len(rows))), Counter()
    for a, b in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(sets[a], sets[b], Fraction(threshold)):
            n_links.update((a, b))
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(sets[i]), rows[roots[i]][0], roots[i] == i, n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by lightly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [generate_words(seed + n, length) for n, length in enumerate((25, 60, 515))]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(words) // 30)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                words, k=rng.randint(0, 2)
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_prefix_tree_matches_brute_force(sets, threshold):
    sizes = np.array(list(map(len, sets)))
    set_ids = np.arange(len(sets))
    family = SetFamily(np.array(list(chain(*map(sorted, sets)))), sizes, sizes)
    matches = PrefixTree(family, set_ids[::2]).matches(set_ids, threshold)
    assert {(indexed, probe) for indexed, probes in matches for probe in probes} == {
        (a, b)
        for a in set_ids[::2]
        for b in set_ids
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    }


@pytest.mark.parametrize(
    ("n", "threshold", "sets_per_page"), [(3, "0.9", 8), (5, "0.8", 1), (1, "0.95", 3)]
)
def test_clusters_match_brute_force_across_pages(spark, n, threshold, sets_per_page):
    rows = list(enumerate(generate_near_duplicates(n, 200)))
    expected = brute_force_jaccard_dedup(rows, n, threshold)
    assert 5 < sum(row[3] for row in expected) < 150
    join = JaccardJoin(n, float(threshold), 30_000, sets_per_page * MIN_SET_TOKENS)
    docs = make_dataframe(spark, DOCS_SCHEMA, *rows)
    assert collect_multiset(join.classes(docs), *COLUMNS) == Counter(expected)
    without_link_counts = join.classes(docs, count_links=False)
    assert collect_multiset(without_link_counts, *COLUMNS[:4]) == Counter(
        row[:4] for row in expected
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark, as_if_large):
    words = [f"w{n}" for n in range(12)]
    texts = [
        " ".join(words),
        " ".join(words[:11]),
        " ".join(words[2:]),
        "two WORDS",
        "Ä",
        "ä",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=20)]
    docs = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, *rows), "size", "kept", "first", "block"
    )
    expected = brute_force_jaccard_dedup(rows, 3, "0.9")
    assert (21, 9, 20, False, 1) in expected
    assert collect_multiset(JaccardJoin(3, 0.9).classes(docs), *COLUMNS) == Counter(
        expected
    )
    deduped = JaccardJoin(3, 0.9).drop_near_copies(docs)
    assert deduped.dtypes == docs.dtypes
    assert collect_multiset(deduped, "doc_id") == Counter(
        row[:1] for row in expected if row[3]
    )


def test_large_near_duplicate_cluster_needs_few_probes_per_document(spark):
    words, n_copies = generate_words(1, 200), 2000
    edited = (
        [*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]] for n in range(n_copies)
    )
    docs = corpus(spark, *map(" ".join, edited))
    join = JaccardJoin(page_tokens=16 * MIN_SET_TOKENS)
    with patch.object(
        SetPages, "_search", autospec=True, side_effect=SetPages._search
    ) as search:
        assert [row.doc_id for row in join.drop_near_copies(docs).collect()] == [0]
    probes = (
        call.args[2].select("set_key", "host").distinct()
        for call in search.call_args_list
    )
    assert sum(batch.count() for batch in probes) < 5 * n_copies


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    result = dict(
        connected_components(make_dataframe(spark, "a long, b long", *edges)).collect()
    )
    star_component = dict.fromkeys([*range(1001, 3000), 5000], 1000)
    assert result == dict.fromkeys(range(1, 200), 0) | star_component


@pytest.mark.parametrize("settings", [{"n": 0}, {"threshold": 0}, {"threshold": 1.1}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must be positive"):
        JaccardJoin(**settings)


def test_empty_input(spark):
    assert JaccardJoin().classes(corpus(spark)).collect() == []
