"""Tests for language identification. Both languages and all URLs are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from innpick.llm.language_id import LanguageFusion
from innpick.llm.language_model import UNDETERMINED, LanguageModel
from tests.helpers import make_dataframe
from tests.llm.corpora import (
    PAGES_SCHEMA,
    corpus,
    with_conflicting_columns,
    generate_words,
)

SYLLABLES = {
    "de": ("sch", "ung", "ver", "ü", "ein", "tz"),
    "fr": ("eau", "é", "oi", "que", "aux", "le"),
}


def text(language: str, seed: int = 0, count: int = 30) -> str:
    return " ".join(generate_words(seed, count, SYLLABLES[language]))


@pytest.fixture(scope="module")
def fusion(spark) -> LanguageFusion:
    languages = list(SYLLABLES) * 20
    docs = corpus(
        spark, *(text(language, seed) for seed, language in enumerate(languages))
    )
    return LanguageFusion(
        LanguageModel.fit(
            docs,
            make_dataframe(spark, "doc_id long, label string", *enumerate(languages)),
        )
    )


def identify_languages(spark, fusion, pages: list[tuple]) -> list:
    rows = ((page_id, *page) for page_id, page in enumerate(pages))
    return sorted(fusion.identify(make_dataframe(spark, PAGES_SCHEMA, *rows)).collect())


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, fusion, as_if_large
):
    hidden_html = f"<script>{text('de', 1, 500)}</script><!-- {text('de', 2, 500)} -->"
    cases = [
        (
            "http://a.german.com/",
            f'<html lang="de">{hidden_html}<p>{text("fr")}</p>',
            "fr",
        ),
        ("http://new.org/", "<p>&eacute;&eacute; l&eacute;</p>", "fr"),
        ("http://declared.net/", "<html lang=fr-CA>123", "fr"),
        (
            "http://meta.info/",
            '<meta content="FR" http-equiv="Content-Language">',
            "fr",
        ),
        ("http://suffix.fr/", "123", "fr"),
        ("http://a.french.com/", "123", "fr"),
        ("http://sibling.french.com/", "123", "fr"),
        ("http://sibling.german.com/", "123", "de"),
    ]
    crawl = [
        ("http://a.german.com/", f'<html lang="de">{text("de", n)}') for n in range(24)
    ]
    crawl += [
        ("http://a.french.com/", f'<html lang="fr">{text("fr", n)}') for n in range(12)
    ]
    result = identify_languages(spark, fusion, [*(case[:2] for case in cases), *crawl])
    assert [row.lang for row in result] == [case[2] for case in cases] + ["de"] * 24 + [
        "fr"
    ] * 12
    assert (result[0].text_lang, result[0].declared_lang, result[2].text_lang) == (
        "fr",
        "de",
        None,
    )


def test_host_prior_uses_hierarchical_smoothing(spark, fusion):
    host_votes = {
        "a.site.com": (1, 2),
        "b.site.com": (0, 5),
        "other.com": (7, 0),
        "far.org": (3, 9),
    }
    crawl = [
        (f"http://{host}/", text(language, n))
        for host, counts in host_votes.items()
        for language, count in zip(SYLLABLES, counts)
        for n in range(count)
    ]
    prior = np.array([0.5, 0.5])
    for votes in (np.add(host_votes["far.org"], 1), *list(host_votes.values())[2::-1]):
        prior = (votes + fusion.smoothing * prior) / (sum(votes) + fusion.smoothing)
    empty_page, *_ = identify_languages(
        spark, fusion, [("http://a.site.com/", ""), *crawl]
    )
    assert empty_page.posterior == pytest.approx(dict(zip(SYLLABLES, prior)))


def test_assigns_language_to_edge_case_pages(spark, fusion):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "::no address", '<html lang="xx"><script>never closed'),
        (3, "http://[::1]/", "<" * 50_000 + "<html " * 20_000),
        *[(4, "http://a.com/", text("fr", count=100_000))] * 2,
    ]
    pages = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, *rows), "lang", "host", "text", "vote"
    )
    result = fusion.identify(pages).collect()
    assert sorted(row.page_id or 0 for row in result) == [0, 1, 2, 3, 4, 4]
    for row in result:
        assert sum(row.posterior.values()) == pytest.approx(1)
        assert (row.lang, row.confidence) == ("fr", max(row.posterior.values()))


def test_handles_ties_no_labels_and_empty_input(spark, fusion):
    assert identify_languages(spark, fusion, [("http://a.com/", "")])[0][1:3] == (
        "de",
        0.5,
    )
    assert identify_languages(spark, fusion, []) == []
    untrained_model = LanguageModel.fit(
        corpus(spark), make_dataframe(spark, "doc_id long, label string")
    )
    assert (
        identify_languages(spark, LanguageFusion(untrained_model), [("x", "y")])[0].lang
        == UNDETERMINED
    )
