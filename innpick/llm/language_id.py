"""Identify the language of web pages by combining four signals with Bayes' rule.

    posterior ~ P(text | language) P(declared | language) P(suffix | language) P(language | host)

The host prior is estimated from the crawl itself. Each page casts a soft vote based on its own
signals, and votes are aggregated by host, registered domain, suffix and globally. Each level's
distribution is smoothed towards its parent's, so a small host backs off to its domain while a large
one relies on its own votes. Each level excludes the votes of the child being estimated, so no page
is counted as evidence for itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.llm.chunking import let
from innpick.llm.language_model import LanguageModel
from innpick.llm.urls import extract_domain, extract_host, extract_tld
from innpick.operators.grouping import GROUP_ROWS, join_group_stats, compute_group_stats
from innpick.session import checkpointed

# Country-code TLDs of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Matches comments, scripts, styles, navigation, footers and tags. An unclosed comment or block
# extends to the end of the input.
_NON_TEXT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)|[^<>]*+>)"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])"""
)
_META_LANG_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*?content-language)"""
    r"""[^<>]*?\scontent\s*+=\s*+["']?([a-z]{2,3})(?![a-z])"""
)
_URL_LEVELS = ("suffix", "domain", "host")
# Votes are fixed-point multiples of 1 / _VOTE_SCALE, so sums are exact and order-independent.
_VOTE_SCALE = 1 << 20


@dataclass(frozen=True)
class LanguageFusion:
    """Language identifier that combines a text model with markup and URL signals.

    A country-code suffix is ``suffix_odds`` times more likely for its language than for any other.
    The parent level contributes a pseudocount of ``smoothing`` pages. The weight of a declared
    language is estimated from the fraction of declarations in the crawl that match the page text.
    """

    model: LanguageModel
    smoothing: float = 4.0
    suffix_odds: float = 10.0
    country_suffixes: Mapping[str, Sequence[str]] = field(
        default_factory=COUNTRY_SUFFIXES.copy
    )

    def identify(self, pages: DataFrame) -> DataFrame:
        """Return one row per page with the most probable ``lang`` and its ``confidence``.

        Also returns ``page_id``, ``posterior`` (a map keyed by language), ``text_lang``,
        ``declared_lang``, ``host`` and ``suffix``. Ties are broken alphabetically.

        Missing signals are skipped: null or empty ``html`` has no ``text_lang``, a declared
        language unknown to the model has no effect, and a page without a host uses the global
        prior. Duplicate rows all vote and are all returned. Other columns are ignored.
        """
        evidence = checkpointed(self._evidence(pages))
        scored = evidence.withColumn(
            "own", self._own_log_odds(self._trust_in_declarations(evidence))
        )
        page_votes = scored.withColumn("vote", _compute_soft_vote(F.col("own")))
        with_priors = join_group_stats(
            page_votes, self._host_priors(page_votes), _URL_LEVELS, "scatter"
        )
        prior = F.when(F.col("host") == "", F.col("prior")).otherwise(
            self._smoothed(F.col("votes"), F.col("vote"), F.col("prior"))
        )
        logits = F.zip_with("own", prior, lambda log_odds, prob: log_odds + F.log(prob))
        return with_priors.withColumn("p", _softmax(logits)).select(
            "page_id",
            self._likeliest(F.col("p")).alias("lang"),
            F.array_max("p").alias("confidence"),
            F.map_from_arrays(self._languages, "p").alias("posterior"),
            *("text_lang", "declared_lang", "host", "suffix"),
        )

    @property
    def _languages(self) -> Column:
        return F.lit(list(self.model.languages))

    def _likeliest(self, scores: Column) -> Column:
        return self._languages[
            (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
        ]

    def _evidence(self, pages: DataFrame) -> DataFrame:
        """Extract a compact set of features per page. This is the only pass over the HTML."""
        html = F.col("html").cast("string")
        declared_langs = (
            F.regexp_extract(html, x, 1)
            for x in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
        )
        features = pages.select(
            "page_id",
            F.monotonically_increasing_id().alias("scatter"),
            extract_host(F.col("url")).alias("host"),
            F.lower(
                F.coalesce(*(F.nullif(x, F.lit("")) for x in declared_langs))
            ).alias("declared_lang"),
            self.model.log_likelihoods(
                F.regexp_replace(html, _NON_TEXT_PATTERN, " ")
            ).alias("text"),
        )
        has_letters = F.array_min("text") < 0
        return features.withColumns(
            {
                "domain": extract_domain(F.col("host")),
                "suffix": extract_tld(F.col("host")),
                "text_lang": F.when(has_letters, self._likeliest(F.col("text"))),
            }
        )

    def _trust_in_declarations(self, evidence: DataFrame) -> float:
        """Estimate the log odds of a page declaring its true language versus a given other one."""
        declarations = evidence.filter(
            F.col("declared_lang").isin(*self.model.languages)
        )
        matches_text = F.col("declared_lang") == F.col("text_lang")
        n_matches, n_mismatches = declarations.agg(
            F.count_if(matches_text), F.count_if(~matches_text)
        ).first()
        n_other_langs = max(len(self.model.languages) - 1, 1)
        return max(
            log((n_matches + self.smoothing) / (n_mismatches + 1) * n_other_langs), 0.0
        )

    def _own_log_odds(self, declaration_weight: float) -> Column:
        def compute_log_odds(index: int, language: str) -> Column:
            matches_suffix = F.col("suffix").isin(
                *self.country_suffixes.get(language, ())
            )
            markup_score = F.when(
                F.col("declared_lang") == language, declaration_weight
            ).otherwise(0.0)
            suffix_score = F.when(matches_suffix, log(self.suffix_odds)).otherwise(0.0)
            return F.col("text")[index] + markup_score + suffix_score

        return F.array(
            *(compute_log_odds(*entry) for entry in enumerate(self.model.languages))
        )

    def _host_priors(self, page_votes: DataFrame) -> DataFrame:
        """Return each host's total ``votes`` and the ``prior`` inherited from its parent levels."""

        def build_sum_expr(name: str) -> str:
            return (
                f"array({', '.join(f'sum({name}[{i}])' for i in range(n_languages))})"
            )

        def with_vote_totals(
            df: DataFrame, keys: Sequence[str], name: str
        ) -> DataFrame:
            totals = compute_group_stats(hosts, keys, {name: build_sum_expr("votes")})
            return join_group_stats(df, totals, keys, "host").drop(GROUP_ROWS)

        n_languages = len(self.model.languages)
        hosts = compute_group_stats(
            page_votes, _URL_LEVELS, {"votes": build_sum_expr("vote")}
        )
        hosts = checkpointed(hosts.withColumnRenamed(GROUP_ROWS, "n_pages"))
        global_votes = [
            (n or 0) + _VOTE_SCALE
            for n in hosts.selectExpr(build_sum_expr("votes")).first()[0]
        ]
        global_prior = F.lit([n / sum(global_votes) for n in global_votes])
        host_stats = with_vote_totals(
            with_vote_totals(hosts, _URL_LEVELS[:1], "in_suffix"),
            _URL_LEVELS[:2],
            "in_domain",
        )
        uniform_prior = F.lit([1 / n_languages] * n_languages)
        prior = self._smoothed(F.lit(global_votes), F.col("in_suffix"), uniform_prior)
        prior = self._smoothed(F.col("in_suffix"), F.col("in_domain"), prior)
        prior = self._smoothed(F.col("in_domain"), F.col("votes"), prior)
        prior = (
            F.when(F.col("host") == "", global_prior).otherwise(prior).alias("prior")
        )
        n_pages = F.col("n_pages").alias(GROUP_ROWS)
        return checkpointed(host_stats.select(*_URL_LEVELS, n_pages, "votes", prior))

    def _smoothed(
        self, votes: Column, excluded_votes: Column, parent_prior: Column
    ) -> Column:
        """Subtract ``excluded_votes``, smooth towards ``parent_prior`` and normalise."""
        remaining_votes = F.zip_with(
            votes, excluded_votes, lambda a, b: (a - b) / _VOTE_SCALE
        )
        return _to_proportions(
            F.zip_with(
                remaining_votes, parent_prior, lambda n, p: n + self.smoothing * p
            )
        )


def _compute_soft_vote(log_odds: Column) -> Column:
    """Split one vote across languages by probability, or return zeros if all scores are equal."""
    weight = F.when(
        F.array_min(log_odds) < F.array_max(log_odds), _VOTE_SCALE
    ).otherwise(0)
    return F.transform(_softmax(log_odds), lambda x: F.round(x * weight).cast("bigint"))


def _to_proportions(weights: Column) -> Column:
    def normalise(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return let(weights, normalise)


def _softmax(log_odds: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_value: F.transform(values, lambda x: F.exp(x - max_value)),
        )

    return _to_proportions(let(log_odds, exponentiate))
