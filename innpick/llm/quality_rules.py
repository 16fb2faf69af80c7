"""Line-level quality filtering: drop lines that fail a rule, then reject texts that lose too much.

Filtering lines first preserves a good document that starts with a navigation menu. A document-level
rule would either reject it or keep the menu. Runs in a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.llm.chunking import let
from innpick.llm.rows import expand_struct
from innpick.llm.words import WHITESPACE, TokenizedTexts, map_texts

# Sentence-ending punctuation, followed by any closing quotes and brackets.
SENTENCE_END = r"""[.!?…:。！？؟।][ "'”“’»«)\]」]*"""
# Decorative or emphatic punctuation, such as "###" and "!!".
PUNCTUATION_RUN = r"[#*$%&<>=~^_!?]{2,}"
# Separators used in navigation menus and breadcrumbs.
MENU_SEPARATOR = r"[|•·›>]"
# Characters that are rare in prose.
SYMBOL = r"[#*$%&|<>]"
# Lowercase phrases from legal and technical website notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 8
_WORD_METRICS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level quality filtering.

    Each line is flagged by the first rule that matches:

    * ``navigation``: two or more menu separators, more than one per ``chars_per_mark`` characters;
    * ``boilerplate``: at most ``max_notice_chars`` characters long and contains one of ``phrases``;
    * ``punctuation``: no sentence boundary at the end of the line or in its last tenth, or runs of
      punctuation that exceed the same density threshold as menu separators.
    """

    max_lost_percent: int = 40
    min_words: int = 20
    max_repeat_percent: int = 30
    chars_per_mark: int = 40
    max_notice_chars: int = 200
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def apply(self, docs: DataFrame) -> DataFrame:
        """Append the cleaned text, quality metrics and filter flags to every row.

        * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
          (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a
          repeated 8-gram) are computed on the original text.
        * ``base_failed``: the text has too few words or too many repeated words.
        * ``clean_text`` excludes the failed lines, which are counted in ``n_<rule>_lines`` and
          ``lost_chars``. Blank lines are exempt from the rules and are preserved.
        * ``kept``: ``base_failed`` is false and at most ``max_lost_percent`` of the characters in
          the trimmed lines were removed.

        Null text is treated as empty: its metrics are 0 and it is not kept. Each row is evaluated
        independently on its full text, so ids and duplicate rows have no effect. Other columns are
        preserved unless replaced by an output column of the same name.
        """
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        schema = ", ".join(f"{name} bigint" for name in _WORD_METRICS)
        metrics = map_texts(_compute_word_metrics, schema, text)
        lines = F.transform(F.split(text, "\n"), self._judged)
        return expand_struct(
            docs, let(metrics, lambda m: let(lines, lambda x: self._verdict(m, x)))
        )

    def _judged(self, line: Column) -> Column:
        def evaluate_line(trimmed: Column) -> Column:
            n_chars = F.length(trimmed)
            rule = self._failed_rule(trimmed)
            return F.struct(
                line.alias("line"), n_chars.alias("chars"), rule.alias("rule")
            )

        return let(F.btrim(line, F.lit(WHITESPACE)), evaluate_line)

    def _failed_rule(self, line: Column) -> Column:
        def exceeds_density(pattern: str) -> Column:
            max_matches = F.greatest(F.lit(1), F.length(line) / self.chars_per_mark)
            return F.regexp_count(line, F.lit(pattern)) > max_matches

        phrases = F.lit(list(self.phrases)).cast("array<string>")
        has_phrase = let(F.lower(line), lambda lower: F.exists(phrases, lower.contains))
        last_tenth = F.right(line, (F.length(line) / 10).cast("int"))
        ends_sentence = F.right(line, F.lit(8)).rlike(rf"{SENTENCE_END}\z")
        return (
            F.when(line == "", None)
            .when(exceeds_density(MENU_SEPARATOR), "navigation")
            .when((F.length(line) <= self.max_notice_chars) & has_phrase, "boilerplate")
            .when(~ends_sentence & ~last_tenth.rlike(f"{SENTENCE_END} "), "punctuation")
            .when(exceeds_density(PUNCTUATION_RUN), "punctuation")
        )

    def _verdict(self, metrics: Column, lines: Column) -> Column:
        def sum_chars(subset: Column) -> Column:
            return F.aggregate(
                subset, F.lit(0).cast("bigint"), lambda acc, x: acc + x["chars"]
            )

        def count_failed_lines(rule: str) -> Column:
            return F.size(F.filter(lines, lambda x: x["rule"] == rule)).cast("bigint")

        non_blank = F.filter(lines, lambda x: x["chars"] > 0)["line"]
        valid_lines = F.filter(lines, lambda x: x["rule"].isNull())["line"]
        lost_chars = sum_chars(F.filter(lines, lambda x: x["rule"].isNotNull()))
        base_failed = (metrics["n_words"] < self.min_words) | (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"]
        )
        is_valid = ~base_failed & (
            100 * lost_chars <= self.max_lost_percent * sum_chars(lines)
        )
        return F.struct(
            *(metrics[name].alias(name) for name in _WORD_METRICS),
            (F.size(non_blank) - F.size(F.array_distinct(non_blank)))
            .cast("bigint")
            .alias("n_dup_lines"),
            base_failed.alias("base_failed"),
            is_valid.alias("kept"),
            *(count_failed_lines(rule).alias(f"n_{rule}_lines") for rule in RULES),
            lost_chars.alias("lost_chars"),
            F.array_join(valid_lines, "\n").alias("clean_text"),
        )


def _compute_word_metrics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    metrics = [
        words.total(),
        words.total(lengths[words.ids]),
        pc.count_substring_regex(texts, SYMBOL).cast(pa.int64()),
        words.total(_in_repeated_window(words)),
    ]
    return pa.StructArray.from_arrays(metrics, _WORD_METRICS)


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in any n-gram that repeats exactly within the same text."""
    end_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.text_no[:-end_offset] == words.text_no[end_offset:])
    windows = np.empty((len(starts), REPEAT_WINDOW + 1), np.int32)
    windows[:, 0] = words.text_no[starts]
    windows[:, 1:] = words.ids[starts[:, None] + np.arange(REPEAT_WINDOW)]
    binary_type = pa.binary(windows.shape[1] * windows.itemsize)
    packed = pa.Array.from_buffers(
        binary_type, len(starts), [None, pa.py_buffer(windows)]
    )
    window_ids = packed.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
