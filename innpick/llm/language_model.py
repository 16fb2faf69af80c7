"""Compute per-language text likelihoods using naive Bayes over hashed byte trigrams."""

from __future__ import annotations

import html
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.llm.samples import sample_labelled_docs
from innpick.llm.words import flatten_to_bytes, iter_text_batches, map_texts

BUCKET_BITS = 16
MAX_LANGUAGES = 256
# Interpolation weight of the background distribution pooled over all languages. It prevents unseen
# trigrams from favouring the language with the least training text.
BACKGROUND_WEIGHT = 0.01
UNDETERMINED = "und"

_NGRAM_BYTES = 3
_N_BUCKETS = 1 << BUCKET_BITS
# Lowercase ASCII letters, preserve non-ASCII bytes and map everything else to a space.
_BYTE_NORMALISATION_TABLE = np.frombuffer(
    bytes(x if x > 127 or chr(x).isalpha() else ord(" ") for x in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram model with per-bucket log probabilities for each language, sorted alphabetically."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 16_000
    ) -> LanguageModel:
        """Fit the model on at most ``max_rows`` documents, using ``label`` as the language code.

        If the labelled text has no letters, the only language is :data:`UNDETERMINED`. Raises
        ``ValueError`` if the sample has more than :data:`MAX_LANGUAGES` languages.
        """
        sample = sample_labelled_docs(docs, labels, max_rows).select("label", "text")
        if sample.select("label").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        partial_counts = sample.mapInArrow(
            _count_trigrams, "label string, bucket bigint, n bigint"
        )
        totals = (
            partial_counts.groupBy("label", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = sorted(totals["label"].unique().to_pylist()) or [UNDETERMINED]
        counts = np.zeros((len(languages), _N_BUCKETS))
        language_indices = pc.index_in(totals["label"], pa.array(languages)).to_numpy()
        counts[language_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        language_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        background_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _N_BUCKETS)
        smoothed_probs = (
            1 - BACKGROUND_WEIGHT
        ) * language_probs + BACKGROUND_WEIGHT * background_probs
        return cls(tuple(languages), np.log(smoothed_probs).astype(np.float32))

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array with the full text's log likelihood for each language.

        HTML entities are unescaped first. Each byte appears in three trigrams, so the sum is
        divided by three. Text without letters yields zeros.
        """
        return map_texts(self._log_likelihoods, "array<double>", text)

    def _log_likelihoods(self, texts: pa.Array) -> pa.Array:
        text_indices, buckets = _extract_trigrams(
            pa.array(map(html.unescape, texts.to_pylist()), pa.string())
        )
        sums = [
            np.bincount(text_indices, log_probs[buckets], len(texts))
            for log_probs in self.log_probabilities
        ]
        return pa.array(
            list(np.column_stack(sums) / _NGRAM_BYTES), pa.list_(pa.float64())
        )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of the trigram centred on each letter.

    Texts are padded with a space at both ends.
    """
    data, offsets = flatten_to_bytes(pc.binary_join_element_wise(" ", texts, " ", ""))
    normalised = _BYTE_NORMALISATION_TABLE[data].astype(np.uint32)
    is_letter = normalised[1:-1] != ord(" ")
    trigrams = (normalised[:-2] << 16 | normalised[1:-1] << 8 | normalised[2:])[
        is_letter
    ]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[1:-1][is_letter]
    return text_indices, (trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS).astype(
        np.intp
    )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            text_batches = iter_text_batches(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            counts = sum(
                np.bincount(_extract_trigrams(texts)[1], minlength=_N_BUCKETS)
                for texts in text_batches
            )
            nonzero_buckets = np.flatnonzero(counts)
            labels = pa.repeat(label, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "label": labels,
                    "bucket": nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )
