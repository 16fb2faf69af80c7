"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. A text's margin
is the number of bytes the good dictionary saves over the bad one, per byte of text. Platt scaling
(Platt, 1999) converts the margin to a probability. Texts are compressed in short blocks because, in
a long block, back-references to the text itself would quickly outweigh the dictionary.

Margins are noisy for very short texts, so each text's length is smoothed with one extra
pseudo-block. The contribution of this prior is learned during calibration.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from innpick.llm.samples import sample_labelled_docs
from innpick.llm.scores import sigmoid, with_score
from innpick.llm.words import map_texts

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 112 << 10
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    """One Zstandard dictionary per class, empty if the class has no training text."""

    good: bytes
    bad: bytes

    @classmethod
    def of(cls, blocks: Sequence[Row]) -> CompressionDictionaries:
        """Train both dictionaries from rows with ``label`` and ``block`` fields."""
        good, bad = (
            _train_dictionary(row.block for row in blocks if row.label == x)
            for x in (1, 0)
        )
        return cls(good, bad)

    def margin(self, text: Column) -> Column:
        """Return the normalised difference in compressed size; higher favours the good class."""
        return map_texts(self._margins, "double", text)

    def _margins(self, texts: pa.Array) -> pa.Array:
        good = _build_compressor(self.good)
        bad = _build_compressor(self.bad)

        def compute_margin(data: bytes) -> float:
            bytes_saved = sum(
                len(bad.compress(x)) - len(good.compress(x))
                for x in _split_into_blocks(data)
            )
            return bytes_saved / (len(data) + BLOCK_BYTES)

        return pa.array(
            map(compute_margin, texts.cast(pa.binary()).to_pylist()), pa.float64()
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """A quality classifier that maps the compression margin to a calibrated probability."""

    dictionaries: CompressionDictionaries
    intercept: float
    slope: float
    imagined_logit: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        max_blocks: int = 4096,
    ) -> CompressionClassifier:
        """Fit on ``labels``, which has columns ``doc_id`` and ``label`` (1 for good, 0 for bad).

        At most ``max_rows`` labelled documents are used, and each dictionary is trained on at most
        ``max_blocks`` blocks sampled across their full texts. Calibration uses out-of-fold margins.
        Without labels, every text scores 0.5.
        """
        sample = sample_labelled_docs(docs, labels, max_rows)
        sample = sample.withColumn("fold", F.col("lot") % CALIBRATION_FOLDS)
        blocks = _sample_blocks(sample, max_blocks)

        def compute_out_of_fold_margins(fold: int) -> DataFrame:
            dictionaries = CompressionDictionaries.of(
                [row for row in blocks if row.fold != fold]
            )
            held_out = sample.filter(F.col("fold") == fold)
            text = F.col("text")
            return held_out.select(
                "lot", "label", dictionaries.margin(text), _prior_weight(text)
            )

        folds = map(compute_out_of_fold_margins, range(CALIBRATION_FOLDS))
        _, sample_labels, *features = (
            reduce(DataFrame.union, folds).toArrow().sort_by("lot")
        )
        coefficients = fit_platt_scaling(
            np.column_stack(features), sample_labels.to_numpy() == 1
        )
        return cls(CompressionDictionaries.of(blocks), *coefficients)

    def score(self, docs: DataFrame) -> DataFrame:
        """Append ``score``, the probability that the full text is good, and ``predicted``.

        Null or empty text scores 0. Each row is scored independently, using only its text. Other
        columns are preserved unless replaced by an output column of the same name.
        """
        text = F.col("text").cast("string")
        logit = self.intercept + self.slope * self.dictionaries.margin(text)
        logit += self.imagined_logit * _prior_weight(text)
        return with_score(docs, F.when(text != "", logit).otherwise(float("-inf")))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows predicted to be good, returning only the input columns."""
        packed = docs.select("text", F.struct("*").alias("row"))
        return self.score(packed).filter("predicted = 1").select("row.*")


def fit_platt_scaling(features: np.ndarray, is_good: np.ndarray) -> list[float]:
    """Fit a logistic regression by Newton's method and return the intercept and feature weights.

    Platt's smoothed targets lie strictly between 0 and 1, keeping weights finite on separable data.
    """
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    inputs = np.column_stack([np.ones(len(features)), features])

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(inputs.shape[1])
    while True:
        probabilities = sigmoid(inputs @ weights)
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs
        step = np.linalg.pinv(hessian) @ inputs.T @ (targets - probabilities)
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-10:
            return weights.tolist()
        weights += step


def _prior_weight(text: Column) -> Column:
    return BLOCK_BYTES / (F.octet_length(text).cast("double") + BLOCK_BYTES)


def _split_into_blocks(data: bytes) -> list[bytes]:
    """Split ``data`` into nearly equal blocks of at most :data:`BLOCK_BYTES` bytes."""
    count = -(-len(data) // BLOCK_BYTES)
    return [
        data[len(data) * i // count : len(data) * (i + 1) // count]
        for i in range(count)
    ]


def _sample_blocks(sample: DataFrame, max_per_label: int) -> list[Row]:
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_split_into_blocks, texts.cast(pa.binary()).to_pylist()),
            pa.list_(pa.binary()),
        )

    def sample_for_label(label: int) -> list[Row]:
        blocks = F.posexplode(
            map_texts(split_texts, "array<binary>", F.col("text"))
        ).alias("no", "block")
        label_blocks = sample.filter(F.col("label") == label).select(
            "label", "fold", "lot", blocks
        )
        return (
            label_blocks.orderBy(F.xxhash64("lot", "no")).limit(max_per_label).collect()
        )

    return sample_for_label(1) + sample_for_label(0)


def _train_dictionary(blocks: Iterable[bytes]) -> bytes:
    samples = [bytes(block) for block in blocks]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too little data to select segments from, so use all of it as a raw content dictionary.
        return b"".join(samples)
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict, write_dict_id=False)
