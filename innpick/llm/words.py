"""Vectorised text-processing helpers for Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# ASCII whitespace characters; a word is a maximal run of any other characters.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are many times larger than the input text, so process batches in slices.
SLICE_BYTES = 2 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch limit from 64 MB to :data:`SLICE_BYTES`, unless the session sets one.

    Several copies of each batch are held off-heap. The batch size does not affect results.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, SLICE_BYTES)


def batch_by_bytes[T: (pa.Array, pa.RecordBatch)](
    values: T, n_bytes: np.ndarray
) -> Iterator[T]:
    """Yield consecutive slices of whole values whose ``n_bytes`` total about :data:`SLICE_BYTES`."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(n_bytes) // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(values)]):
        yield values.slice(start, end - start)


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Batch texts by byte size, replacing nulls with empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    return batch_by_bytes(texts, pc.binary_length(texts).to_numpy())


def sanitise_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 sequences, which Spark strings allow but Python cannot decode."""
    return F.make_valid_utf8(text.cast("string"))


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``function`` to batches of a text column as an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(batch) for batch in iter_text_batches(texts)])

    return F.arrow_udf(apply, result_type)(sanitise_utf8(text))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in order: word ``i`` is ``vocabulary[ids[i]]`` in text ``text_no[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    text_no: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        encoded = tokens.dictionary_encode()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        text_no = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_word], text_no, len(texts)
        )

    def total(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word integer ``weights`` for each text, or count its words if omitted."""
        return np.bincount(self.text_no, weights, self.n_texts).astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_run_positions(offsets: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the runs in ``run_ids``."""
    lengths = offsets[run_ids + 1] - offsets[run_ids]
    output_offsets = lengths_to_offsets(lengths)
    return np.repeat(offsets[run_ids] - output_offsets[:-1], lengths) + np.arange(
        output_offsets[-1]
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; much faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
