"""Build the word n-gram sets of a corpus in one global order, rarest n-grams first.

Distinct texts are hash-partitioned into blocks. Each block's n-gram counts are packed into one row
per bucket and aggregated by bucket. Totals for n-grams shared by multiple texts are then shuffled
back to the blocks. N-grams unique to one text cannot be in any overlap, so only their count is
kept, and a text with too many of them cannot have a match. In most corpora this prunes most texts.

Each n-gram is a 58-bit hash with its log frequency in the higher bits, so a numeric sort yields the
global order. The probability of any n-gram collision in a pair of 1,000-word texts is below 1 in
10^11. Counting uses a shorter hash. A collision there inflates an n-gram's frequency equally in all
blocks, which may add work but does not change any overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from innpick.llm.words import (
    TokenizedTexts,
    flatten_to_bytes,
    hash_strings,
    iter_text_batches,
    lengths_to_offsets,
    sorted_distinct,
)

HASH_BITS = 58
BLOCK_BYTES = 4 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_BYTES = 16
_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "cells": pa.binary(),
        "counts": pa.binary(),
    }
)
_SETS_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "set_key": pa.binary(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
    }
)


def text_key(text: Column) -> Column:
    """Return the digest that identifies a text in :func:`build_ordered_ngram_sets`."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, _KEY_BYTES).alias("text_key")


def build_ordered_ngram_sets(
    texts: DataFrame, n: int, threshold: Fraction, n_blocks: int
) -> DataFrame:
    """Return one row per distinct ``text``, which must not be null.

    ``set_key`` is a digest of the n-gram set and ``size`` is its cardinality. ``shared`` is the
    sorted list of n-grams that may occur in other texts, or null if there are too few to reach
    ``threshold``.
    """
    counter = _NgramCounter(n, threshold, n_blocks)
    block = F.pmod(F.xxhash64("text"), F.lit(n_blocks)).alias("block")
    blocks = (
        texts.groupBy(block).agg(F.collect_set("text").alias("texts")).groupBy("block")
    )
    counts = blocks.applyInArrow(
        lambda table: counter.count_block(table), from_arrow_schema(_COUNTS_SCHEMA)
    )
    totals = counts.groupBy("bucket").applyInArrow(
        _aggregate_shared_counts, from_arrow_schema(_COUNTS_SCHEMA)
    )
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(
        lambda table, shared_counts: counter.order_block(table, shared_counts),
        from_arrow_schema(_SETS_SCHEMA),
    )


def ngram_hashes(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct n-gram hashes after ASCII lowercasing.

    A text with at least one but fewer than ``n`` words produces a single n-gram.
    """
    for batch in iter_text_batches(texts):
        words = TokenizedTexts.of(pc.ascii_lower(batch))
        lengths = words.total()
        # Zero-pad each text so that short texts still form a complete n-gram.
        starts = lengths_to_offsets(lengths + n - 1)
        padded = np.zeros(starts[-1] + n - 1, np.uint64)
        positions = np.arange(len(words.ids)) + words.text_no * (n - 1)
        padded[positions] = hash_strings(words.vocabulary)[words.ids]
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(n):
            window_hashes ^= padded[shift : shift + len(window_hashes)] ^ (
                window_hashes >> np.uint64(29)
            )
            window_hashes *= _ODD_MULTIPLIER
        ngrams = (window_hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
        for start, count in zip(starts, np.maximum(lengths - n + 1, lengths > 0)):
            yield sorted_distinct(ngrams[start : start + count])


@dataclass(frozen=True)
class _NgramCounter:
    """Count and order a block's n-grams in two passes.

    Counts are keyed by cell: a bucket number in the high bits plus the n-gram's low 32 bits.
    """

    n: int
    threshold: Fraction
    n_buckets: int

    def count_block(self, block: pa.Table) -> pa.Table:
        """Compute the document frequency of each cell within the block."""
        _, ngrams = self._grams(block)
        cells, counts = np.unique(self._cells(ngrams), return_counts=True)
        return _pack_counts(
            np.full(len(cells), block["block"][0].as_py()), cells, counts
        )

    def order_block(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        """Build the block's ordered n-gram sets from the corpus-wide counts of its shared cells."""
        ngram_sets, ngrams = self._grams(block)
        _, cells, counts = _unpack_counts(totals)
        cell_indices = (
            pc.index_in(self._cells(ngrams), pa.array(cells)).fill_null(-1).to_numpy()
        )
        ranked_ngrams = (
            np.log2(np.append(counts, 1)).astype(np.int64)[cell_indices] << HASH_BITS
            | ngrams
        )
        texts = _get_block_texts(block).cast(pa.binary()).to_pylist()
        sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
        columns = [
            [hashlib.sha256(text).digest()[:_KEY_BYTES] for text in texts],
            [xxhash.xxh3_128_digest(ngram_set) for ngram_set in ngram_sets],
            sizes,
            [
                self._shared(ranked_ngrams[start:end])
                for start, end in pairwise(lengths_to_offsets(sizes))
            ],
        ]
        return pa.table(columns, schema=_SETS_SCHEMA)

    def _grams(self, block: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        ngram_sets = list(ngram_hashes(_get_block_texts(block), self.n))
        return ngram_sets, np.concatenate(ngram_sets)

    def _cells(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams >> 32) % self.n_buckets << 32 | ngrams & 0xFFFFFFFF

    def _shared(self, ranked_ngrams: np.ndarray) -> np.ndarray | None:
        shared = ranked_ngrams[ranked_ngrams >= 1 << HASH_BITS]
        meets_threshold = len(shared) and len(shared) >= self.threshold * len(
            ranked_ngrams
        )
        return np.sort(shared) if meets_threshold else None


def _get_block_texts(block: pa.Table) -> pa.Array:
    return block["texts"].combine_chunks().flatten()


def _aggregate_shared_counts(bucket: pa.Table) -> pa.Table:
    """Return the corpus-wide counts of each block's cells, keeping only counts greater than 1."""
    blocks, cells, counts = _unpack_counts(bucket)
    cell_indices = pa.array(cells).dictionary_encode().indices.to_numpy()
    totals = np.bincount(cell_indices, counts)[cell_indices]
    return _pack_counts(blocks[totals > 1], cells[totals > 1], totals[totals > 1])


def _pack_counts(blocks: np.ndarray, cells: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack consecutive entries with the same block and bucket into one row."""
    buckets = cells >> 32
    starts = np.flatnonzero(np.diff(blocks, prepend=-1) | np.diff(buckets, prepend=-1))
    offsets = pa.py_buffer(np.append(starts, len(cells)).astype(np.int32) * 4)

    def pack_runs(values: np.ndarray) -> pa.Array:
        buffers = [None, offsets, pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    payload = pack_runs(cells.astype(np.uint32)), pack_runs(counts.astype(np.float32))
    return pa.table([blocks[starts], buckets[starts], *payload], schema=_COUNTS_SCHEMA)


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low_bits, offsets = flatten_to_bytes(table["cells"].combine_chunks())
    counts, _ = flatten_to_bytes(table["counts"].combine_chunks())
    lengths = np.diff(offsets) // 4
    blocks, buckets = (
        np.repeat(table[name].to_numpy(), lengths) for name in ("block", "bucket")
    )
    return blocks, buckets << 32 | low_bits.view(np.uint32), counts.view(np.float32)
