"""SentencePiece encoding and decoding, with very large documents distributed across tasks.

Text is split into fixed-length chunks, mid-word if necessary. Each chunk yields a transfer matrix
between the states at its two boundaries (:mod:`innpick.llm.piece_vocabulary`). A scan over a
document's matrices in the max-plus semiring (:mod:`innpick.llm.max_plus`) resolves the state at
every boundary, after which each chunk is segmented independently. A single-chunk text has no
internal boundaries, so it is encoded within its partition without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.llm.max_plus import decode_best_path
from innpick.llm.piece_vocabulary import PieceVocabulary
from innpick.llm.rows import (
    ROW_KEY,
    extract_doc_id,
    row_key,
    count_rows_per_id,
    replicate_rows,
)
from innpick.llm.words import (
    map_texts,
    configure_arrow_batch_size,
    batch_by_bytes,
    sanitise_utf8,
)
from innpick.operators.grouping import broadcast_if_small
from innpick.sources.tables import staged

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_CHUNK_ARROW_TYPE = pa.struct(
    {"before": pa.string(), "chunk": pa.string(), "after": pa.string()}
)
_CHUNKS_TYPE = "array<struct<before: string, chunk: string, after: string>>"
_MATRIX_ARROW_TYPE = pa.struct(
    {"back": pa.list_(pa.int32()), "scores": pa.list_(pa.float64())}
)
_MATRIX_TYPE = "back array<int>, scores array<double>"
_ENCODED_TYPE = "doc_id bigint, token_ids array<int>, round_trip boolean"


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A tokenizer for a serialised model with byte fallback. ``chunk_chars`` never affects ids."""

    model: bytes = field(repr=False)
    chunk_chars: int = 16_384

    def __post_init__(self) -> None:
        if self.chunk_chars < 2 * self._vocabulary.longest_piece:
            raise ValueError(
                "a chunk must be at least twice as long as the longest piece"
            )

    @classmethod
    def load(cls, path: str | None = None, **settings: int) -> SentencePieceTokenizer:
        """Load a local model file, by default from the ``TOKENIZER_DIR`` directory."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        with open(path, "rb") as file:
            return cls(file.read(), **settings)

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``n_chunks`` for every document.

        Token ids match the model's encoding of the full text, without BOS or EOS tokens. With
        ``verify``, the ids are also decoded and ``round_trip`` flags whether they match the text.

        Null text yields null ids and empty text an empty array; both have 0 tokens and pass the
        round-trip check. Duplicate rows are preserved. Other columns are ignored.
        """
        configure_arrow_batch_size(docs.sparkSession)
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitise_utf8(F.col("text")).alias("text")
        )
        is_long = F.coalesce(F.octet_length("text") > self.chunk_chars, F.lit(False))
        short_docs = self._in_place(texts.filter(~is_long), verify).withColumn(
            "n_chunks", F.lit(1)
        )
        long_docs = replicate_rows(
            self._by_scan(texts.filter(is_long)), count_rows_per_id(docs)
        )
        return short_docs.union(long_docs.select(short_docs.columns)).selectExpr(
            "doc_id",
            "token_ids",
            "bigint(coalesce(array_size(token_ids), 0)) AS n_tokens",
            "n_chunks",
            *(["round_trip"] if verify else []),
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to text, returning null for null input.

        The result is the original text after model normalisation. As in every SentencePiece model,
        a literal U+2581 decodes to a space. Control ids produce no output, out-of-vocabulary ids
        decode to the model's unknown marker, and invalid UTF-8 bytes become U+FFFD.
        """
        vocabulary = self._vocabulary

        def decode_ids(ids: pa.Array) -> pa.Array:
            batches = batch_by_bytes(
                ids, 4 * pc.list_value_length(ids).fill_null(0).to_numpy()
            )
            return pa.concat_arrays([vocabulary.spell(batch) for batch in batches])

        return F.arrow_udf(decode_ids, "string")(token_ids)

    @cached_property
    def _vocabulary(self) -> PieceVocabulary:
        return PieceVocabulary(self.model)

    def _in_place(self, texts: DataFrame, verify: bool) -> DataFrame:
        """Encode without a shuffle, streaming sub-batches because ids use more memory than text."""
        vocabulary = self._vocabulary

        def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            text = batch["text"]
            normalised = map(vocabulary.normalise, text.fill_null("").to_pylist())
            ids = vocabulary.segment(pa.array(normalised, pa.string()))
            ids = pc.if_else(text.is_valid(), ids, None)
            round_trip = (
                pc.equal(vocabulary.spell(ids), text)
                if verify
                else pa.nulls(len(batch), "bool")
            )
            columns = [batch["doc_id"], ids, round_trip.fill_null(True)]
            return pa.record_batch(columns, ["doc_id", "token_ids", "round_trip"])

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
                yield from map(encode_batch, batch_by_bytes(batch, n_bytes))

        return texts.mapInArrow(encode_partition, _ENCODED_TYPE)

    def _by_scan(self, texts: DataFrame) -> DataFrame:
        """Encode each distinct row in chunks, returning its occurrence count in ``n_rows``."""
        chunk_key = [ROW_KEY, "chunk_no"]
        exploded = texts.select(
            row_key(), F.posexplode(self._chunks()).alias("chunk_no", "window")
        )
        # One shuffle, reused by both passes, distributes the chunks and deduplicates rows.
        deduplicated = exploded.groupBy(*chunk_key).agg(
            F.first("window").alias("window"), F.count("*").alias("n")
        )
        chunks = staged(deduplicated)
        matrices = chunks.select(
            *chunk_key, self._matrix(F.col("window")).alias("matrix")
        )
        overlaps = F.arrow_udf(_compute_boundary_overlaps, "array<array<int>>")(
            "matrix"
        )
        doc_matrices = matrices.groupBy(ROW_KEY).agg(_collect_in_chunk_order("matrix"))
        states = staged(
            doc_matrices.select(
                ROW_KEY, F.posexplode(overlaps).alias("chunk_no", "back")
            )
        )
        aligned_text = F.expr(
            "right(window.before, back[0]) || left(window.chunk, length(window.chunk) - back[1])"
        )
        ids = map_texts(self._vocabulary.segment, "array<int>", aligned_text)
        chunks_with_states = chunks.join(
            broadcast_if_small(states, states.count()), chunk_key
        )
        chunk_tokens = chunks_with_states.select(*chunk_key, "n", ids.alias("ids"))
        doc_tokens = chunk_tokens.groupBy(ROW_KEY).agg(
            _collect_in_chunk_order("ids"), F.max("n").alias("n_rows")
        )
        encoded = doc_tokens.select(
            "*", extract_doc_id(), F.flatten("ids").alias("token_ids")
        )
        decoded = encoded.withColumn("text", self.decode(F.col("token_ids")))
        key_matches = row_key() == F.col(ROW_KEY)
        return decoded.withColumns(
            {"n_chunks": F.size("ids"), "round_trip": key_matches}
        )

    def _chunks(self) -> Column:
        vocabulary = self._vocabulary
        chunk_size = self.chunk_chars
        overlap = vocabulary.longest_piece

        def build_windows(text: str) -> list[tuple[str, str, str]]:
            return [
                (
                    text[max(start - overlap, 0) : start],
                    text[start:end],
                    text[end : end + overlap],
                )
                for start, end in pairwise(
                    range(0, max(len(text), 1) + chunk_size, chunk_size)
                )
            ]

        def split_texts(texts: pa.Array) -> pa.Array:
            normalised = map(vocabulary.normalise, texts.to_pylist())
            return pa.array(map(build_windows, normalised), pa.list_(_CHUNK_ARROW_TYPE))

        return map_texts(split_texts, _CHUNKS_TYPE, F.col("text"))

    def _matrix(self, window: Column) -> Column:
        vocabulary = self._vocabulary

        def compute_transfer_matrices(windows: pa.Array) -> pa.Array:
            # A long run of one character is expensive (many states, no words to skip), but its
            # chunks are identical, so cache the matrices.
            get_matrix = lru_cache(16)(vocabulary.transfer_matrix)
            results = (get_matrix(**window.as_py()) for window in windows)
            return pa.array(
                [(offsets, matrix.ravel()) for offsets, matrix in results],
                _MATRIX_ARROW_TYPE,
            )

        return F.arrow_udf(compute_transfer_matrices, _MATRIX_TYPE)(window)


def _collect_in_chunk_order(col_name: str) -> Column:
    """Collect a document's per-chunk values into an array ordered by ``chunk_no``."""
    return F.sort_array(F.collect_list(F.struct("chunk_no", col_name)))[col_name].alias(
        col_name
    )


def _compute_boundary_overlaps(documents: pa.Array) -> pa.Array:
    """Compute how far the best path's tokens extend back across each chunk's two boundaries."""

    def scan_chunks(chunks: pa.StructArray) -> list[tuple[int, int]]:
        lookbacks = chunks.field("back").to_pylist()
        scores = (x.values.to_numpy() for x in chunks.field("scores"))
        states = decode_best_path(
            [x.reshape(len(offsets), -1) for offsets, x in zip(lookbacks, scores)]
        )
        return list(
            pairwise(
                [*(offsets[state] for offsets, state in zip(lookbacks, states)), 0]
            )
        )

    return pa.array(
        [scan_chunks(doc.values) for doc in documents], pa.list_(pa.list_(pa.int32()))
    )
