"""Find exact duplicate documents, ignoring whitespace, by comparing chunk signatures.

Each text is split using content-defined chunking. Its signature (the ``recipe`` column) is the
ordered list of chunk identifiers, and two texts are equal if and only if their signatures are. A
chunk is identified by its hash after checking the corpus for hash collisions; the rare chunk with
a colliding hash is identified by its bytes as well.

The collision check shuffles each distinct chunk of a partition once. Later steps shuffle only
signatures, about 1% of the size of the text. All steps use built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.llm.chunking import let, slice_by_span, index_range, spans_from_boundaries
from innpick.llm.rows import (
    ROW_KEY,
    extract_doc_id,
    filter_kept_rows,
    row_key,
    replicate_rows,
)
from innpick.llm.words import WHITESPACE
from innpick.operators.grouping import (
    join_group_stats,
    broadcast_if_small,
    compute_group_stats,
)
from innpick.session import checkpointed

# A segment extends to the next full stop, up to a maximum of 1,024 characters.
PIECE_PATTERN = r"(?s).[^.。]{0,1023}+"
MEAN_CHUNK_PIECES = 32
MAX_CHUNK_PIECES = 256


def remove_whitespace(text: Column) -> Column:
    """Remove all whitespace for comparison, treating null as an empty string."""
    non_null_text = F.coalesce(text.cast("string"), F.lit(""))
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, non_null_text
    )


def split_content_defined_chunks(text: Column) -> Column:
    """Split text into chunks of whole segments, choosing boundaries by each segment's hash."""

    def build_chunks(segments: Column) -> Column:
        candidates = index_range(F.lit(1), F.size(segments))
        boundaries = F.filter(
            candidates, lambda i: F.xxhash64(segments[i]) % MEAN_CHUNK_PIECES == 0
        )
        spans = spans_from_boundaries(boundaries, F.size(segments), MAX_CHUNK_PIECES)
        return F.transform(
            spans, lambda span: F.array_join(slice_by_span(segments, span), "")
        )

    return let(F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0), build_chunks)


def find_exact_duplicates(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Return one row per document, identifying the row to keep from its duplicate group.

    The kept row has the most code points in its original text, with ties broken by the smallest
    ``doc_id`` (nulls last). Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without whitespace), ``n_chunks`` and the row key. ``chunk_hash``
    affects only performance, not the result.

    Null, empty and blank texts form one group. Identical rows are all counted, and at most one of
    them is kept. Other columns are ignored.
    """
    signatures = checkpointed(_build_chunk_signatures(docs, chunk_hash))
    aggregations = {
        "group_size": "sum(n_rows)",
        "keeper": f"min(struct(-n_chars, {ROW_KEY})).{ROW_KEY}",
    }
    groups = compute_group_stats(signatures, ["recipe"], aggregations)
    return replicate_rows(
        join_group_stats(signatures, groups, ["recipe"], ROW_KEY), signatures
    ).select(
        extract_doc_id(),
        extract_doc_id("keeper").alias("keep_id"),
        "group_size",
        ((F.col(ROW_KEY) == F.col("keeper")) & (F.col("repeat_no") == 0)).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
        ROW_KEY,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def _build_chunk_signatures(
    docs: DataFrame, chunk_hash: Callable[[Column], Column]
) -> DataFrame:
    """Compute the chunk signature and occurrence count (``n_rows``) of each distinct row."""
    text = F.col("text")
    metadata_cols = [ROW_KEY, "n_chars", "text_sha256"]
    chunks = (
        docs.select(
            row_key(),
            F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
            remove_whitespace(text).alias("text"),
        )
        .withColumn("text_sha256", F.sha2(text, 256))
        .select(
            *metadata_cols,
            F.posexplode_outer(split_content_defined_chunks(text)).alias(
                "position", "chunk"
            ),
        )
        .withColumn("hash", chunk_hash(F.col("chunk")))
    )
    chunks_per_hash = chunks.select("hash", "chunk").distinct().groupBy("hash").count()
    collisions = checkpointed(
        chunks_per_hash.filter("count > 1").selectExpr("hash", "true AS disputed")
    )
    flagged_chunks = chunks.join(
        broadcast_if_small(collisions, collisions.count()), "hash", "left"
    )
    entry = F.struct(
        "position", "hash", F.when(F.col("disputed"), F.col("chunk")).alias("bytes")
    )
    entries = F.sort_array(F.collect_set(F.when(F.isnotnull("position"), entry)))
    return flagged_chunks.groupBy(*metadata_cols).agg(
        F.transform(entries, lambda x: x.dropFields("position")).alias("recipe"),
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
    )
