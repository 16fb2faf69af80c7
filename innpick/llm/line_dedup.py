"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk starts at each strict local
minimum. A boundary therefore depends on only four lines, so a shared passage is split the same way
regardless of what precedes it. Boundaries are never adjacent, and chunks average three lines. A
single common line, such as a heading, is not removed.

Chunks can miss the ends of a shared passage, or a short passage entirely. Passages (runs with more
than ``SHORT_RUN_WORDS`` words across two or more lines) are therefore also compared using sliding
windows of that minimum length, extended to whole lines. Windows cover a passage from its first word
to its last and are identical in every copy.

Candidates are found by hashing chunks and line pairs. Only candidates are then shuffled with their
bytes and compared exactly, so hash collisions never cause a removal. Full texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.llm.chunking import (
    let,
    slice_by_span,
    exclude_spans,
    index_range,
    span,
    spans_from_boundaries,
)
from innpick.llm.rows import (
    ROW_KEY,
    extract_doc_id,
    row_key,
    count_rows_per_id,
    replicate_rows,
)
from innpick.llm.words import WORD_PATTERN
from innpick.operators.grouping import GROUP_ROWS, join_group_stats, compute_group_stats
from innpick.session import checkpointed

# Only reached when the rolling hash is constant, e.g. in a run of identical lines.
MAX_CHUNK_LINES = 16

# In a duplicate run of at most this many words, only complete chunks are removed.
SHORT_RUN_WORDS = 50

# Overlapping windows can total many times the text size, so materialise their bytes in batches.
SPANS_PER_BATCH = 1024


def get_line_chunk_spans(lines: Column) -> Column:
    """Return the spans of chunks in which at least two lines contain a word."""

    def compute_rolling_hashes(hashes: Column) -> Column:
        def combine_with_previous(current: Column, i: Column) -> Column:
            previous = F.coalesce(F.get(hashes, i - 1), F.lit(0))
            return current.bitwiseXOR(F.shiftleft(previous, 1))

        return F.transform(hashes, combine_with_previous)

    def find_local_minima(values: Column) -> Column:
        indices = index_range(F.lit(2), F.size(values) - 1)
        return F.filter(
            indices, lambda i: values[i] < F.least(values[i - 1], values[i + 1])
        )

    def is_multi_line(chunk: Column) -> Column:
        return (
            F.size(
                F.filter(slice_by_span(lines, chunk), lambda x: x.rlike(WORD_PATTERN))
            )
            > 1
        )

    boundaries = let(
        let(F.transform(lines, lambda line: F.xxhash64(line)), compute_rolling_hashes),
        find_local_minima,
    )
    return F.filter(
        spans_from_boundaries(boundaries, F.size(lines), MAX_CHUNK_LINES), is_multi_line
    )


def remove_duplicate_chunks(
    docs: DataFrame,
    keep_first: bool = True,
    chunk_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Remove chunks and passages that are duplicated within or across documents.

    If ``keep_first`` is set, the first occurrence (ordered by ``doc_id``, nulls last, then by line)
    and any occurrence overlapping it are kept, except for parts that also occur earlier.
    Returns ``doc_id``, the remaining ``text``, ``removed`` (zero-based spans of the removed lines),
    ``n_lines``, ``n_removed_lines`` and ``n_repeated_chunks`` (including first occurrences).
    ``chunk_hash`` affects only performance, not the result.

    Null text stays null and has no lines; empty text stays empty. A duplicate row counts as a later
    occurrence of all its chunks and passages. Other columns are ignored.
    """
    lines = F.split(F.col("text").cast("string"), "\n")
    candidates = _find_candidate_spans(
        docs.select(row_key(), lines.alias("lines")), chunk_hash
    )
    texts = docs.groupBy(row_key()).agg(
        F.first("text").alias("text"), F.count("*").alias("n_rows")
    )
    with_candidates = texts.join(candidates, ROW_KEY, "left")
    with_occurrences = with_candidates.join(
        _find_first_occurrences(with_candidates, lines), ROW_KEY, "left"
    )
    replicated = replicate_rows(with_occurrences, count_rows_per_id(docs))

    def subtract_spans(spans: Column, excluded: Column) -> Column:
        empty = F.array().cast("array<bigint>")
        return F.array_except(F.coalesce(spans, empty), F.coalesce(excluded, empty))

    is_first_row = F.lit(keep_first) & (F.col("repeat_no") == 0)
    retained_spans = F.when(is_first_row, F.col("firsts")).otherwise(F.col("singles"))
    with_removals = replicated.select(
        extract_doc_id(),
        lines.alias("lines"),
        _merge_overlapping_spans(
            subtract_spans(let(lines, _get_comparison_spans), retained_spans)
        ).alias("removed"),
        F.size(subtract_spans(F.col("chunks"), F.col("singles"))).alias(
            "n_repeated_chunks"
        ),
    )
    remaining_text = F.array_join(exclude_spans(F.col("lines"), F.col("removed")), "\n")
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, x: acc + x["end"] - x["start"]
    )
    return with_removals.select(
        "doc_id",
        F.when(F.isnotnull("lines"), remaining_text).alias("text"),
        "removed",
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        n_removed.alias("n_removed_lines"),
        "n_repeated_chunks",
    )


def _pack_span(line_span: Column, is_chunk: bool = False) -> Column:
    """Pack a span and its chunk flag into a single bigint that sorts by start position.

    Spark's ``array_except`` uses a hash set for numbers but pairwise comparison for structs.
    """
    start = line_span["start"].cast("bigint")
    end = line_span["end"].cast("bigint")
    return F.shiftleft(start, 32) + F.shiftleft(end, 1) + int(is_chunk)


def _unpack_span(packed: Column) -> Column:
    start = F.shiftright(packed, 32)
    end = F.shiftright(packed % (1 << 32), 1)
    return span(start.cast("int"), end.cast("int"))


def _is_chunk(packed: Column) -> Column:
    return packed % 2 == 1


def _merge_overlapping_spans(packed: Column) -> Column:
    """Merge spans that share a line and return sorted, disjoint spans."""

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda x, i: x >= F.coalesce(F.get(ends, i - 1), x)
        )
        merged_ends = F.filter(
            ends, lambda x, i: x <= F.coalesce(F.get(starts, i + 1), x)
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def sort_bounds(spans: Column) -> Column:
        return F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))

    return let(let(F.transform(packed, _unpack_span), sort_bounds), merge_bounds)


def _get_line_pair_spans(lines: Column) -> Column:
    """Return packed spans from each line that contains a word through the next such line."""

    def build_pairs(word_lines: Column) -> Column:
        indices = index_range(F.lit(1), F.size(word_lines))
        return F.transform(
            indices, lambda i: _pack_span(span(word_lines[i - 1], word_lines[i] + 1))
        )

    line_nos = index_range(F.lit(0), F.size(lines))
    return let(F.filter(line_nos, lambda i: lines[i].rlike(WORD_PATTERN)), build_pairs)


def _get_window_spans(lines: Column, run: Column) -> Column:
    """Return the packed spans of the sliding windows within a run of lines.

    Each line's word count is capped at the window size minus one, so every window covers at least
    two lines.
    """

    def repeat_per_word(line_no: Column) -> Column:
        n_words = F.regexp_count(lines[line_no], F.lit(WORD_PATTERN))
        return F.array_repeat(line_no, F.least(n_words, F.lit(SHORT_RUN_WORDS)))

    def build_windows(word_to_line: Column) -> Column:
        def pack_window(i: Column) -> Column:
            return _pack_span(
                span(word_to_line[i], word_to_line[i + SHORT_RUN_WORDS] + 1)
            )

        return F.transform(
            index_range(F.lit(0), F.size(word_to_line) - SHORT_RUN_WORDS), pack_window
        )

    line_nos = index_range(run["start"], run["end"])
    return F.array_distinct(
        let(F.flatten(F.transform(line_nos, repeat_per_word)), build_windows)
    )


def _get_comparison_spans(lines: Column) -> Column:
    """Return packed spans to compare: candidate ``chunks`` and windows over candidate ``pairs``."""
    windows = F.transform(
        _merge_overlapping_spans(F.col("pairs")),
        lambda run: _get_window_spans(lines, run),
    )
    return F.concat("chunks", F.flatten(windows))


def _find_candidate_spans(
    split_docs: DataFrame, chunk_hash: Callable[[Column], Column]
) -> DataFrame:
    """Return, per document, the packed spans of ``chunks`` and ``pairs`` with a duplicate hash."""

    def build_hashed_spans(lines: Column) -> Column:
        def hash_span(packed: Column) -> Column:
            content = F.array_join(
                let(_unpack_span(packed), lambda x: slice_by_span(lines, x)), "\n"
            )
            return F.xxhash64(chunk_hash(content), _is_chunk(packed))

        def with_hashes(spans: Column) -> Column:
            return F.struct(
                spans.alias("span"), F.transform(spans, hash_span).alias("hash")
            )

        chunks = F.transform(
            get_line_chunk_spans(lines), lambda x: _pack_span(x, is_chunk=True)
        )
        return let(F.concat(chunks, _get_line_pair_spans(lines)), with_hashes)

    hashed_docs = checkpointed(
        split_docs.select(
            ROW_KEY, F.inline(F.array(let(F.col("lines"), build_hashed_spans)))
        )
    )
    span_hashes = hashed_docs.select(ROW_KEY, F.inline(F.arrays_zip("span", "hash")))
    duplicate_hashes = compute_group_stats(span_hashes, ["hash"], {}).filter(
        F.col(GROUP_ROWS) > 1
    )
    candidates = join_group_stats(
        span_hashes, duplicate_hashes, ["hash"], ROW_KEY
    ).filter(F.col(GROUP_ROWS) > 1)
    packed = F.col("span")
    return candidates.groupBy(ROW_KEY).agg(
        F.collect_set(F.when(_is_chunk(packed), packed)).alias("chunks"),
        F.collect_set(F.when(~_is_chunk(packed), packed)).alias("pairs"),
    )


def _explode_span_bytes(docs: DataFrame, lines: Column) -> DataFrame:
    """Return one row per candidate chunk or window, with its packed ``span`` and its ``bytes``."""

    def build_batches(doc_lines: Column) -> Column:
        def build_batch(spans: Column) -> Column:
            start = _unpack_span(spans[0])["start"]
            end = F.array_max(F.transform(spans, _unpack_span)["end"])
            batch_lines = slice_by_span(doc_lines, span(start, end))
            return F.struct(
                spans.alias("spans"), start.alias("offset"), batch_lines.alias("lines")
            )

        def split_into_batches(spans: Column) -> Column:
            batch_bounds = spans_from_boundaries(
                F.array().cast("array<int>"), F.size(spans), SPANS_PER_BATCH
            )
            return F.transform(
                batch_bounds,
                lambda bounds: let(slice_by_span(spans, bounds), build_batch),
            )

        return let(F.sort_array(_get_comparison_spans(doc_lines)), split_into_batches)

    def with_bytes(packed: Column) -> Column:
        relative_span = span(
            *(_unpack_span(packed)[x] - F.col("offset") for x in ("start", "end"))
        )
        content = F.array_join(slice_by_span(F.col("lines"), relative_span), "\n")
        return F.struct(packed.alias("span"), content.alias("bytes"))

    candidate_docs = docs.filter(F.isnotnull("chunks"))
    batches = candidate_docs.select(
        ROW_KEY, "n_rows", F.inline(let(lines, build_batches))
    )
    return batches.select(ROW_KEY, "n_rows", F.inline(F.transform("spans", with_bytes)))


def _find_first_occurrences(docs: DataFrame, lines: Column) -> DataFrame:
    """Return each document's first-occurrence and unique spans.

    ``firsts`` holds spans that overlap the first occurrence of the same bytes, and ``singles``
    holds spans whose bytes occur only once.
    """

    def filter_overlapping_first(spans: Column) -> Column:
        first_end = _unpack_span(F.array_min(spans))["end"]
        return let(
            first_end,
            lambda end: F.filter(spans, lambda x: _unpack_span(x)["start"] < end),
        )

    by_document = (
        _explode_span_bytes(docs, lines)
        .groupBy(ROW_KEY, "bytes", _is_chunk(F.col("span")).alias("is_chunk"))
        .agg(F.collect_list("span").alias("spans"), F.sum("n_rows").alias("n"))
        .withColumn("spans", filter_overlapping_first(F.col("spans")))
    )
    by_bytes = by_document.groupBy("bytes", "is_chunk").agg(
        F.min(F.struct(ROW_KEY, "spans")).alias("first"), F.sum("n").alias("n")
    )
    return (
        by_bytes.select(f"first.{ROW_KEY}", "n", F.explode("first.spans").alias("span"))
        .groupBy(ROW_KEY)
        .agg(
            F.collect_list("span").alias("firsts"),
            F.collect_list(F.when(F.col("n") == 1, F.col("span"))).alias("singles"),
        )
    )
