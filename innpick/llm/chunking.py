"""SQL expressions that group text segments, such as lines, into chunks.

A span is a struct of 0-based ``start`` (inclusive) and ``end`` (exclusive) indices. Every
expression runs in time linear in the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return F.transform(F.array(value), body)[0]


def index_range(start: Column, end: Column, step: int = 1) -> Column:
    """Return an array column equivalent to Python's ``range(start, end, step)``."""
    empty_array = F.array().cast("array<int>")
    return F.when(start < end, F.sequence(start, end - 1, F.lit(step))).otherwise(
        empty_array
    )


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def spans_from_boundaries(
    boundaries: Column, n_segments: Column, max_segments: int
) -> Column:
    """Split at the ascending interior ``boundaries``, subdividing spans over ``max_segments``."""

    def split_span(start: Column, end: Column) -> Column:
        starts = index_range(start, end, max_segments)
        return F.transform(starts, lambda i: span(i, F.least(i + max_segments, end)))

    def build_spans(split_points: Column) -> Column:
        starts = F.array_prepend(split_points, 0)
        ends = F.array_append(split_points, n_segments)
        return F.flatten(F.zip_with(starts, ends, split_span))

    return let(boundaries, build_spans)


def slice_by_span(segments: Column, bounds: Column) -> Column:
    """Return the segments in a span. Spark's ``slice`` would copy the whole array for each span."""
    return F.transform(
        index_range(bounds["start"], bounds["end"]), lambda i: segments[i]
    )


def exclude_spans(segments: Column, spans: Column) -> Column:
    """Return the segments not covered by ``spans``, which must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(segments))
    return F.flatten(
        F.zip_with(starts, ends, lambda a, b: slice_by_span(segments, span(a, b)))
    )
