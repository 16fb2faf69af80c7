"""Cluster near-duplicate documents with an exact Jaccard self-join on word n-grams.

Identical sets are deduplicated first, so they add no join cost. Sets that could have a match are
sorted in the global order of :mod:`innpick.llm.ngram_sets` and looked up in the prefix trees of
:mod:`innpick.llm.set_pages`.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.llm.components import connected_components
from innpick.llm.ngram_sets import BLOCK_BYTES, build_ordered_ngram_sets, text_key
from innpick.llm.rows import (
    ROW_KEY,
    extract_doc_id,
    filter_kept_rows,
    row_key,
    replicate_rows,
)
from innpick.llm.set_pages import SetPages
from innpick.operators.grouping import join_group_stats, compute_group_stats
from innpick.session import checkpointed


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``n``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``block_bytes`` and ``page_tokens`` control task size and do not affect results. A task needs
    about twenty times ``block_bytes`` of memory; larger blocks pack the counts into fewer rows.
    """

    n: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    page_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def classes(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return one row per document with its cluster, a connected component of the match graph.

        Returns ``doc_id``, ``n_shingles`` (its set size), ``component_id`` (the smallest id in the
        cluster, nulls last), ``n_links``, ``kept`` (true for one row per cluster, which has that
        id) and the row key. Words are split on whitespace, and ASCII letters are lowercased.
        ``count_links=False`` omits ``n_links`` and finds the same clusters with much less work
        when near-duplicate groups are large.

        A text of fewer than ``n`` words is one shingle. A null or blank text has none and forms a
        singleton cluster. Identical rows match like any other duplicates. Other columns are ignored.
        """
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        keyed = docs.select(
            row_key(), text_key(text), F.octet_length(text).alias("n_bytes")
        )
        distinct_rows = checkpointed(
            keyed.groupBy(*keyed.columns).agg(F.count("*").alias("n_rows"))
        )
        n_blocks = (
            distinct_rows.agg(F.sum("n_bytes")).first()[0] or 0
        ) // self.block_bytes + 1
        texts = docs.select(text.alias("text"))
        ngram_sets = checkpointed(
            build_ordered_ngram_sets(texts, self.n, self._threshold, n_blocks)
        )
        members = checkpointed(_map_rows_to_sets(distinct_rows, ngram_sets))
        aggregations = {"first": f"min({ROW_KEY})", "copies": "sum(n_rows)"}
        distinct_sets = compute_group_stats(members, ["set_key"], aggregations)
        pages = SetPages(
            ngram_sets.dropna(subset="shared"),
            distinct_sets,
            self._threshold,
            self.page_tokens,
        )
        clustered_sets = distinct_sets.join(
            _cluster_sets(pages, count_links), "first", "left"
        )
        clustered_docs = replicate_rows(
            join_group_stats(members, clustered_sets, ["set_key"], ROW_KEY), members
        )
        is_blank = F.col("size") == 0
        root = F.when(is_blank, F.col(ROW_KEY)).otherwise(F.coalesce("root", "first"))
        n_links = F.expr("IF(size = 0, 0, copies - 1 + coalesce(degree, 0)) AS n_links")
        return clustered_docs.select(
            extract_doc_id(),
            F.col("size").alias("n_shingles"),
            root["doc_id"].alias("component_id"),
            *([n_links] if count_links else []),
            (is_blank | (root == F.col(ROW_KEY)) & (F.col("repeat_no") == 0)).alias(
                "kept"
            ),
            ROW_KEY,
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Return the row that :meth:`classes` keeps from each cluster, with all its columns."""
        return filter_kept_rows(docs, self.classes(docs, count_links=False))


def _map_rows_to_sets(distinct_rows: DataFrame, ngram_sets: DataFrame) -> DataFrame:
    """Look up the key and size of each distinct row's n-gram set."""
    text_sets = compute_group_stats(distinct_rows, ["text_key"], {}).join(
        ngram_sets.drop("shared"), "text_key"
    )
    joined = join_group_stats(distinct_rows, text_sets, ["text_key"], ROW_KEY)
    return joined.select(ROW_KEY, "n_rows", "set_key", "size")


def _cluster_sets(pages: SetPages, count_links: bool) -> DataFrame:
    """Return the cluster ``root`` and optional link count ``degree`` by each set's ``first`` row."""
    if not count_links:
        return pages.components().withColumnRenamed("node", "first")
    edges = pages.all_links()
    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("degree")
    )
    roots = connected_components(edges)
    return degrees.join(roots, "node", "left").withColumnRenamed("node", "first")
