"""Set similarity self-join over size-bounded pages, each indexed as a :class:`PrefixTree`.

Sorting by min-hash co-locates most near-duplicates on one page; this reduces shuffle volume and
does not affect results. Similar ordered sets must share a token in their prefixes, so an inverted
index of prefix tokens gives the other pages each set must probe. Each task searches one page for a
bounded number of probe sets, and returns a spanning forest and per-set match counts instead of all
matching pairs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from innpick.llm.components import connected_components
from innpick.llm.ngram_sets import HASH_BITS
from innpick.llm.prefix_tree import PrefixTree, SetFamily
from innpick.operators.grouping import GROUP_ROWS, join_group_stats, compute_group_stats
from innpick.operators.running_totals import with_running_total
from innpick.session import checkpointed

# Minimum number of tokens that a set counts for when filling a page.
MIN_SET_TOKENS = 512
# Approximate cap on a task's probe tokens, as a multiple of the page capacity.
PROBES_PER_PAGE = 2

_SET_COLUMNS = ("set_key", "size", "first", "copies")
_SIZE_FILTER = "least_size <= reach AND size <= most_reach"
_ROW_KEY_TYPE = pa.struct(
    {"no_id": pa.bool_(), "doc_id": pa.int64(), "content": pa.int64()}
)
_EDGES_SCHEMA = pa.schema(
    {"a": _ROW_KEY_TYPE, "b": _ROW_KEY_TYPE, "n_links": pa.int64()}
)


class SetPages:
    """Distinct candidate sets, partitioned into pages for similarity search.

    ``sets`` has ``set_key``, ``size`` and the ordered tokens ``shared``, and may have duplicates.
    ``owners`` has one row per ``set_key`` with the key of its ``first`` row and its ``copies``.
    """

    def __init__(
        self, sets: DataFrame, owners: DataFrame, threshold: Fraction, page_tokens: int
    ):
        self._threshold = threshold
        self._page_tokens = page_tokens
        self._tokens = sets.select("set_key", "shared").dropDuplicates(["set_key"])
        self._paged = checkpointed(self._dealt(sets, owners))

    def all_links(self) -> DataFrame:
        """Return edges from each matched set ``a`` to a ``b`` in its component, with ``n_links``.

        Each set probes all earlier pages that contain one of its prefix tokens, so every pair is
        compared exactly once. A cluster of distinct near-duplicates costs its size times its page
        count.
        """
        postings = self._postings(self._paged)
        return self._search(
            self._paged,
            _find_candidate_pages(
                postings, _build_inverted_index(postings), "host < page"
            ),
        )

    def components(self) -> DataFrame:
        """Compute :func:`connected_components` of the similarity graph without finding every edge.

        For each prefix token, a set initially probes only the first page containing that token,
        which connects most of each cluster. Any edge that could still merge two components has an
        endpoint outside its token's dominant component, so only those sets probe all pages. The
        cost of a near-duplicate cluster therefore scales with its size, not its edge count.
        """
        postings = self._postings(self._paged)
        with_first_page = join_group_stats(
            postings, _index_first_pages(postings), ["token"], "set_key"
        )
        later_postings = checkpointed(with_first_page.where("host < page"))
        roots = connected_components(
            self._search(self._paged, later_postings.where(_SIZE_FILTER))
        )
        later_postings = later_postings.select(postings.columns)
        probes = checkpointed(
            _find_candidate_pages(
                _exclude_dominant_cluster(later_postings, roots),
                _build_inverted_index(later_postings),
                "host != page",
            )
        )
        if probes.isEmpty():
            return roots
        indexed_sets = self._paged.join(
            probes.selectExpr("host AS page").distinct(), "page"
        )
        return connected_components(
            self._search(indexed_sets, probes).select("a", "b").union(roots)
        )

    @property
    def _least_overlap(self) -> str:
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"(size * {numerator} + {denominator - 1}) DIV {denominator}"

    def _dealt(self, sets: DataFrame, owners: DataFrame) -> DataFrame:
        """Assign each set to a ``page`` and compute the ``prefix`` that any match must overlap."""
        size_class = f"int(ceil(log(4, greatest(size / {MIN_SET_TOKENS}, 1))))"
        signatures = sets.selectExpr(
            "set_key",
            "size",
            f"slice(shared, 1, int(size(shared) - {self._least_overlap} + 1)) AS prefix",
            f"array_min(transform(shared, x -> x % {1 << HASH_BITS})) AS min_hash",
            f"shiftleft({MIN_SET_TOKENS}L, 2 * {size_class}) AS room",
            "1 AS one",
        )
        distinct_sets = signatures.dropDuplicates(["set_key"]).join(owners, "set_key")
        numbered = with_running_total(
            distinct_sets, ["room"], ["min_hash", "set_key"], "one"
        )
        page_index = f"before DIV greatest({self._page_tokens} DIV room, 1)"
        return numbered.selectExpr(
            *_SET_COLUMNS, "prefix", f"struct(room, {page_index} AS place) AS page"
        )

    def _postings(self, paged_sets: DataFrame) -> DataFrame:
        """Explode each set into one row per prefix ``token``.

        ``reach`` is the maximum size of a matching set whose overlap starts at that token, derived
        from the number of remaining tokens (positional filtering).
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        n_remaining = f"size(prefix) - at - 1 + {self._least_overlap}"
        max_match_size = (
            f"({n_remaining}) * {numerator + denominator} DIV {numerator} - size"
        )
        entries = f"inline(transform(prefix, (token, at) -> struct(token, {max_match_size} AS reach)))"
        return paged_sets.selectExpr(*_SET_COLUMNS, "page", entries)

    def _search(self, indexed_sets: DataFrame, probes: DataFrame) -> DataFrame:
        """Find edges within each indexed page, and between each probe and its ``host`` page."""
        task_rows = (
            self._seats(indexed_sets, probes)
            .join(self._tokens, "set_key")
            .drop("set_key")
        )
        threshold = self._threshold
        edges_schema = from_arrow_schema(_EDGES_SCHEMA)
        tasks = task_rows.groupBy("page", "turn")
        return checkpointed(
            tasks.applyInArrow(
                lambda table: _search_page(table, threshold), edges_schema
            )
        )

    def _seats(self, indexed_sets: DataFrame, probes: DataFrame) -> DataFrame:
        """Assign each probe to one batch (``turn``) of its page; replicate indexed sets to all."""
        index_rows = indexed_sets.select(
            *_SET_COLUMNS, "page", F.lit(True).alias("stored")
        )
        probe_rows = probes.select(*_SET_COLUMNS, "host", F.lit(False)).distinct()
        assignments = checkpointed(index_rows.union(probe_rows))
        probe_tokens = f"sum(IF(stored, 0, greatest(size, {MIN_SET_TOKENS})))"
        batches_needed = f"ceil({probe_tokens} / {PROBES_PER_PAGE * self._page_tokens})"
        n_batches = f"greatest(least({batches_needed}, count_if(NOT stored)), 1)"
        page_stats = compute_group_stats(assignments, ["page"], {"n_turns": n_batches})
        batch_ids = "IF(stored, sequence(0, n_turns - 1), array(pmod(xxhash64(set_key), n_turns)))"
        with_stats = join_group_stats(assignments, page_stats, ["page"], "set_key")
        return with_stats.selectExpr(
            *_SET_COLUMNS, "page", "stored", f"explode({batch_ids}) AS turn"
        )


def _build_inverted_index(postings: DataFrame) -> DataFrame:
    """Aggregate the size bounds for matching sets per token and page (renamed to ``host``)."""
    bounds = {"least_size": "min(size)", "most_reach": "max(reach)"}
    return compute_group_stats(
        postings.withColumnRenamed("page", "host"), ["token", "host"], bounds
    )


def _index_first_pages(postings: DataFrame) -> DataFrame:
    """Return each token's first-page :func:`_build_inverted_index` entry and total posting count."""
    aggregates = {
        GROUP_ROWS: f"sum({GROUP_ROWS})",
        "entry": "min(struct(host, least_size, most_reach))",
    }
    return compute_group_stats(
        _build_inverted_index(postings), ["token"], aggregates
    ).select("token", GROUP_ROWS, "entry.*")


def _find_candidate_pages(
    postings: DataFrame, index: DataFrame, page_filter: str
) -> DataFrame:
    """Pair each set with every ``host`` page that passes ``page_filter`` and may hold a match."""
    candidates = postings.join(index, "token").where(
        f"{page_filter} AND {_SIZE_FILTER}"
    )
    return candidates.select(*_SET_COLUMNS, "host").distinct()


def _exclude_dominant_cluster(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """For each token, drop the postings of the component that has the most postings for it."""
    with_roots = postings.join(
        roots.withColumnRenamed("node", "first"), "first", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "first"))
    aggregates = {
        GROUP_ROWS: "sum(count)",
        "usual_root": "max(struct(count, root)).root",
    }
    dominant_roots = compute_group_stats(
        with_roots.groupBy("token", "root").count(), ["token"], aggregates
    )
    with_dominant = join_group_stats(with_roots, dominant_roots, ["token"], "set_key")
    return with_dominant.where("root != usual_root").select(postings.columns)


def _search_page(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Match a batch of probes against a page; the first batch also self-joins the page's sets."""
    sort_keys = [
        (pc.field("first", field.name), "ascending") for field in table["first"].type
    ]
    table = table.sort_by(sort_keys)
    keys = table["first"].combine_chunks()
    shared = table["shared"].combine_chunks()
    is_indexed = table["stored"].to_numpy()
    copies = table["copies"].to_numpy()
    lengths = pc.list_value_length(shared).to_numpy()
    family = SetFamily(shared.flatten().to_numpy(), lengths, table["size"].to_numpy())
    probes = np.flatnonzero(~is_indexed | (table["turn"][0].as_py() == 0))
    roots = np.arange(len(table))
    n_links = np.zeros(len(table), np.int64)
    for probe, matches in PrefixTree(family, np.flatnonzero(is_indexed)).matches(
        probes, threshold
    ):
        matches = matches[~is_indexed[matches] | (matches > probe)]
        n_links[probe] += copies[matches].sum()
        n_links[matches] += copies[probe]
        merge_mask = np.zeros(len(table), bool)
        merge_mask[roots[np.append(matches, probe)]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    linked = np.flatnonzero(n_links)
    return pa.table(
        [keys.take(linked), keys.take(roots[linked]), n_links[linked]],
        schema=_EDGES_SCHEMA,
    )
