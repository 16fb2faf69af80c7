"""Mix sources to target weights by systematic sampling, using only built-in SQL functions.

A document's expected number of copies is its source's target divided by the source's size. Within
each source, the running total of these values, shifted by one random offset, assigns each document
an interval. The document is emitted once per integer in its interval, so its copy count is the
expected value rounded up or down. Because documents are sorted by size, a source deviates from its
target by less than its longest document, whereas independent sampling could deviate by much more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.llm.rows import (
    ROW_KEY,
    extract_doc_id,
    replicate_rows_by_key,
    row_key,
    replicate_rows,
)
from innpick.llm.words import WORD_PATTERN
from innpick.operators.grouping import join_group_stats, compute_group_stats
from innpick.operators.running_totals import with_running_total
from innpick.session import checkpointed

# Expected copies are fixed-point multiples of 1 / UNITS, so sums are exact and order-independent.
UNITS = 10**12

_CONTENT_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class SourceMixture:
    """Sampling targets for each ``source``, measured in words.

    ``weights`` maps source names to weights; unlisted sources are excluded. A sequence of weights
    is instead assigned round-robin to the sources in code point order, nulls last. A budget of
    ``total_share`` times the corpus size is allocated by weight. Each source is capped at
    ``max_repeats`` times its own size, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and none of its amounts may be negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with the number of ``copies`` to include in the mixture.

        Returns ``doc_id``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (size
        times copies), ``copies``, ``source`` and the row key. The result depends only on the rows
        and the seed; a hash breaks ties between documents of equal size.

        Null or blank text has size 0, and nothing is sampled from a source of size 0. Null is
        treated as a regular source. Duplicate rows are sampled individually. Other columns are
        ignored.
        """
        doc_sizes = checkpointed(_compute_doc_sizes(docs))
        sources = compute_group_stats(
            doc_sizes, ["source_key"], {"source_size": "sum(size * n_rows)"}
        )
        targets = self._with_targets(checkpointed(self._with_weights(sources)))
        intervals = self._laid_out(
            join_group_stats(doc_sizes, targets, ["source_key"], ROW_KEY)
        )
        sampled = replicate_rows(intervals, doc_sizes).withColumn(
            "copies", self._whole_numbers_crossed()
        )
        return sampled.select(
            extract_doc_id(),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "source_key.source",
            ROW_KEY,
        )

    def emit(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with all columns, replicating rows according to :meth:`plan`."""
        return replicate_rows_by_key(docs, self.plan(docs), _CONTENT_COLUMNS)

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weights_by_name = {
                name: float(w) for name, w in self.weights.items() if name is not None
            }
            names = F.lit(list(weights_by_name)).cast("array<string>")
            lookup = F.map_from_arrays(
                names, F.lit(list(weights_by_name.values())).cast("array<double>")
            )
            weight = F.when(
                F.col("source_key.unnamed"), self.weights.get(None, 0)
            ).otherwise(F.coalesce(lookup[F.col("source_key.source")], F.lit(0)))
            ranked = sources
        else:
            weight_cycle = F.lit([float(weight) for weight in self.weights])
            weight = weight_cycle[F.col("before") % len(self.weights)]
            with_unit_count = sources.withColumn("one", F.lit(1))
            ranked = with_running_total(with_unit_count, [], ["source_key"], "one")
        return ranked.select(
            *sources.columns, weight.cast("decimal(27, 12)").alias("weight")
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Allocate source targets by water-filling.

        Increases the words per unit of weight until no additional source reaches its cap.
        """
        cap = F.col("source_size") * self.max_repeats
        weight = F.col("weight")
        words_per_weight = 0.0
        while True:
            is_capped = (weight > 0) & (cap <= weight * words_per_weight)
            corpus_size, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            if not uncapped_weight:
                break
            next_words_per_weight = (
                self.total_share * corpus_size - (capped_words or 0)
            ) / float(uncapped_weight)
            if next_words_per_weight <= words_per_weight:
                break
            words_per_weight = next_words_per_weight
        return sources.withColumn(
            "target", F.least(cap.cast("double"), weight * words_per_weight)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add ``expected`` copies per row and their exclusive running total per source, ``before``."""
        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        expected = F.round(sampling_rate * UNITS).cast("decimal(20, 0)")
        intervals = df.select(
            *("source_key", ROW_KEY, "size", "n_rows", "source_size", "target"),
            expected.alias("expected"),
            (expected * F.col("n_rows")).alias("stretch"),
            (-F.col("size")).alias("longest_first"),
            F.xxhash64(ROW_KEY, F.lit(self.seed)).alias("lot"),
        )
        sort_keys = ["longest_first", "lot", ROW_KEY]
        return with_running_total(intervals, ["source_key"], sort_keys, "stretch")

    def _whole_numbers_crossed(self) -> Column:
        offset = f"pmod(xxhash64(source_key, {self.seed}), {UNITS})"
        start = f"{offset} + before + repeat_no * expected"
        return F.expr(f"({start} + expected) DIV {UNITS} - ({start}) DIV {UNITS}")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Return the source, word count and occurrence count (``n_rows``) of each distinct row."""
    source = F.col("source").cast("string")
    size = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    )
    projected = docs.select(
        row_key(_CONTENT_COLUMNS),
        F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
            "source_key"
        ),
        size.cast("bigint").alias("size"),
    )
    return projected.groupBy(*projected.columns).agg(F.count("*").alias("n_rows"))
