"""Score toxicity with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a weight and a short latent vector, and every pair of terms in a text contributes the
dot product of their vectors. This captures interactions that a linear model cannot, such as an
insult that is harmless alone but toxic next to the mention of a group. All pairwise interactions
are summed in time linear in the number of terms.

A term is a lowercased alphanumeric token or a fixed-length prefix of one, so that inflections of a
word share parameters. Features are binary. The most discriminative and most frequent terms get
dedicated features, and all others are hashed into shared buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.llm.factorization import FactorizationMachine, TrainingConfig
from innpick.llm.samples import sample_labelled_docs
from innpick.llm.scores import with_score
from innpick.llm.words import (
    TokenizedTexts,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    get_run_positions,
    sorted_distinct,
)

TERM_BITS = 31
SHARED_BUCKETS = 1 << 16
STEM_LENGTHS = (5, 7)
TERM_SEPARATOR = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the sorted hashes of the terms with dedicated features."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 16_000,
        n_terms: int = 2048,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on ``labels`` with columns ``doc_id`` and ``label`` (1 for toxic, 0 for non-toxic).

        At most ``max_rows`` labelled documents are used. Spark counts their terms and selects at
        most ``n_terms`` as dedicated features. All other terms are hashed into
        :data:`SHARED_BUCKETS` additional features. Without labels every text scores 0.5.
        """
        sample = sample_labelled_docs(docs, labels, max_rows)
        terms, llr_scores = _select_terms(sample, n_terms)
        llr_scores = np.pad(llr_scores, (0, SHARED_BUCKETS))
        features_col = map_texts(
            lambda texts: term_sets(texts, terms), "array<int>", F.col("text")
        )
        examples = (
            sample.select("lot", "label", features_col.alias("terms"))
            .toArrow()
            .sort_by("lot")
        )
        features = examples["terms"].combine_chunks()
        is_toxic = examples["label"].to_numpy() == 1
        return cls(
            terms, FactorizationMachine.fit(features, is_toxic, llr_scores, training)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Append ``score``, the probability that the whole text is toxic, and ``predicted``.

        Null or empty text is scored as text with no terms. Each row is scored independently from
        its text, without a shuffle. Other columns pass through, but any that share a name with an
        output column are overwritten.
        """
        return with_score(docs, map_texts(self._logits, "double", F.col("text")))

    def _logits(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.machine.logits(term_sets(texts, self.terms)))


def term_sets(texts: pa.Array, known_hashes: np.ndarray | None = None) -> pa.ListArray:
    """Return each text's distinct term hashes, or feature indices if ``known_hashes`` is given.

    A term maps to its index in ``known_hashes``; unknown terms map to the shared buckets after them.
    """
    words = TokenizedTexts.of(texts)
    word_ids, terms = _extract_term_hashes(words.vocabulary)
    if known_hashes is not None:
        indices = (
            pc.index_in(terms, pa.array(known_hashes, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        terms = np.where(
            indices >= 0, indices, len(known_hashes) + terms % SHARED_BUCKETS
        )
    terms_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    occurrences = terms[
        get_run_positions(lengths_to_offsets(terms_per_word), words.ids)
    ]
    pairs = sorted_distinct(
        np.repeat(words.text_no, terms_per_word[words.ids]) << TERM_BITS | occurrences
    )
    offsets = lengths_to_offsets(np.bincount(pairs >> TERM_BITS, minlength=len(texts)))
    values = (pairs % (1 << TERM_BITS)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _extract_term_hashes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of vocabulary indices (ascending) and the hashes of their terms."""
    split = pc.split_pattern_regex(pc.utf8_lower(vocabulary), TERM_SEPARATOR)
    tokens = split.flatten()
    word_ids = pc.list_parent_indices(split).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    columns = [hash_strings(tokens)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens, 0, length).dictionary_encode()
        columns.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    is_term = lengths[:, None] > np.array([0, *STEM_LENGTHS])
    terms = np.column_stack(columns)[is_term] >> np.uint64(64 - TERM_BITS)
    return np.repeat(word_ids, is_term.sum(axis=1)), terms.astype(np.int64)


def _select_terms(sample: DataFrame, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that get dedicated features and their univariate toxicity scores.

    Half are the terms with the highest score, a log-likelihood ratio (LLR). Half are the most
    frequent terms, which would otherwise dominate their shared buckets.
    """
    n_rows, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    base_rate = (n_toxic + 1) / (n_rows + 2)
    term = F.explode(map_texts(term_sets, "array<int>", F.col("text"))).alias("term")
    counts = (
        sample.select("label", term)
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("toxic"))
        .filter("n > 1")
    )
    llr_expr = f"""IF(toxic <= n * {base_rate}D, 0D,
        toxic * ln(toxic / n / {base_rate}D)
        + IF(toxic = n, 0D, (n - toxic) * ln((1 - toxic / n) / (1 - {base_rate}D))))"""
    scored_terms = counts.withColumn("evidence", F.expr(llr_expr))
    top_by_llr, top_by_count = (
        scored_terms.orderBy(F.desc(metric), "term").limit(n_terms // 2)
        for metric in ("evidence", "n")
    )
    selected = sorted(
        {(row.term, row.evidence) for row in top_by_llr.union(top_by_count).collect()}
    )
    return np.array([term for term, _ in selected], np.int64), np.array(
        [llr for _, llr in selected]
    )
