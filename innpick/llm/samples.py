"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.operators.grouping import broadcast_if_small
from innpick.session import checkpointed

SAMPLE_ROWS_PER_TASK = 2000

_SAMPLE_KEY_RANGE = 1 << 53


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text``, ``label`` and sampling key ``lot`` for up to ``max_rows`` labelled docs.

    ``labels`` has columns ``doc_id`` and ``label``. Ids are sampled by hash, so the result is
    deterministic, and only the sampled texts are shuffled. Null ids, null labels, and ids with
    conflicting labels or no text are excluded. An id with several texts uses the first in sort
    order.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    # Pre-filter at well above the target fraction to limit the rows sent to a single task.
    fraction = min(1.0, (2 * max_rows + 100) / max(valid_labels.count(), 1))
    sampled_labels = (
        valid_labels.select(
            "doc_id",
            "label",
            F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_KEY_RANGE)).alias("lot"),
        )
        .filter(F.col("lot") < fraction * _SAMPLE_KEY_RANGE)
        .groupBy("doc_id", "lot")
        .agg(F.min("label").alias("label"), F.max("label").alias("other_label"))
        .filter("label = other_label")
        .orderBy("lot", "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string")).filter(
        "text IS NOT NULL"
    )
    labelled_docs = texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
    sample = labelled_docs.groupBy("doc_id", "label", "lot").agg(
        F.min("text").alias("text")
    )
    return checkpointed(
        sample.drop("doc_id").coalesce(-(-max_rows // SAMPLE_ROWS_PER_TASK))
    )
