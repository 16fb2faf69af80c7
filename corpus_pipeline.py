"""Convert raw documents to token ids: filter, deduplicate, mix the sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables, and
processes the full output of the previous stage. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innpick.llm.exact_dedup import drop_exact_duplicates
from innpick.llm.jaccard_join import JaccardJoin
from innpick.llm.queries import (
    TRAINING_MIX,
    encode_with_round_trip_check,
    fit_quality_classifier,
    read_corpus_table,
)
from innpick.session import new_run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the compression classifier on the labels in ``sf_dir`` and drop rejected documents."""
    return fit_quality_classifier(spark, sf_dir).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.8)."""
    return JaccardJoin(n=5, threshold=0.8).drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting each zero, one or two times."""
    return TRAINING_MIX.emit(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece ids and check that they decode to the original text."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mix_sources", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output to shared storage for the next stage."""
    run_dir = new_run_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
