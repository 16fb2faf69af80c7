"""Queries that run the operators with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` holds three Parquet tables: ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` for a subset of the documents (``doc_id``, ``quality``, ``toxic``) and ``pages``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innpick.llm.capture_index import build_capture_index
from innpick.llm.exact_dedup import find_exact_duplicates
from innpick.llm.jaccard_join import JaccardJoin
from innpick.llm.language_id import LanguageFusion
from innpick.llm.language_model import LanguageModel
from innpick.llm.line_dedup import remove_duplicate_chunks
from innpick.llm.mixing import SourceMixture
from innpick.llm.quality_classifier import CompressionClassifier
from innpick.llm.quality_rules import RULES, QualityRules
from innpick.llm.rows import ROW_KEY
from innpick.llm.sentence_pieces import SentencePieceTokenizer
from innpick.llm.toxicity import ToxicityModel
from innpick.llm.warc import read_captures, write_archives
from innpick.session import new_run_folder
from innpick.sources.catalog import table_path

TRAINING_MIX = SourceMixture(weights=(5, 2, 1), total_share=1.5, max_repeats=2)


@dataclass(frozen=True)
class LabelSplit:
    """A train/test split of a label column, holding out ``crc32(id) % modulus == remainder``."""

    column: str
    modulus: int
    remainder: int

    @property
    def held_out(self) -> Column:
        """Whether a row's label is excluded from training; false if the id is null."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the training split."""
        labels = read_corpus_table(spark, data_dir, "labels").filter(~self.held_out)
        return labels.select("doc_id", F.col(self.column).alias("label"))

    def report(self, scored_docs: DataFrame) -> DataFrame:
        """Select each document's id, holdout flag, score and prediction."""
        return scored_docs.select(
            "doc_id", self.held_out.alias("held_out"), "score", "predicted"
        )


TOXICITY_LABELS = LabelSplit("toxic", modulus=5, remainder=0)
QUALITY_LABELS = LabelSplit("quality", modulus=3, remainder=1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the three input tables."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Fit the compression classifier on the training split of the quality labels."""
    labels = QUALITY_LABELS.training_labels(spark, data_dir)
    return CompressionClassifier.fit(read_corpus_table(spark, data_dir), labels)


def encode_with_round_trip_check(docs: DataFrame) -> DataFrame:
    """Tokenize each document and flag in ``round_trip`` whether the ids decode to its text."""
    return SentencePieceTokenizer.load().encode(docs, verify=True)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts and filter result."""
    return (
        QualityRules()
        .apply(read_corpus_table(spark, data_dir))
        .select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            *(
                "base_failed",
                "kept",
                *(f"n_{rule}_lines" for rule in RULES),
                "lost_chars",
            ),
            F.sha2("clean_text", 256).alias("clean_sha256"),
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any chunks of lines that occur earlier in the corpus."""
    return remove_duplicate_chunks(read_corpus_table(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    join = JaccardJoin(n=3, threshold=0.9)
    return join.classes(read_corpus_table(spark, data_dir)).drop(ROW_KEY)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the documents' ``lang``."""
    docs = read_corpus_table(spark, data_dir)
    model = LanguageModel.fit(docs, docs.select("doc_id", F.col("lang").alias("label")))
    return LanguageFusion(model).identify(read_corpus_table(spark, data_dir, "pages"))


def warc_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return the merged capture index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = write_archives(pages, new_run_folder(spark, "warc"))
    return build_capture_index(read_captures(archives)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "index_no", "capture_no"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and round-trip check result."""
    return encode_with_round_trip_check(read_corpus_table(spark, data_dir))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    docs = read_corpus_table(spark, data_dir)
    model = ToxicityModel.fit(docs, TOXICITY_LABELS.training_labels(spark, data_dir))
    return TOXICITY_LABELS.report(model.score(docs))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words :data:`TRAINING_MIX` samples from each document."""
    return TRAINING_MIX.plan(read_corpus_table(spark, data_dir)).drop(ROW_KEY)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop(
        ROW_KEY, "n_chunks"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a third of the labels."""
    model = fit_quality_classifier(spark, data_dir)
    return QUALITY_LABELS.report(model.score(read_corpus_table(spark, data_dir)))
