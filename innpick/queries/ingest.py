"""Load and validate the tab-separated source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import keep
from innpick.plans.ingest import ingest, load_unlabelled, validate_files
from innpick.queries.overview import OUTPUT_LABELLED_COLUMNS, OUTPUT_UNLABELLED_COLUMNS
from innpick.session import new_run_folder
from innpick.sources.catalog import table_path
from innpick.sources.deliveries import TRAIN_FILES, filter_by_file_prefix, read_lines


def ingest_train_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training files into a typed table, mapping columns by each file's header."""
    lines = filter_by_file_prefix(
        read_lines(spark, table_path(data_dir, "offer_lines")), TRAIN_FILES
    )
    return keep(
        ingest(lines, new_run_folder(spark, "ingest")).train, OUTPUT_LABELLED_COLUMNS
    )


def load_test_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unlabelled files directly into a numeric table, imputed and downcast."""
    lines = read_lines(spark, table_path(data_dir, "offer_lines"))
    return keep(
        load_unlabelled(lines, new_run_folder(spark, "load")), OUTPUT_UNLABELLED_COLUMNS
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its rejection reason, for reporting to the data provider."""
    lines = read_lines(spark, table_path(data_dir, "offer_lines"))
    return validate_files(lines, new_run_folder(spark, "validate"))
