"""Load delivered files into typed tables, and quarantine the lines that cannot be loaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import derive_columns, keep, downcast_types
from innpick.plans.cleaning import fit_imputer, parse_valid_ids
from innpick.schema import ID_COLUMNS, OFFER_TYPES, SEQ, TABLE_TYPES, to_ddl
from innpick.sources.deliveries import (
    REJECT_TYPES,
    TEST_FILES,
    TRAIN_FILES,
    fingerprint,
    filter_by_file_prefix,
    parse_lines,
    read_lines,
)
from innpick.sources.folders import VersionedFolder
from innpick.sources.tables import Table, writer_with_success_marker

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class IngestResult:
    """The ingested tables. Every data line of a delivery is in exactly one of them."""

    train: DataFrame
    test: DataFrame
    quarantine: DataFrame


def ingest(lines: DataFrame, output: str, label: str = "snapshot") -> IngestResult:
    """Parse training and test files into ``dataset=train``, ``=test`` and ``=quarantine``.

    All three partitions come from a single write, so each line is parsed once, they are always
    consistent, and a rerun replaces all of them.
    """
    parsed_df = parse_lines(filter_by_file_prefix(lines, TRAIN_FILES, TEST_FILES))
    dataset_expr = f"""CASE
        WHEN reason IS NOT NULL THEN '{QUARANTINE}'
        WHEN startswith(file_name, '{TRAIN_FILES}') THEN '{TRAIN_FILES}'
        ELSE '{TEST_FILES}'
    END"""
    output_df = derive_columns(
        parsed_df, {"dataset": dataset_expr, "line": "IF(reason IS NULL, NULL, line)"}
    )
    version_path = VersionedFolder(lines.sparkSession, output).next_path(label)
    writer_with_success_marker(output_df).partitionBy("dataset").parquet(version_path)
    return read_ingested(lines.sparkSession, output)


def ingest_delivery(spark: SparkSession, input_path: str, output: str) -> IngestResult:
    """Run :func:`ingest` on ``input_path``, unless ``output`` already holds the same delivery."""
    label = f"delivery-{fingerprint(spark, input_path)}"
    if VersionedFolder(spark, output).ends_with(label):
        return read_ingested(spark, output)
    return ingest(read_lines(spark, input_path), output, label)


def read_ingested(spark: SparkSession, path: str) -> IngestResult:
    """Read the tables written to ``path`` by the last completed :func:`ingest`."""
    schema = to_ddl({**REJECT_TYPES, **OFFER_TYPES, "dataset": "string"})
    df = spark.read.schema(schema).parquet(VersionedFolder(spark, path).latest().path)
    return IngestResult(
        train=keep(
            df.filter(f"dataset = '{TRAIN_FILES}'"), TABLE_TYPES["train_offers"]
        ),
        test=keep(df.filter(f"dataset = '{TEST_FILES}'"), TABLE_TYPES["test_offers"]),
        quarantine=keep(df.filter(f"dataset = '{QUARANTINE}'"), REJECT_TYPES),
    )


def validate_files(lines: DataFrame, output: str) -> DataFrame:
    """Validate a delivery without loading it: write only the rejected lines, with their reasons."""
    parsed_df = parse_lines(filter_by_file_prefix(lines, TRAIN_FILES, TEST_FILES))
    rejected_df = keep(parsed_df, REJECT_TYPES).filter("reason IS NOT NULL")
    return Table(lines.sparkSession, f"{output}/{QUARANTINE}").replace(rejected_df)


def load_unlabelled(lines: DataFrame, output: str) -> DataFrame:
    """Load test files into a numeric table, imputed with their own means and downcast to 32 bits."""
    offers = parse_valid_ids(
        ingest(filter_by_file_prefix(lines, TEST_FILES), f"{output}/ingested").test
    )
    imputed_df = fit_imputer(offers).apply(offers)
    table = Table(lines.sparkSession, f"{output}/offers")
    return table.replace(downcast_types(imputed_df, except_for=[SEQ, *ID_COLUMNS]))
