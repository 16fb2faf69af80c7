"""Read offer and score tables as streams."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import keep
from innpick.schema import TABLE_TYPES, to_ddl
from innpick.sources.catalog import read_table, table_path


def watch_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landing_dir: str,
    columns: Sequence[str] | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream of ``n_batches`` or a few more micro-batches to backfill.

    The file source cannot split a file across micro-batches. A table with enough files is read in
    place. Otherwise its ``columns`` (default: all) are first rewritten as smaller files in
    ``landing_dir``, which must not exist yet.
    """
    df = read_table(spark, data_dir, table)
    df = keep(df, columns or df.columns)
    folder = table_path(data_dir, table)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        rows_per_file = max(1, ceil(df.count() / n_batches))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_dir)
        folder = landing_dir
        n_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    return keep(
        watch_folder(spark, folder, table, max(1, n_files // n_batches)), df.columns
    )
