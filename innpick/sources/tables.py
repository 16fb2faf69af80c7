"""Parquet tables with atomic writes: readers never see a partial write."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from innpick.session import new_run_folder
from innpick.sources.folders import CHANGES_PREFIX, VersionedFolder

# Maximum number of key ranges that a lookup pushes down to the scan.
MAX_KEY_RANGES = 16

COMPRESSION = "zstd"


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker regardless of the cluster default."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class Table:
    """A versioned table in which each write is a full snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.folder.in_force())

    def labels(self) -> set[str]:
        """Return the labels of all committed versions, which identify the ingested deliveries."""
        return {version.label for version in self.folder.finished()}

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.spark.read.parquet(self.folder.latest().path)

    def replace(self, rows: DataFrame, label: str = "snapshot") -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored result.

        The data and label are committed atomically, and ``rows`` may be derived from this table.
        """
        path = self.folder.next_path(label)
        writer_with_success_marker(rows).parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder, as Parquet to allow column pruning."""
    staging_dir = new_run_folder(rows.sparkSession, "staged")
    rows.write.parquet(staging_dir, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


class KeyedTable(Table):
    """A merge-on-read table whose upsert cost scales with the change set, not the table size.

    An upsert writes only its own rows, and reads resolve each key to the latest version containing
    it. After ``max_change_sets`` upserts the table is compacted to keep reads cheap. Files are
    sorted by key, so lookups can use Parquet statistics to skip most other keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_change_sets: int = 16,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_change_sets = max_change_sets

    def labels(self) -> set[str]:
        """Return the labels of all committed snapshots and upserts."""
        return {label.removeprefix(CHANGES_PREFIX) for label in super().labels()}

    def upsert(self, rows: DataFrame, label: str = "upsert") -> None:
        """Insert ``rows``, replacing all stored rows with the same keys. This is idempotent."""
        if len(self.folder.in_force()) > self.max_change_sets:
            self.replace(self.read().orderBy(*self.key))
        sorted_df = rows.sortWithinPartitions(*self.key)
        writer_with_success_marker(sorted_df).parquet(
            self.folder.next_path(CHANGES_PREFIX + label)
        )

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only for the keys in ``keys_of`` (evaluated twice)."""
        paths = [version.path for version in self.folder.in_force()]
        if not paths:
            raise FileNotFoundError(f"no finished write in {self.folder.path}")
        version = F.regexp_extract(
            "_metadata.file_path", r"/v([0-9]{8})-[^/]+/[^/]+$", 1
        )
        df = self.spark.read.parquet(*paths).withColumn("_version", version)
        if keys_of is not None:
            join_condition = [df[name].eqNullSafe(keys_of[name]) for name in self.key]
            df = df.filter(_build_range_predicate(keys_of, self.key[0])).join(
                keys_of, join_condition, "left_semi"
            )
        # Each key has at most one set of rows per active version, so window partitions stay small.
        key_window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        ranked_df = df.withColumn("_age", F.rank().over(key_window))
        return ranked_df.filter("_age = 1").drop("_version", "_age")

    def rows_like(self, df: DataFrame) -> DataFrame:
        """Return stored rows for the keys and columns of ``df``; empty before the first write."""
        return (
            self.read(keys_of=df).select(df.columns) if self.exists() else df.limit(0)
        )


def _build_range_predicate(rows: DataFrame, name: str) -> Column:
    """Build a pushdown range predicate that covers every value of column ``name`` in ``rows``."""
    keys_df = (
        rows.select(name).dropna().distinct().repartitionByRange(MAX_KEY_RANGES, name)
    )
    ranges = (
        keys_df.groupBy(F.spark_partition_id()).agg(F.min(name), F.max(name)).collect()
    )
    return reduce(
        or_, (F.col(name).between(low, high) for _, low, high in ranges), F.isnull(name)
    )
