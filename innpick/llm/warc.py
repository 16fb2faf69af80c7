"""Write pages as WARC 1.1 archives (ISO 28500), and read archives as a table of captures.

Each record is a separate gzip member, so it can be fetched by offset. Payloads are deduplicated:
one page gets a response record, and other pages with the same payload get revisit records.

Each task attempt writes uniquely named files, and the manifest, a table committed by Spark, lists
only files from committed attempts. A lost executor therefore leaves at most orphan files that are
never read. The folder must be on a file system that PyArrow can access from every executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from innpick.llm.rows import replicate_rows
from innpick.llm.warc_records import (
    Capture,
    iter_gzip_members,
    build_page_record,
    parse_capture,
)
from innpick.llm.words import sanitise_utf8
from innpick.operators.grouping import join_group_stats, compute_group_stats
from innpick.session import checkpointed

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
READ_BATCH_ROWS = 4096

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MANIFEST_TYPE = "path string, n_records bigint, n_bytes bigint"


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    default_time: datetime = _EPOCH,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page into a new ``folder``, and return the archive manifest.

    The payload is ``html`` in UTF-8. Among duplicate payloads of at least :data:`MIN_REVISIT_BYTES`,
    the page with the smallest ``page_id`` (nulls last) gets the response, with ties broken by URL
    and timestamp. Payloads are deduplicated within each partition and then shuffled once.

    Null ``html`` becomes an empty payload, a null or empty ``url`` becomes ``about:blank``, and a
    missing timestamp becomes ``default_time``. Duplicate rows each get a record. Other columns are
    ignored. The write fails if the folder already has a manifest.
    """
    capture_time = F.col(time_column).cast("timestamp") if time_column else F.lit(None)
    page = F.struct(
        F.isnull("page_id").alias("no_id"),
        F.col("page_id").cast("bigint").alias("page_id"),
        F.coalesce(sanitise_utf8(F.col("url")), F.lit("")).alias("url"),
        F.unix_micros(F.coalesce(capture_time, F.lit(default_time))).alias("micros"),
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = _plan_records(pages.select(page.alias("page"), payload.alias("payload")))
    folder = folder.rstrip("/")
    manifest = records.mapInArrow(
        lambda batches: _write_files(batches, folder, archive_bytes), _MANIFEST_TYPE
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path``, ``n_records`` and ``n_bytes`` of each archive written to ``folder``."""
    return spark.read.schema(_MANIFEST_TYPE).parquet(f"{folder.rstrip('/')}/manifest")


def read_captures(archives: DataFrame) -> DataFrame:
    """Read one row per response or revisit record from the ``.warc.gz`` files listed in ``path``.

    For responses, ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex) are computed from the
    payload; for revisits, they come from the headers and describe the full payload. Other record
    types are skipped, and a corrupt archive raises an error. Files are streamed record by record.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        for rows in batched(
            chain.from_iterable(map(_iter_captures, paths)), READ_BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(list(rows), CAPTURE_SCHEMA)

    n_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_paths = archives.select("path").repartitionByRange(n_partitions, "path")
    return partitioned_paths.mapInArrow(
        read_partition, from_arrow_schema(CAPTURE_SCHEMA)
    )


def with_payloads(captures: DataFrame) -> DataFrame:
    """Append each record's stored ``payload``, fetched by offset; null for revisit records."""

    def fetch_payloads(
        paths: pa.Array, offsets: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        locations = zip(paths.to_pylist(), offsets.to_pylist(), lengths.to_pylist())
        return pa.array(
            [_read_capture_at(*location).payload for location in locations], pa.binary()
        )

    return captures.withColumn(
        "payload", F.arrow_udf(fetch_payloads, "binary")("path", "offset", "length")
    )


def _plan_records(pages: DataFrame) -> DataFrame:
    """Build one row per record: responses with their ``payload``, revisits with their ``original``."""
    hashed_pages = pages.selectExpr(
        "page", "sha2(payload, 256) AS digest", "length(payload) AS n_bytes", "payload"
    )
    large_pages = hashed_pages.where(F.col("n_bytes") >= MIN_REVISIT_BYTES)
    responses = large_pages.groupBy("digest", "n_bytes").agg(
        F.min("page").alias("page"), F.first("payload").alias("payload")
    )
    page_counts = large_pages.groupBy("page", "digest", "n_bytes").agg(
        F.count("*").alias("n_rows")
    )
    page_counts = checkpointed(page_counts)
    originals = compute_group_stats(page_counts, ["digest"], {"original": "min(page)"})
    revisits = (
        replicate_rows(
            join_group_stats(page_counts, originals, ["digest"], "page"), page_counts
        )
        .where("page != original OR repeat_no > 0")
        .select("page", "digest", "n_bytes", "original")
    )
    small_pages = hashed_pages.where(F.col("n_bytes") < MIN_REVISIT_BYTES)
    # Rebalance so that small records fill a few archives instead of one per partition.
    small_records = small_pages.unionByName(revisits, allowMissingColumns=True).hint(
        "rebalance"
    )
    records = responses.unionByName(small_records, allowMissingColumns=True)
    return records.withColumn("is_shareable", F.col("n_bytes") >= MIN_REVISIT_BYTES)


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/") if colon else path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    members = (build_page_record(crawl=folder, **row) for row in rows)
    fs, base_path = _resolve_file_system(folder)
    for first_member in members:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        fs.create_dir(base_path)
        with fs.open_output_stream(f"{base_path}/{filename}", None, 1 << 20) as archive:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(member)
                if n_bytes >= archive_bytes:
                    break
        entry = {
            "path": f"{folder}/{filename}",
            "n_records": n_records,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _iter_captures(path: str) -> Iterator[dict]:
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_stream(fs_path, None) as archive:
        for offset, length, record in iter_gzip_members(archive):
            if capture := parse_capture(record):
                fields = capture._replace(payload=None)._asdict()
                yield {**fields, "path": path, "offset": offset, "length": length}


def _read_capture_at(path: str, offset: int, length: int) -> Capture:
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_file(fs_path) as archive:
        ((_, _, record),) = iter_gzip_members(
            pa.BufferReader(archive.read_at(length, offset))
        )
    return parse_capture(record)
