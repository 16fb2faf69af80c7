"""Helpers for Spark sessions, the shared working directory and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid sorting wide rows in partitioned writes and in joins whose build side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Wide plans generate a lot of code: cache it and keep methods small enough to JIT-compile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    METHOD_LIMIT: "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep state for every key: store it off-heap and checkpoint only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_job_session() -> SparkSession:
    """Get or create a job's session; ``spark-submit`` and cluster settings take precedence."""
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_local_session(
    cores: int = 4, memory: str = "8g", **settings: str
) -> SparkSession:
    """Get or create a local-mode session for tests and small runs."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("innpick")
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **local_settings, **settings}
    ).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the recommended codegen method size limit, unless one is already set.

    By default, Spark generates a single method for a wide projection, too large to JIT-compile.
    """
    if spark.conf.get(METHOD_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT, RECOMMENDED_SETTINGS[METHOD_LIMIT])
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="innpick-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_folder(spark)}/innpick/{job_name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few Python rows, such as a report.

    Converting through Arrow embeds the rows in the query plan, so no Python worker is started.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs on up to ``max_workers`` threads and return results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
