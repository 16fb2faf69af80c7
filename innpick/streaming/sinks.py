"""Streaming sinks with exactly-once semantics across restarts.

Spark replays an interrupted micro-batch on restart. The file sink ignores the resulting duplicates,
replacements and upserts are idempotent, and merges detect a replay by its batch label.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamingJob:
    """A group of running streaming queries and a callable that reads their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the job's output."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job with the same output resumes from its checkpoint."""
        for query in self.queries:
            query.stop()


def _start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start the query. Without an ``interval``, it processes the available data and terminates."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def append_files(
    df: DataFrame, output: str, name: str, interval: str | None
) -> StreamingQuery:
    """Append the stream to the Parquet table ``<output>/<name>`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", f"{output}/{name}")
    return _start(writer, f"{output}/checkpoints/{name}", interval)


def start_foreach_batch(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, str], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, with a label that is stable across replays.

    For aggregations, ``update`` mode emits only changed rows and ``complete`` mode emits all rows.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
    )
    return _start(writer, f"{output}/checkpoints/state", interval)
