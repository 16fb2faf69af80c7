"""Sort captures from any number of archives by URL key and time, using an external merge sort.

Each task sorts its input into runs of bounded length. The runs are range-partitioned on shared
boundaries into ranges of bounded size, and one task per range merges its segments of all runs with
a loser tree. The sort key includes each record's position in its archive, so the history of a
frequently captured URL can span as many ranges as needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from innpick.llm.urls import url_key
from innpick.operators.grouping import broadcast_if_small
from innpick.session import checkpointed

ORDER = ("url_key", "captured_at", "page_id", "path", "offset")
CAPTURES_PER_RANGE = 50_000

_RUN_POSITION_COLUMNS = ("run", "place_in_run")


def build_capture_index(
    captures: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index the rows of :func:`innpick.llm.warc.read_captures` by the sort key :data:`ORDER`.

    Appends ``url_key``, ``index_no`` (1-based global position) and ``capture_no`` (1-based position
    within the URL key), replacing any columns with those names. Ties on URL key and time are
    broken by ``page_id`` (nulls last), then by archive path and offset.
    """
    keyed = captures.select(
        url_key(F.col("url")).alias("url_key"),
        F.unix_micros("captured_at").alias("captured_at"),
        F.coalesce("page_id", F.lit(np.iinfo(np.int64).max)).alias("page_id"),
        "path",
        "offset",
        F.struct("*").dropFields("url_key", "index_no", "capture_no").alias("capture"),
    )
    runs = checkpointed(
        keyed.mapInArrow(
            _build_sorted_runs, _add_long_fields(keyed.schema, _RUN_POSITION_COLUMNS)
        )
    )
    parallelism = captures.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(-(-runs.count() // range_captures), parallelism)
    merged_schema = _add_long_fields(
        keyed.schema, ("place_in_range", "place_in_history")
    )
    merged = runs.repartitionByRange(n_ranges, *ORDER).mapInArrow(
        _merge_range_runs, merged_schema
    )
    ranges = checkpointed(merged.withColumn("range_no", F.spark_partition_id()))
    is_first_url = F.col("place_in_history") == F.col("place_in_range")
    history_offset = F.when(is_first_url, F.col("earlier_in_history"))
    return ranges.join(
        broadcast_if_small(_compute_range_offsets(ranges), n_ranges), "range_no"
    ).select(
        "capture.*",
        "url_key",
        (F.col("earlier") + F.col("place_in_range") + 1).alias("index_no"),
        (F.coalesce(history_offset, F.lit(0)) + F.col("place_in_history") + 1).alias(
            "capture_no"
        ),
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs, breaking ties in favour of the earlier run.

    Each internal node of the tournament tree stores the loser of its comparison. Advancing the
    winning run only updates its path to the root, which takes one comparison per level.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run: int) -> tuple:
        for item in iterators[run]:
            return False, item, run
        return True, None, run

    n_runs = len(iterators)
    winners = [None] * n_runs + [next_entry(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run = winners[1] if iterators else (True, None, 0)
    while not is_exhausted:
        yield item
        winner = next_entry(run)
        node = (n_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        is_exhausted, item, run = winner


def _add_long_fields(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType([*schema, *(StructField(name, LongType()) for name in names)])


def _build_sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each batch into a run, identified by a hash of its records' paths and offsets."""
    for batch in batches:
        run = batch.sort_by([(name, "ascending") for name in ORDER])
        locations = repr([run["path"].to_pylist(), run["offset"].to_pylist()])
        run_ids = np.full(
            len(run), xxhash.xxh3_64_intdigest(locations.encode()) >> 1, np.int64
        )
        yield run.append_column("run", run_ids).append_column(
            "place_in_run", np.arange(len(run))
        )


def _merge_range_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in _RUN_POSITION_COLUMNS]
    )
    keys = list(zip(*(table[name].to_pylist() for name in ORDER), range(len(table))))
    boundaries = np.flatnonzero(np.diff(table["run"].to_numpy())) + 1
    merged = list(
        loser_tree_merge([keys[a:b] for a, b in pairwise([0, *boundaries, len(table)])])
    )
    histories = groupby(merged, lambda key: key[0])
    history_positions = [
        pos for _, history in histories for pos, _ in enumerate(history)
    ]
    ordered = table.drop_columns(_RUN_POSITION_COLUMNS).take(
        [key[-1] for key in merged]
    )
    ordered = ordered.append_column("place_in_range", pa.array(np.arange(len(table))))
    yield from ordered.append_column(
        "place_in_history", pa.array(history_positions)
    ).to_batches()


def _compute_range_offsets(ranges: DataFrame) -> DataFrame:
    """Count the captures preceding each range, both in total and for the range's first URL key."""
    summaries = ranges.groupBy("range_no").agg(
        F.count("*").alias("n"),
        F.min("url_key").alias("first_key"),
        F.max(F.struct("url_key", (F.col("place_in_history") + 1).alias("n"))).alias(
            "last"
        ),
    )
    range_window = Window.orderBy("range_no")
    with_offsets = summaries.withColumn(
        "earlier", F.sum("n").over(range_window) - F.col("n")
    )
    last_url_start = F.col("earlier") + F.col("n") - F.col("last.n")
    with_url_start = with_offsets.withColumn(
        "begun", F.min(last_url_start).over(Window.partitionBy("last.url_key"))
    )
    is_continuation = F.lag("last.url_key").over(range_window) == F.col("first_key")
    history_offset = F.when(
        is_continuation, F.col("earlier") - F.lag("begun").over(range_window)
    )
    return with_url_start.select(
        "range_no", "earlier", history_offset.alias("earlier_in_history")
    )
