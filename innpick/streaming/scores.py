"""Streaming jobs for scores: the top-scoring offer (pick) per order, and hit rates.

Scores may arrive arbitrarily late, so there is no watermark and state is retained for every order.
Each micro-batch reads and writes only the state of the orders it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innpick.functions.expressions import nan_to_null
from innpick.operators.metrics import update_hit_rates
from innpick.operators.ranking import select_best_per_group
from innpick.schema import LABEL, ORDER, ROOM, SCORE, SEQ
from innpick.session import checkpointed
from innpick.sources.tables import KeyedTable, Table
from innpick.streaming.sinks import StreamingJob, start_foreach_batch

SESSION_GAP_MINUTES = 30

_FIRST = "first_scored_at"
_LAST = "last_scored_at"
_PICK_COLUMNS = (SEQ, ROOM, SCORE)


def track_picks(
    scores: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Maintain each order's top-scoring offer in ``<output>/picks``."""
    picks_df = select_best_per_group(
        nan_to_null(scores), [ORDER], _PICK_COLUMNS, {_LAST: "max(scored_at)"}
    )
    table = KeyedTable(scores.sparkSession, f"{output}/picks", [ORDER])
    query = start_foreach_batch(picks_df, "update", table.upsert, output, interval)
    return StreamingJob([query], table.read)


def track_session_picks(
    scores: DataFrame,
    output: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    interval: str | None = None,
) -> StreamingJob:
    """Maintain the top-scoring offer per order and scoring session in ``<output>/sessions``.

    A late row may merge two sessions, which Spark's session windows cannot emit in update mode.
    Instead, each micro-batch is pre-aggregated into tumbling windows as long as the gap, so no
    window spans two sessions, and these are merged with the stored sessions of their orders. Even
    a heavily skewed order thus sends only one row per window and session to a single task.

    Rows are deduplicated by ``seq`` against ``<output>/seen``. That table is written last, so a
    replayed micro-batch identifies the same rows as new.
    """
    table = KeyedTable(scores.sparkSession, f"{output}/sessions", [ORDER])
    seen_table = KeyedTable(scores.sparkSession, f"{output}/seen", [SEQ])
    time_window = F.window("scored_at", f"{gap_minutes} minutes")
    aggs = {_FIRST: "min(scored_at)", _LAST: "max(scored_at)", "n_offers": "count(*)"}

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        deduped_df = checkpointed(nan_to_null(batch_df).dropDuplicates([SEQ]))
        if not table.folder.ends_with(label):
            new_df = deduped_df.join(
                seen_table.rows_like(deduped_df.select(SEQ)), SEQ, "left_anti"
            )
            partials_df = select_best_per_group(
                new_df.withColumn("slot", time_window),
                [ORDER, "slot"],
                _PICK_COLUMNS,
                aggs,
            )
            partials_df = checkpointed(partials_df.drop("slot"))
            combined_df = partials_df.union(table.rows_like(partials_df))
            table.upsert(_merge_sessions(combined_df, gap_minutes), label)
        seen_table.upsert(deduped_df.select(SEQ), label)

    query = start_foreach_batch(scores, "append", merge_batch, output, interval)
    return StreamingJob([query], lambda: table.read().select(ORDER, *aggs, ROOM, SCORE))


def _merge_sessions(partials_df: DataFrame, gap_minutes: int) -> DataFrame:
    order_window = Window.partitionBy(ORDER).orderBy(_FIRST, SEQ)
    max_previous_end = F.max(_LAST).over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col(_FIRST) > max_previous_end + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    sessionized_df = partials_df.withColumn("after_gap", is_new_session).withColumn(
        "session_no", F.count_if("after_gap").over(order_window)
    )
    aggs = {
        _FIRST: f"min({_FIRST})",
        _LAST: f"max({_LAST})",
        "n_offers": "sum(n_offers)",
    }
    return select_best_per_group(
        sessionized_df, [ORDER, "session_no"], _PICK_COLUMNS, aggs
    ).drop("session_no")


def track_hit_rates(
    scores: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Publish each trial's hit rate to ``<output>/hit_rates`` after every micro-batch.

    A late row can turn a hit into a miss, so each updated pick is compared with the previous one
    in ``<output>/picks``. That table is written last, so a replay computes the same deltas.
    """
    spark = scores.sparkSession
    rates_table = Table(spark, f"{output}/hit_rates")
    picks_table = KeyedTable(spark, f"{output}/picks", [ORDER, "trial_no"])

    def publish_batch(updates_df: DataFrame, label: str) -> None:
        updates_df = checkpointed(updates_df)
        if not rates_table.folder.ends_with(label):
            old_rates_df = rates_table.read() if rates_table.exists() else None
            old_picks_df = picks_table.rows_like(updates_df)
            rates_table.replace(
                update_hit_rates(old_rates_df, updates_df, old_picks_df, ["trial_no"]),
                label,
            )
        picks_table.upsert(updates_df, label)

    picks_df = select_best_per_group(scores, ["trial_no", ORDER], [LABEL])
    return StreamingJob(
        [start_foreach_batch(picks_df, "update", publish_batch, output, interval)],
        rates_table.read,
    )
