"""Compute group statistics and join them back to each row, tolerating heavy key skew.

A window or a plain join on the group key would send a whole group to one task. Instead, statistics
are aggregated with map-side combining. Statistics for the few hot keys are broadcast, and their
rows are salted across all partitions in the shuffle join that handles the remaining keys.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import derive_columns, quoted
from innpick.operators.layout import (
    PARTITION,
    repartition_by_seq_range,
    with_partition_id,
)
from innpick.schema import SEQ

GROUP_ROWS = "_group_rows"

# At most MAX_HOT_GROUPS groups are broadcast. Any other group has fewer than MIN_HOT_GROUP_ROWS
# rows or at most 1 / MAX_HOT_GROUPS of the table, and goes through the regular join.
MAX_HOT_GROUPS = 1000
MIN_HOT_GROUP_ROWS = 1000

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_CELLS = 4_000_000

_INNER_ROWS = "_inner_rows"


@dataclass(frozen=True)
class GroupFeatures:
    """A family of features that compare a row with aggregates over its group.

    ``statistics`` are aggregate expressions whose names must be unique across families.
    ``features`` are row-level expressions over the input columns and those statistics.
    """

    keys: tuple[str, ...]
    statistics: Mapping[str, str]
    features: Mapping[str, str]

    def within(self, *scope: str) -> GroupFeatures:
        """Return a copy that also groups by the ``scope`` columns, such as chunk or delivery."""
        return replace(self, keys=(*scope, *self.keys))


def compute_group_stats(
    df: DataFrame, keys: Sequence[str], statistics: Mapping[str, str]
) -> DataFrame:
    """Compute the row count and named aggregates per group, including groups with null keys."""
    aggregates = {GROUP_ROWS: "count(*)", **statistics}
    return df.groupBy(*keys).agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], row_key: str = SEQ
) -> DataFrame:
    """Left-join ``stats_df``, one row per group with its size in :data:`GROUP_ROWS`, onto ``df``.

    The join is null-safe. Hot keys are salted deterministically by ``row_key``, so a retried
    task sends each row to the same partition.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    aliased_keys = [f"{quoted(key)} AS _key{i}" for i, key in enumerate(keys)]
    key_conditions = [f"{quoted(key)} <=> _key{i}" for i, key in enumerate(keys)]
    stats_struct = f"struct({', '.join(quoted(name) for name in stats_df.columns if name not in keys)})"
    hot_groups_df = (
        stats_df.filter(f"{GROUP_ROWS} >= {MIN_HOT_GROUP_ROWS}")
        .orderBy(F.desc(GROUP_ROWS))
        .limit(MAX_HOT_GROUPS)
        .selectExpr(*aliased_keys, f"{stats_struct} AS _hot")
    )
    all_groups_df = stats_df.selectExpr(*aliased_keys, f"{stats_struct} AS _any")
    # Hashes do not compress, so compute them in the join condition instead of shuffling them.
    salted_key = f"IF(_hot IS NULL, {key_hash}, xxhash64({quoted(row_key)}))"
    group_hash = f"xxhash64({', '.join(f'_key{i}' for i in range(len(keys)))})"
    # least() acts as an AND that Spark does not extract join keys from; sorting by one hash is faster.
    join_condition = (
        f"{salted_key} = {group_hash} AND least(true, {', '.join(key_conditions)})"
    )
    columns = [quoted(name) for name in df.columns]
    return (
        df.join(
            F.broadcast(hot_groups_df), F.expr(" AND ".join(key_conditions)), "left"
        )
        .selectExpr(*columns, "_hot")
        .join(all_groups_df, F.expr(join_condition), "left")
        .selectExpr(*columns, "coalesce(_hot, _any) AS _stats")
        .selectExpr(*columns, "_stats.*")
    )


def join_materialized_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join like :func:`join_group_stats`, but broadcast small stats to avoid shuffling wide rows.

    ``stats_df`` is counted to check its size, so it should be materialized.
    """
    if stats_df.count() * len(stats_df.columns) > MAX_BROADCAST_CELLS:
        return join_group_stats(df, stats_df, keys)
    aliased_keys = [f"{quoted(key)} AS _key{i}" for i, key in enumerate(keys)]
    join_condition = " AND ".join(
        f"{quoted(key)} <=> _key{i}" for i, key in enumerate(keys)
    )
    stat_columns = [quoted(name) for name in stats_df.columns if name not in keys]
    joined_df = df.join(
        F.broadcast(stats_df.selectExpr(*aliased_keys, *stat_columns)),
        F.expr(join_condition),
        "left",
    )
    return joined_df.selectExpr(*map(quoted, df.columns), *stat_columns)


def join_stats_by_seq_range(
    df: DataFrame, stats_by_keys: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Left-join several statistics tables, each on its own keys, shuffling ``df`` only once.

    ``df`` is partitioned by ``seq`` range, and each partition receives the statistics for the
    groups it contains. Even the largest group costs one lookup row per partition, and no lookup
    has more rows than its partition. ``df`` is counted, so it should be materialized.
    """
    n_rows = df.count()
    assigned_df = with_partition_id(df, n_rows)
    result_df = repartition_by_seq_range(assigned_df, n_rows)
    for keys, stats_df in stats_by_keys.items():
        keys_by_alias = {f"_key{i}": quoted(key) for i, key in enumerate(keys)}
        key_condition = " AND ".join(
            f"{key} <=> {alias}" for alias, key in keys_by_alias.items()
        )
        stat_columns = [
            quoted(name) for name in stats_df.columns if name not in (*keys, GROUP_ROWS)
        ]
        partition_keys_df = assigned_df.selectExpr(
            *(f"{key} AS {alias}" for alias, key in keys_by_alias.items()), PARTITION
        )
        partition_stats_df = partition_keys_df.distinct().join(
            stats_df, F.expr(key_condition), "left"
        )
        copartitioned_df = repartition_by_seq_range(
            partition_stats_df.selectExpr(*keys_by_alias, PARTITION, *stat_columns),
            n_rows,
        )
        lookup_df = copartitioned_df.withColumnRenamed(PARTITION, "_sent_to").hint(
            "shuffle_hash"
        )
        join_condition = F.expr(f"{key_condition} AND {PARTITION} = _sent_to")
        result_df = result_df.join(lookup_df, join_condition, "left").drop(
            *keys_by_alias, "_sent_to"
        )
    return result_df.drop(PARTITION)


def add_group_features(
    df: DataFrame, families: Sequence[GroupFeatures], in_runs: bool = False
) -> DataFrame:
    """Append the features of each family. Prune ``df`` to the required columns first.

    Each family costs one aggregation. When one family's groups are nested in another's, such as
    room types within an order, their statistics are merged first so ``df`` is joined once for
    both. With ``in_runs``, all joins share a single shuffle of ``df``; see
    :func:`join_stats_by_seq_range`.
    """
    key_sets = sorted(dict.fromkeys(family.keys for family in families), key=len)
    stats_by_keys = {
        keys: compute_group_stats(
            df, keys, ChainMap(*(x.statistics for x in families if x.keys == keys))
        )
        for keys in key_sets
    }
    for keys in key_sets:
        child_keys = next(
            (candidate for candidate in key_sets if candidate[:-1] == keys), None
        )
        if child_keys:
            child_stats_df = stats_by_keys[child_keys].withColumnRenamed(
                GROUP_ROWS, _INNER_ROWS
            )
            merged_df = join_group_stats(
                child_stats_df, stats_by_keys.pop(keys), keys, row_key=child_keys[-1]
            )
            stats_by_keys[child_keys] = merged_df.drop(GROUP_ROWS).withColumnRenamed(
                _INNER_ROWS, GROUP_ROWS
            )
    if in_runs:
        result_df = join_stats_by_seq_range(df, stats_by_keys)
    else:
        result_df = df
        for keys, stats_df in stats_by_keys.items():
            result_df = join_group_stats(result_df, stats_df, keys).drop(GROUP_ROWS)
    features = {
        name: sql for family in families for name, sql in family.features.items()
    }
    return derive_columns(result_df, features).drop(
        *(name for x in families for name in x.statistics)
    )


def broadcast_if_small(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; larger ones use a shuffle join."""
    return F.broadcast(narrow_df) if n_rows <= MAX_BROADCAST_ROWS else narrow_df


def anti_join_on_keys(
    df: DataFrame, known_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are not in ``known_df``, using a skew-tolerant anti-join."""
    all_keys_df = df.select(*keys, F.lit(False).alias("_known")).unionByName(
        known_df.select(*keys, F.lit(True).alias("_known"))
    )
    stats_df = compute_group_stats(all_keys_df, keys, {"_known": "bool_or(_known)"})
    return (
        join_group_stats(df, stats_df, keys)
        .filter("NOT _known")
        .drop(GROUP_ROWS, "_known")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], statistics: Mapping[str, str] | None = None
) -> DataFrame:
    """Return keys that occur more than once, with ``n_rows`` and any additional aggregates."""
    stats_df = compute_group_stats(df, keys, statistics or {})
    return stats_df.withColumnRenamed(GROUP_ROWS, "n_rows").filter("n_rows > 1")
