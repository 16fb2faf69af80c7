"""Partition and join wide tables on ``seq`` while minimizing shuffle size."""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame

from innpick.functions.expressions import derive_columns, keep, quoted
from innpick.schema import SEQ

RUN_LENGTH = 1024

PARTITION = "_partition"

_FLAGS_PER_WORD = 32


def partitions_for(n_rows: int) -> int:
    """Return the partition count: 250,000 rows each, or up to 8 of 15,000 to parallelize small inputs."""
    return max(ceil(n_rows / 250_000), min(8, ceil(n_rows / 15_000)), 1)


def pack_columns(
    rows: DataFrame, columns: Collection[str], prefix: str, flags: Collection[str] = ()
) -> tuple[DataFrame, dict[str, str]]:
    """Pack float and int ``columns`` into arrays; return the DataFrame and its unpack expressions.

    In a shuffle or sort, a column takes eight bytes regardless of type, versus four in an array.
    Packed columns cannot be pruned individually, so only pack columns used together. Tables to be
    joined need different prefixes. ``flags`` are int columns that are always 0 or 1, packed as bits.
    """
    select_exprs = {name: quoted(name) for name in rows.columns}
    unpack_exprs = {}
    for batch_no, packed_columns in enumerate(batched(flags, _FLAGS_PER_WORD)):
        bitmask_col = f"_{prefix}_flags{batch_no}"
        bit_exprs = (
            f"shiftleft({select_exprs.pop(name)}, {i})"
            for i, name in enumerate(packed_columns)
        )
        select_exprs[bitmask_col] = f"{' | '.join(bit_exprs)} AS {bitmask_col}"
        unpack_exprs |= {
            name: f"shiftright({bitmask_col}, {i}) & 1"
            for i, name in enumerate(packed_columns)
        }
    dtypes = {
        name: dtype
        for name, dtype in rows.dtypes
        if name in columns and name not in flags
    }
    for dtype in ("float", "int"):
        if packed_columns := [name for name in dtypes if dtypes[name] == dtype]:
            array_col = f"_{prefix}_{dtype}s"
            select_exprs[array_col] = (
                f"array({', '.join(map(select_exprs.pop, packed_columns))}) AS {array_col}"
            )
            unpack_exprs |= {
                name: f"{array_col}[{i}]" for i, name in enumerate(packed_columns)
            }
    return rows.selectExpr(*select_exprs.values()), unpack_exprs


def by_seq(
    rows: DataFrame,
    n_rows: int,
    packed_columns: Collection[str] = (),
    for_join: bool = False,
) -> DataFrame:
    """Hash-partition by ``seq`` so that co-partitioned tables join without another shuffle.

    ``packed_columns`` are packed with :func:`pack_columns` for the shuffle. A join can resize a
    shuffle that it reads directly; ``for_join`` prevents this by inserting a rename between them.
    """
    packed_df, unpack_exprs = pack_columns(rows, packed_columns, "moved")
    key = "_seq" if for_join else SEQ
    shuffled_df = packed_df.withColumnRenamed(SEQ, key).repartition(
        partitions_for(n_rows), key
    )
    shuffled_df = shuffled_df.withColumnRenamed(key, SEQ)
    return (
        keep(derive_columns(shuffled_df, unpack_exprs), rows.columns)
        if unpack_exprs
        else shuffled_df
    )


def with_partition_id(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a :data:`PARTITION` column based on each row's ``seq`` range, without shuffling."""
    partition_expr = f"pmod(hash({SEQ} DIV {RUN_LENGTH}), {partitions_for(n_rows)})"
    return derive_columns(rows, {PARTITION: partition_expr})


def repartition_by_seq_range(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by :data:`PARTITION`, using the partition count for ``n_rows`` rows."""
    return rows.repartitionById(partitions_for(n_rows), PARTITION)


def join_by_seq_range(rows: DataFrame, other_df: DataFrame, n_rows: int) -> DataFrame:
    """Left-join on ``seq`` to append the columns that only ``other_df`` has.

    Each range of consecutive ``seq`` values goes to one partition. Adjacent rows tend to share
    order and user values, which compress well only while those rows remain colocated.
    """
    new_columns = [name for name in other_df.columns if name not in rows.columns]
    left_df, right_df = (
        repartition_by_seq_range(with_partition_id(df, n_rows), n_rows)
        for df in (rows, keep(other_df, [SEQ, *new_columns]))
    )
    return left_df.join(right_df, [SEQ, PARTITION], "left").drop(PARTITION)
