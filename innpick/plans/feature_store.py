"""Storage for group features, which are expensive to compute, and incremental offer statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import (
    derive_columns,
    keep,
    downcast_types,
    nan_to_null_expr,
)
from innpick.operators.group_features import (
    GROUP_FEATURE_INPUTS,
    GROUP_FEATURES,
    MODEL_FEATURE_FAMILIES,
    OFFER_COUNT,
    OFFER_FEATURE_FAMILIES,
    OFFER_FEATURES,
)
from innpick.operators.grouping import add_group_features
from innpick.schema import KEY_COLUMNS, ORDER, ROOM, ROOM_TYPE, SEQ
from innpick.sources.tables import Table, staged

ROW_KEY_COLUMNS = (SEQ, ORDER)


@dataclass(frozen=True)
class SavedFeatures:
    """Features read from a table, one row per ``seq``, and whether an earlier result was reused."""

    rows: DataFrame
    reused: bool


def offer_features(cleaned_df: DataFrame, wide_counts: bool = False) -> DataFrame:
    """Return ``seq``, ``orderid`` and the 19 order and room-type features, downcast to 32 bits.

    A count that overflows raises an error, unless ``wide_counts`` keeps the counts as bigints.
    """
    inputs = staged(keep(cleaned_df, [SEQ, *GROUP_FEATURE_INPUTS]))
    features = add_group_features(inputs, OFFER_FEATURE_FAMILIES)
    return downcast_types(
        keep(features, [*ROW_KEY_COLUMNS, *OFFER_FEATURES]),
        ROW_KEY_COLUMNS,
        wide_counts,
    )


def has_same_keys(
    saved_df: DataFrame, df: DataFrame, identity: Sequence[str] = ROW_KEY_COLUMNS
) -> bool:
    """Return whether both DataFrames have exactly the same rows in their ``identity`` columns.

    Some features span orders, so adding or removing one row can change those of any other row.
    """
    union_df = keep(saved_df, identity).withColumn("balance", F.lit(1))
    union_df = union_df.union(keep(df, identity).withColumn("balance", F.lit(-1)))
    count_diffs = union_df.groupBy(*identity).agg(F.sum("balance").alias("balance"))
    return count_diffs.filter("balance != 0").isEmpty()


def load_or_compute_features(
    df: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    output_table: Table,
    candidate_table: Table | None = None,
    identity: Sequence[str] = ROW_KEY_COLUMNS,
) -> SavedFeatures:
    """Load features whose keys match ``df``, or compute them and save them to ``output_table``.

    ``candidate_table``, if given, is checked before ``output_table``.
    """
    for table in (candidate_table, output_table):
        if table is not None and table.exists():
            saved_df = table.read()
            if has_same_keys(saved_df, df, identity):
                return SavedFeatures(saved_df, reused=True)
    return SavedFeatures(output_table.replace(compute(df)), reused=False)


def load_or_compute_group_features(
    cleaned_df: DataFrame, table: Table
) -> SavedFeatures:
    """Return all 22 group features in full precision, saved in ``table`` for reuse after a restart.

    Each row is saved with a hash of its inputs, to detect corrected data under the same ids.
    The hash uses 32-bit values, because imputed means may differ in their last bits between runs.
    """
    input_exprs = (
        name if name in KEY_COLUMNS else f"float({name})"
        for name in GROUP_FEATURE_INPUTS
    )
    hash_exprs = {"inputs_hash": f"xxhash64({', '.join(input_exprs)})"}
    hashed_df = derive_columns(
        keep(cleaned_df, [SEQ, *GROUP_FEATURE_INPUTS]), hash_exprs
    )
    key_columns = (*ROW_KEY_COLUMNS, "inputs_hash")

    def compute(df: DataFrame) -> DataFrame:
        # Hashes do not compress, so drop the column and recompute it after the shuffles.
        features = add_group_features(
            staged(df.drop(*hash_exprs)), MODEL_FEATURE_FAMILIES, in_runs=True
        )
        return keep(
            derive_columns(features, hash_exprs), [*key_columns, *GROUP_FEATURES]
        )

    result = load_or_compute_features(hashed_df, compute, table, identity=key_columns)
    return SavedFeatures(keep(result.rows, [SEQ, *GROUP_FEATURES]), result.reused)


def join_by_seq(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join on ``seq``, adding only the columns that ``left_df`` does not already have."""
    new_columns = [name for name in right_df.columns if name not in left_df.columns]
    return left_df.join(keep(right_df, [SEQ, *new_columns]), SEQ, "left")


def join_by_seq_checked(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Run :func:`join_by_seq`, guarding against fan-out by raising on duplicate ``seq`` values."""
    joined_df = join_by_seq(left_df, right_df)
    n_rows, n_distinct = joined_df.agg(F.count("*"), F.count_distinct(SEQ)).first()
    if n_rows != n_distinct:
        raise ValueError(
            f"attaching saved features turned {n_distinct} rows into {n_rows}"
        )
    return joined_df


def merge_offer_stats(table: Table, offers: DataFrame, delivery_id: str) -> DataFrame:
    """Merge a delivery into the stored count and maximum popularity ratios of each offer.

    Only the delivery and the stored statistics are read. ``delivery_id`` is committed in the same
    write as the statistics, so the merge is idempotent, even after an interruption. ``outcome``
    records what the last merge did to each row.
    """
    label = f"delivery-{delivery_id}"
    if label in table.labels():
        return table.read()
    partial_stats = offers.selectExpr(
        ROOM_TYPE,
        ROOM,
        f"1L AS {OFFER_COUNT}",
        f"{nan_to_null_expr('room_30days_ordnumratio')} AS max_ordnumratio",
        f"{nan_to_null_expr('room_30days_realratio')} AS max_realratio",
        "true AS is_new",
    )
    if table.exists():
        partial_stats = partial_stats.unionByName(
            table.read().drop("outcome").withColumn("is_new", F.lit(False))
        )
    outcome_expr = "IF(every(is_new), 'inserted', IF(any(is_new), 'updated', 'kept'))"
    merged_df = partial_stats.groupBy(ROOM_TYPE, ROOM).agg(
        F.sum(OFFER_COUNT).alias(OFFER_COUNT),
        F.max("max_ordnumratio").alias("max_ordnumratio"),
        F.max("max_realratio").alias("max_realratio"),
        F.expr(outcome_expr).alias("outcome"),
    )
    return table.replace(merged_df, label)
