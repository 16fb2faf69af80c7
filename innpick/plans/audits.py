"""Data quality checks on offers: order integrity, drift, unseen ids and per-column AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innpick.functions.ids import id_number
from innpick.operators.distributions import (
    COLUMN_NAME,
    COLUMN_NO,
    VALUE,
    profile_columns,
    attach_column_names,
    unpivot_non_null_values,
)
from innpick.operators.metrics import roc_auc
from innpick.operators.ordering import ArrivalOrder
from innpick.schema import (
    BOOKED,
    KEY_COLUMNS,
    LABEL,
    LABELLED,
    ORDER,
    ROOM,
    SEQ,
    USER,
    VALUE_COLUMNS,
)
from innpick.session import create_local_dataframe, run_concurrently


def find_invalid_orders(offers: DataFrame) -> DataFrame:
    """Return orders that lack any of: exactly one booking, one user, unique rooms, contiguous rows.

    Ids are wrapped in structs so that null counts as a distinct value.
    """
    arrival_order = ArrivalOrder(offers.select(SEQ, ORDER, USER, ROOM, LABEL))
    order_stats = (
        arrival_order.with_nearest({"previous": f"struct({ORDER})"})
        .groupBy(ORDER)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({BOOKED}) AS n_booked"),
            F.expr(f"count(DISTINCT struct({ROOM})) AS n_rooms"),
            F.expr(f"count(DISTINCT struct({USER})) AS n_users"),
            F.expr(f"count_if(NOT previous <=> struct({ORDER})) AS n_runs"),
        )
    )
    return order_stats.filter(
        "n_booked != 1 OR n_rooms < n_rows OR n_users > 1 OR n_runs > 1"
    )


def compute_column_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return each column's missing rate and mean in train and test, and the shift in the mean."""
    train, test = run_concurrently(
        train_df.sparkSession,
        [
            lambda: profile_columns(train_df, columns),
            lambda: profile_columns(test_df, columns),
        ],
    )
    report = [
        (c, train[c].missing_share, test[c].missing_share, train[c].mean, test[c].mean)
        for c in columns
    ]
    schema = (
        f"{COLUMN_NAME} string, train_missing double, test_missing double,"
        " train_mean double, test_mean double"
    )
    return create_local_dataframe(train_df.sparkSession, report, schema).selectExpr(
        "*", "test_mean - train_mean AS mean_shift"
    )


def count_unseen_ids(
    train_df: DataFrame, test_df: DataFrame, id_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """For each id column, count the test ids unseen in training and the rows that contain them."""

    def unpivot_ids(offers: DataFrame, in_train: bool) -> DataFrame:
        parsed_ids = F.expr(f"array({', '.join(map(id_number, id_columns))})")
        ids_df = offers.select(F.posexplode(parsed_ids).alias(COLUMN_NO, "id")).filter(
            "id != 0"
        )
        return ids_df.withColumn("in_train", F.lit(in_train))

    test_ids = (
        unpivot_ids(train_df, True)
        .union(unpivot_ids(test_df, False))
        .groupBy(COLUMN_NO, "id")
        .agg(
            F.expr("count_if(NOT in_train) AS n"), F.expr("NOT any(in_train) AS unseen")
        )
        .filter("n > 0")
    )
    counts = test_ids.groupBy(COLUMN_NO).agg(
        F.expr("count(*) AS n_ids"),
        F.expr("count_if(unseen) AS n_unseen_ids"),
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(n) FILTER (WHERE unseen) AS n_unseen_rows"),
    )
    return (
        attach_column_names(counts, id_columns)
        .fillna(0)
        .withColumnRenamed(COLUMN_NAME, "id_column")
    )


def compute_column_aucs(
    offers: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Compute the exact ROC AUC of each column used as a score, in one pass over the offers."""
    unpivoted_df = unpivot_non_null_values(
        offers.filter(LABELLED), columns, carry=[LABEL]
    )
    aucs = roc_auc(unpivoted_df, [COLUMN_NO], score=VALUE)
    return attach_column_names(aucs, columns).fillna(0, ["n_positive", "n_negative"])
