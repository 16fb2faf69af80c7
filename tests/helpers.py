from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import derive_columns
from innpick.schema import TABLE_TYPES, to_ddl
from innpick.session import create_local_dataframe
from innpick.sources.catalog import table_path


@contextmanager
def large_table_plans(spark: SparkSession):
    """Disable auto-broadcast joins and partition coalescing to get large-table query plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def make_dataframe(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a multi-partition DataFrame so that tests cannot rely on row order."""
    return create_local_dataframe(spark, rows, schema).repartition(3)


def offers(spark: SparkSession, *rows: dict, table: str = "train_offers") -> DataFrame:
    """Create an offers DataFrame with ``seq`` starting at 1 and nulls for unspecified columns."""
    types = TABLE_TYPES[table]
    records = ({"seq": seq, **row} for seq, row in enumerate(rows, start=1))
    return make_dataframe(
        spark, to_ddl(types), *(tuple(map(row.get, types)) for row in records)
    )


def with_failing_column(df: DataFrame, name: str, condition: str) -> DataFrame:
    """Make column ``name`` raise an error where ``condition`` holds, to fail a job midway."""
    return derive_columns(
        df, {name: f"IF({condition}, raise_error('stopped by the test'), {name})"}
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop every shuffle output and cached block, as if all executors had been replaced."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its formatted final plan, including the stages that ran."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Execute ``df`` and return the output column names of each shuffle stage."""
    outputs = re.findall(
        r"\) ShuffleQueryStage\nOutput \[\d+\]: (.*)", get_final_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in outputs]


def pairwise_auc(scores, labels) -> float:
    """Compute the AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def hit_rate(scored: pd.DataFrame) -> float:
    picks = scored.sort_values(
        ["score", "seq"], ascending=[False, True]
    ).drop_duplicates("orderid")
    return (picks.orderlabel == 1).mean()


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ``seq`` order."""
    return [
        value
        for _, value in sorted(df.select("seq", name).collect(), key=lambda r: r[0])
    ]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = tuple(TABLE_TYPES)
) -> pa.Table:
    with duckdb.connect() as conn:
        for name in tables:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            rtol = 2e-7 if field.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=rtol, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_one_offered_room_per_order(predictions: pd.DataFrame, offers: pd.DataFrame):
    offered_pairs = {
        (f"ORDER_{o}", f"ROOM_{r}") for o, r in zip(offers.orderid, offers.roomid)
    }
    assert sorted(predictions.orderid) == sorted(
        {order_id for order_id, _ in offered_pairs}
    )
    assert set(zip(predictions.orderid, predictions.predict_roomid)) <= offered_pairs
