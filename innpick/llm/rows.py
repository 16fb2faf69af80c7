"""Build compact row keys and apply per-key results back to the full document rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innpick.functions.expressions import quoted
from innpick.session import checkpointed

ROW_KEY = "row_key"

REPEATS_PER_LOT = 1 << 16


def row_key(content: Sequence[str] = ("text",)) -> Column:
    """Build a non-null key that sorts by ``doc_id``, nulls last, and is stable across task retries.

    A hash of the ``content`` columns distinguishes rows with duplicate or null ids. Rows with the
    same id and content share a key, and the operators treat them as duplicate rows.
    """
    hash_inputs = [part for name in content for part in (F.col(name), F.isnull(name))]
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(*hash_inputs).alias("content"),
    ).alias(ROW_KEY)


def extract_doc_id(key: str = ROW_KEY) -> Column:
    """Extract ``doc_id`` from a row key."""
    return F.col(key)["doc_id"].alias("doc_id")


def count_rows_per_id(docs: DataFrame) -> DataFrame:
    """Count ``n_rows`` per id, giving an upper bound on duplicate rows without reading the text."""
    return docs.groupBy("doc_id").agg(F.count("*").alias("n_rows"))


def replicate_rows(df: DataFrame, upper_bounds: DataFrame) -> DataFrame:
    """Each row ``n_rows`` times, which must be positive, numbered from 0 in ``repeat_no``.

    Repeats are made in lots of bounded size. If a row may need several, by the ``n_rows`` of the
    narrow table ``bounds``, the lots are first dealt over all tasks.
    """
    batches = df.selectExpr(
        "*", f"explode(sequence(0, n_rows - 1, {REPEATS_PER_LOT})) AS repeat_no"
    )
    if upper_bounds.filter(F.col("n_rows") > REPEATS_PER_LOT).count():
        batches = batches.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    repeat_expr = f"explode(sequence(repeat_no, least(repeat_no + {REPEATS_PER_LOT}, n_rows) - 1))"
    return batches.withColumn("repeat_no", F.expr(repeat_expr))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct, replacing columns of the same name.

    The struct is expanded by a generator so that downstream filters on a field do not recompute it.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct_col)))


def replicate_rows_by_key(
    docs: DataFrame, counts: DataFrame, content: Sequence[str] = ("text",)
) -> DataFrame:
    """Replicate each row of ``docs`` by the sum of ``copies`` for its key in ``counts``.

    The text is shuffled once, and rows are deduplicated by key before the shuffle. If duplicates
    differ in other columns, a hash of those columns is the tie-breaker.
    """
    other_cols = [quoted(name) for name in docs.columns if name.lower() not in content]
    packed = docs.select(
        row_key(content),
        F.struct("*").alias("row"),
        F.xxhash64(F.to_json(F.struct(*other_cols))).alias("choice"),
    )
    deduplicated = packed.groupBy(ROW_KEY).agg(F.min_by("row", "choice").alias("row"))
    totals = (
        counts.filter("copies > 0")
        .groupBy(ROW_KEY)
        .agg(F.sum("copies").alias("n_rows"))
    )
    totals = checkpointed(totals)
    return replicate_rows(deduplicated.join(totals, ROW_KEY), totals).select("row.*")


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``keep_flags``."""
    return replicate_rows_by_key(
        docs, keep_flags.select(ROW_KEY, F.col("kept").cast("int").alias("copies"))
    )
