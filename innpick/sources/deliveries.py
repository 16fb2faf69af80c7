"""Ingest raw offers: tab-separated files named ``train*`` or ``test*``, each with a header.

Files differ in column order, extra columns, null markers and line endings. Spark's CSV reader maps
columns by position and does not report why a line is malformed, so lines are split here with SQL
functions and mapped to columns using each file's own header.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from innpick.functions.expressions import derive_columns, raise_error_expr
from innpick.functions.ids import any_malformed
from innpick.operators.grouping import GROUP_ROWS, join_group_stats, compute_group_stats
from innpick.schema import (
    ID_COLUMNS,
    LABEL,
    OFFER_TYPES,
    SEQ,
    TABLE_TYPES,
    require_types,
)

TRAIN_FILES = "train"
TEST_FILES = "test"
REJECT_TYPES = {
    SEQ: "bigint",
    "file_name": "string",
    "reason": "string",
    "n_fields": "int",
    "line": "string",
}

# Field values that are parsed as null.
NULL_MARKERS = ("", "NULL", "NA", "N/A", "NaN", "nan")

# Valid numeric formats. A cast alone would also accept "320d" or " 7".
NUMBER_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "double": "-?[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?",
}

_FILE_PATTERN = f"{{{TRAIN_FILES},{TEST_FILES}}}*"
_IS_TEST_FILE = f"startswith(file_name, '{TEST_FILES}')"
_BLOCK = ("file_path", "file_name", "block_start", "block_length")
_LAYOUT = "layout"


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*" if _is_line_table(path) else _FILE_PATTERN
    )
    hash_sql = "bit_xor(xxhash64(path, length, modificationTime))"
    return files_df.selectExpr(f"hex(coalesce({hash_sql}, 0))").first()[0]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(seq, file_name, line)`` from a folder of raw files or from a ``.parquet`` table.

    Lines read from a folder also include their file's layout, since file names may not be unique
    across subfolders.
    """
    if not _is_line_table(path):
        return read_text_files(spark, path, of_header={_LAYOUT: _header_layout_sql()})
    df = spark.read.parquet(path)
    require_types(df, TABLE_TYPES["offer_lines"], path)
    df = df.select(*TABLE_TYPES["offer_lines"])
    # Parsing costs far more than reading, so repartition small tables to use all cores.
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, SEQ)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_text_files(
    spark: SparkSession,
    folder: str,
    pattern: str = _FILE_PATTERN,
    of_header: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a folder's files as lines, numbered from 1 by file path and then by line position.

    Large files are split into blocks and read in parallel. One pass aggregates each block's line
    count and first line, and a join adds the block offset to every line, so ``seq`` is independent
    of the input splits. Training files sort first, so their ``seq`` values are also independent of
    the test files. ``of_header`` maps extra column names to SQL expressions, evaluated once per
    block over its file's ``header`` and ``header_seq``.
    """
    of_header = of_header or {}
    df = spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block_start",
        "_metadata.file_block_length AS block_length",
        "monotonically_increasing_id() AS read_no",
        "value AS line",
    )
    joined_df = df.join(
        derive_columns(_summarize_blocks(df), of_header), list(_BLOCK), "left"
    )
    # Both scans are planned together, so their splits should match. If they don't, fail rather
    # than assign a wrong seq.
    seq_sql = f"""IF(read_no - first_read_no BETWEEN 0 AND {GROUP_ROWS} - 1,
        first_seq + read_no - first_read_no,
        {raise_error_expr("the files changed while they were read")})"""
    return joined_df.selectExpr(f"{seq_sql} AS {SEQ}", "file_name", "line", *of_header)


def _summarize_blocks(df: DataFrame) -> DataFrame:
    """Return each block's first ``read_no`` and ``seq``, along with its file's header.

    The windows process only one row per block, as many as Spark itself lists to plan the scan.
    """
    block_aggs = {
        "first_read_no": "min(read_no)",
        "header": "min_by(IF(block_start = 0, line, ''), read_no)",
    }
    global_window = f"ORDER BY {_IS_TEST_FILE}, file_path, block_start"
    file_window = "PARTITION BY file_path ORDER BY block_start"
    seq_exprs = {
        "first_seq": f"sum({GROUP_ROWS}) OVER ({global_window}) - {GROUP_ROWS} + 1"
    }
    header_exprs = {
        "header": f"first(header) OVER ({file_window})",
        "header_seq": f"min(first_seq) OVER ({file_window})",
    }
    return derive_columns(
        derive_columns(compute_group_stats(df, _BLOCK, block_aggs), seq_exprs),
        header_exprs,
    )


def filter_by_file_prefix(df: DataFrame, *prefixes: str) -> DataFrame:
    """Keep the lines whose file name starts with one of ``prefixes``."""
    return df.filter(
        " OR ".join(f"startswith(file_name, '{prefix}')" for prefix in prefixes)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into the :data:`REJECT_TYPES` columns and the typed offer columns.

    ``reason`` is null for valid lines. For rejected lines it is the first failed check among
    ``missing_column``, ``field_count``, ``bad_id`` and ``bad_number``, and the offer columns are
    null. Headers and empty lines are dropped. Labels in test files are ignored.
    """
    data_lines_df = (
        _with_layouts(lines_df)
        .select(SEQ, "file_name", "line", f"{_LAYOUT}.*")
        .filter(f"{SEQ} != header_seq AND line NOT IN ('', char(13))")
        .selectExpr("*", f"{_split_fields_sql('line')} AS fields")
    )
    raw_fields_df = data_lines_df.selectExpr(
        SEQ,
        "file_name",
        "line",
        "size(fields) AS n_fields",
        "n_header_fields",
        "has_all_columns",
        *(
            f"{_extract_cell_sql(index)} AS {name}"
            for index, name in enumerate(OFFER_TYPES)
        ),
    )
    reason_sql = f"""CASE
        WHEN NOT has_all_columns THEN 'missing_column'
        WHEN n_fields != n_header_fields THEN 'field_count'
        WHEN {any_malformed(ID_COLUMNS)} THEN 'bad_id'
        WHEN NOT ({" AND ".join(map(_all_cells_valid_sql, NUMBER_PATTERNS))}) THEN 'bad_number'
    END"""
    # explode() blocks predicate pushdown on reason, which would repeat the split for every cell.
    validated_df = raw_fields_df.selectExpr(
        "*", f"explode(array({reason_sql})) AS reason"
    )
    casts = (
        f"{dtype}(IF(reason IS NULL, {c}, NULL)) AS {c}"
        for c, dtype in OFFER_TYPES.items()
    )
    return validated_df.selectExpr(*REJECT_TYPES, *casts)


def _split_fields_sql(line: str) -> str:
    stripped_line = (
        f"IF(endswith({line}, char(13)), left({line}, length({line}) - 1), {line})"
    )
    return f"split({stripped_line}, char(9), -1)"


def _extract_cell_sql(column_index: int) -> str:
    field = f"get(fields, positions[{column_index}])"
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"IF({field} IN ({markers}), NULL, {field})"


def _with_layouts(df: DataFrame) -> DataFrame:
    """Add each line's file layout if missing. In a line table, ``file_name`` identifies a file."""
    if _LAYOUT in df.columns:
        return df
    header_aggs = {"header_seq": f"min({SEQ})", "header": f"min_by(line, {SEQ})"}
    layouts_df = derive_columns(
        compute_group_stats(df, ["file_name"], header_aggs),
        {_LAYOUT: _header_layout_sql()},
    )
    return join_group_stats(df, layouts_df.drop(*header_aggs), ["file_name"])


def _header_layout_sql() -> str:
    """Build SQL for each offer column's position in ``header``; -1 if missing or ignored."""
    names = "array(" + ", ".join(f"'{name}'" for name in OFFER_TYPES) + ")"
    is_ignored = f"(name = '{LABEL}' AND {_IS_TEST_FILE})"
    return f"""transform(array({_split_fields_sql("header")}), cells -> struct(
        header_seq,
        size(cells) AS n_header_fields,
        forall({names}, name -> {is_ignored} OR array_contains(cells, name)) AS has_all_columns,
        transform({names}, name -> IF({is_ignored}, -1, int(array_position(cells, name)) - 1))
            AS positions))[0]"""


def _all_cells_valid_sql(kind: str) -> str:
    """Build SQL that validates all non-null cells of type ``kind`` with a single regex match."""
    columns = ", ".join(name for name, dtype in OFFER_TYPES.items() if dtype == kind)
    return f"concat_ws(char(9), '', {columns}) RLIKE r'^(?:\\t{NUMBER_PATTERNS[kind]})*+\\z'"
