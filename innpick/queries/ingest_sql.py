"""DuckDB reference SQL for the ingest queries."""

from __future__ import annotations

from innpick.queries.common_sql import (
    MEAN_COLUMNS,
    render_each,
    impute_sql,
    valid_offers_sql,
)
from innpick.queries.overview import OUTPUT_LABELLED_COLUMNS, OUTPUT_UNLABELLED_COLUMNS
from innpick.schema import OFFER_TYPES

_DECLARED_TYPES = ", ".join(
    f"('{name}', '{dtype}')" for name, dtype in OFFER_TYPES.items()
)
_TYPED_COLUMNS = ", ".join(
    f"(max(cell) FILTER (name = '{name}'))::{dtype} AS {name}"
    for name, dtype in OFFER_TYPES.items()
)

_VALIDATED_LINES = f"""
    split_lines AS (
        SELECT *, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS fields,
            seq = min(seq) OVER (PARTITION BY file_name) AS is_header
        FROM offer_lines
        WHERE starts_with(file_name, 'train') OR starts_with(file_name, 'test')),
    wanted AS (
        SELECT file_name, len(fields) AS n_header_fields, name, kind,
            list_position(fields, name) AS place
        FROM split_lines JOIN (VALUES {_DECLARED_TYPES}) declared(name, kind)
            ON name <> 'orderlabel' OR starts_with(file_name, 'train')
        WHERE is_header),
    line_cells AS (
        SELECT seq, name, kind, place, len(fields) AS n_fields, n_header_fields,
            CASE WHEN fields[place] NOT IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan')
                THEN fields[place] END AS cell
        FROM split_lines JOIN wanted USING (file_name)
        WHERE NOT is_header AND fields <> ['']),
    judged AS (
        SELECT seq, max(n_fields)::INT AS n_fields, CASE
            WHEN bool_or(place IS NULL) THEN 'missing_column'
            WHEN bool_or(n_fields <> n_header_fields) THEN 'field_count'
            WHEN bool_or(kind = 'string'
                AND NOT regexp_full_match(split_part(cell, '_', 2), '[0-9]{{1,18}}')
                AND cell IS NOT NULL) THEN 'bad_id'
            WHEN bool_or(kind = 'int' AND NOT regexp_full_match(cell, '-?[0-9]{{1,9}}')
                OR kind = 'double'
                AND NOT regexp_full_match(cell, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
                THEN 'bad_number'
            END AS reason
        FROM line_cells GROUP BY seq)"""


def _accepted_offers_sql(file_prefix: str) -> str:
    return f"""(
        SELECT seq, {_TYPED_COLUMNS}
        FROM line_cells JOIN judged USING (seq) JOIN offer_lines USING (seq)
        WHERE reason IS NULL AND starts_with(file_name, '{file_prefix}')
        GROUP BY seq)"""


INGEST_TRAIN_FILES = f"""
    WITH {_VALIDATED_LINES} SELECT {render_each("$c", OUTPUT_LABELLED_COLUMNS)} FROM {_accepted_offers_sql("train")}"""

LOAD_TEST_FILES = f"""
    WITH {_VALIDATED_LINES}, offers AS {valid_offers_sql(_accepted_offers_sql("test"))}
    SELECT {render_each("$c", OUTPUT_UNLABELLED_COLUMNS)}
    FROM (SELECT * REPLACE ({render_each("$c::FLOAT AS $c", MEAN_COLUMNS)})
        FROM {impute_sql("offers", "offers")})"""

INGEST_REJECTS = f"""
    WITH {_VALIDATED_LINES}
    SELECT seq, file_name, reason, n_fields, line
    FROM judged JOIN offer_lines USING (seq) WHERE reason IS NOT NULL"""
