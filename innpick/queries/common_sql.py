"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favours simplicity over scalability and uses windows over entire groups. It
imports column names from the library but reuses none of its expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from innpick.schema import ID_COLUMNS, OFFER_TYPES, VALUE_COLUMNS

# Detect NaN by casting to text: Parquet statistics omit NaN, so DuckDB may fold isnan() to false.
_NAN_AS_NULL = "IF($c::VARCHAR LIKE '%nan', NULL, $c)"

SCORE_NAN_AS_NULL = _NAN_AS_NULL.replace("$c", "score")
SCORE_DESC_ORDER = f"{SCORE_NAN_AS_NULL} DESC NULLS LAST, seq"

CODE_COLUMNS = [
    name for name in VALUE_COLUMNS if name.startswith(("roomservice", "roomtag"))
]
MEAN_COLUMNS = [name for name in VALUE_COLUMNS if name not in CODE_COLUMNS]
DOUBLE_COLUMNS = [name for name in VALUE_COLUMNS if OFFER_TYPES[name] == "double"]


def render_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``$c``, and join the results."""
    return separator.join(template.replace("$c", str(name)) for name in names)


def render_select_list(expressions: Mapping[str, str]) -> str:
    """Render a SELECT list from a mapping of aliases to expressions."""
    return ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())


def parse_id_sql(column: str) -> str:
    """Return SQL that parses a prefixed id as an integer: 0 if missing, null if malformed."""
    token = f"split_part({column}, '_', 2)"
    return f"""CASE WHEN {column} IS NULL OR {column} = '' THEN 0
        WHEN regexp_full_match({token}, '[0-9]{{1,18}}') THEN TRY_CAST({token} AS BIGINT) END"""


def nan_to_null_sql(table: str) -> str:
    """Return a subquery that replaces NaN with null in an offer table."""
    replacements = render_each(f"{_NAN_AS_NULL} AS $c", DOUBLE_COLUMNS)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def valid_offers_sql(table: str) -> str:
    """Return a subquery that parses ids, replaces NaN with null and drops rows with malformed ids."""
    parsed_ids = render_each(parse_id_sql("$c") + " AS $c", ID_COLUMNS)
    return f"""(
        SELECT * FROM (SELECT * REPLACE ({parsed_ids}) FROM {nan_to_null_sql(table)})
        WHERE {render_each("$c IS NOT NULL", ID_COLUMNS, " AND ")})"""


def impute_sql(table: str, fit_table: str) -> str:
    """Return a subquery that imputes codes with 10 and other columns with ``fit_table``'s means."""
    return f"""(
        SELECT t.* REPLACE (
            {render_each("coalesce(t.$c, 10) AS $c", CODE_COLUMNS)},
            {render_each("coalesce(t.$c::DOUBLE, m.$c) AS $c", MEAN_COLUMNS)})
        FROM {table} t
        JOIN (SELECT {render_each("avg($c) AS $c", MEAN_COLUMNS)} FROM {fit_table}) m ON true)"""


def cells(table: str, *passthrough_columns: str) -> str:
    """Return a subquery that unpivots the value columns to ``(column_name, value)``, keeping nulls."""
    return f"""(
        SELECT {render_each("$c, ", passthrough_columns, "")}
            unnest([{render_each("'$c'", VALUE_COLUMNS)}]) AS column_name,
            unnest([{render_each("$c::DOUBLE", VALUE_COLUMNS)}]) AS value
        FROM {table})"""


def chunked(table: str) -> str:
    """Return a subquery that numbers the rows and assigns each to one of eight chunks."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY seq) AS row_no,
            ((row_no - 1) // ((count(*) OVER () + 7) // 8))::INT AS chunk_no
        FROM {table})"""


TRAIN_OFFERS = nan_to_null_sql("train_offers")
CHUNKED_OFFERS = chunked(TRAIN_OFFERS)
