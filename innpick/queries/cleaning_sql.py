"""DuckDB reference SQL for the cleaning queries."""

from __future__ import annotations

from innpick.queries.cleaning import CHUNK_FILLED_COLUMNS, FALLBACK_COLUMNS
from innpick.queries.common_sql import (
    CHUNKED_OFFERS,
    CODE_COLUMNS,
    TRAIN_OFFERS,
    cells,
    render_each,
    impute_sql,
    parse_id_sql,
    valid_offers_sql,
)
from innpick.queries.overview import OUTPUT_LABELLED_COLUMNS
from innpick.schema import ID_COLUMNS

PARSE_IDS = f"""
    SELECT *, {render_each("$c IS NULL", ID_COLUMNS, " OR ")} AS malformed
    FROM (SELECT seq, {render_each(parse_id_sql("$c") + " AS $c", ID_COLUMNS)} FROM train_offers)"""

CLEAN_OFFERS = f"""
    WITH kept AS {valid_offers_sql("train_offers")}
    SELECT {render_each("$c", OUTPUT_LABELLED_COLUMNS)} FROM {impute_sql("kept", "kept")}"""

FIT_FILL_VALUES = f"""
    SELECT column_name,
        IF(column_name IN ({render_each("'$c'", CODE_COLUMNS)}), 'constant', 'mean') AS fill_rule,
        count(*) - count(value) AS n_missing,
        count(value) AS n_present,
        IF(fill_rule = 'constant', 10, avg(value)) AS fill_value
    FROM {cells(valid_offers_sql("train_offers"))} GROUP BY column_name"""

_MODE = """(SELECT $c FROM offers WHERE $c IS NOT NULL
    GROUP BY $c ORDER BY count(*) DESC, $c LIMIT 1)"""
IMPUTE_MODE = f"""
    WITH offers AS {TRAIN_OFFERS}
    SELECT seq, {render_each(f"coalesce($c, {_MODE}) AS $c", FALLBACK_COLUMNS)} FROM offers"""

IMPUTE_BY_RULE = f"""
    WITH offers AS {valid_offers_sql("train_offers")},
    by_mode AS (SELECT seq, {render_each(f"coalesce($c, {_MODE}) AS $c", FALLBACK_COLUMNS)} FROM offers),
    by_name AS (SELECT * EXCLUDE ({render_each("$c", FALLBACK_COLUMNS)}) FROM {impute_sql("offers", "offers")})
    SELECT {render_each("$c", OUTPUT_LABELLED_COLUMNS)} FROM by_name JOIN by_mode USING (seq)"""

IMPUTE_MEDIAN = f"""
    WITH offers AS {TRAIN_OFFERS}
    SELECT seq,
        {render_each("coalesce($c, (SELECT median($c::DOUBLE) FROM offers)) AS $c", FALLBACK_COLUMNS)}
    FROM offers"""

FILL_FORWARD = f"""
    SELECT seq, {render_each("last_value($c IGNORE NULLS) OVER (ORDER BY seq) AS $c", FALLBACK_COLUMNS)}
    FROM {TRAIN_OFFERS}"""

FILL_BACKWARD = f"""
    SELECT seq,
        {render_each("last_value($c IGNORE NULLS) OVER (ORDER BY seq DESC) AS $c", FALLBACK_COLUMNS)}
    FROM {TRAIN_OFFERS}"""

IMPUTE_BY_CHUNK = f"""
    SELECT seq, chunk_no,
        {render_each("coalesce($c, avg($c) OVER (PARTITION BY chunk_no)) AS $c", CHUNK_FILLED_COLUMNS)}
    FROM {CHUNKED_OFFERS}"""
