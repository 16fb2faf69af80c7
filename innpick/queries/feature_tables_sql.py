"""DuckDB reference SQL for the feature table queries."""

from __future__ import annotations

from collections.abc import Iterable

from innpick.queries.common_sql import (
    CODE_COLUMNS,
    MEAN_COLUMNS,
    render_select_list,
    chunked,
    render_each,
    impute_sql,
    valid_offers_sql,
    nan_to_null_sql,
)
from innpick.queries.group_features_sql import (
    GROUP_FEATURE_EXPRESSIONS,
    OFFER_FEATURE_EXPRESSIONS,
)
from innpick.queries.overview import OUTPUT_FEATURES, OUTPUT_TRAINING_FEATURES
from innpick.queries.row_features_sql import ROW_FEATURE_EXPRESSIONS
from innpick.schema import ID_COLUMNS, VALUE_COLUMNS

_DERIVED = {**ROW_FEATURE_EXPRESSIONS, **GROUP_FEATURE_EXPRESSIONS}
_IMPUTED_COLUMNS = (*VALUE_COLUMNS, *_DERIVED)
_INTEGER_PREFIXES = (
    "is_",
    "in_price",
    "roomservice",
    "roomtag",
    "basic_size",
    "basic_room_size",
)


def _get_downcast_type(name: str) -> str:
    return "INT" if name.startswith(_INTEGER_PREFIXES) else "FLOAT"


def _impute_and_cast_sql(columns: Iterable[str], **type_overrides: str) -> str:
    return render_select_list(
        {
            c: f"coalesce(t.{c}, m.{c}, 0)::{type_overrides.get(c, _get_downcast_type(c))}"
            for c in columns
        }
    )


_CLEANED = f"""
    train_kept AS {valid_offers_sql("train_offers")},
    test_kept AS {valid_offers_sql("test_offers")},
    train_cleaned AS {impute_sql("train_kept", "train_kept")}"""

_TRAINING = f"""{_CLEANED},
    train_features AS (SELECT *, {render_select_list(_DERIVED)} FROM train_cleaned),
    train_means AS (SELECT {render_each("avg($c) AS $c", _IMPUTED_COLUMNS)} FROM train_features)"""

TRAINING_FEATURE_TABLE = f"""
    WITH {_TRAINING}
    SELECT seq, {render_each("$c", ID_COLUMNS)}, orderlabel, {_impute_and_cast_sql(_IMPUTED_COLUMNS)}
    FROM train_features t JOIN train_means m ON true"""

BUILD_FEATURES = f"SELECT {render_each('$c', OUTPUT_TRAINING_FEATURES)} FROM ({TRAINING_FEATURE_TABLE})"

BUILD_SCORING_FEATURES = f"""
    WITH {_TRAINING},
    test_features AS (
        SELECT * REPLACE (basic_room_size::DOUBLE * (SELECT count(*) FROM train_kept)
            / (SELECT count(*) FROM test_kept) AS basic_room_size)
        FROM (SELECT *, {render_select_list(_DERIVED)} FROM {impute_sql("test_kept", "train_kept")}))
    SELECT seq, orderid, uid, basicroomid, roomid,
        {_impute_and_cast_sql(OUTPUT_FEATURES, basic_room_size="FLOAT")}
    FROM test_features t JOIN train_means m ON true"""

_CHUNK_MEAN = "avg($c) OVER (PARTITION BY chunk_no)"
_IMPUTE_AND_CAST_BY_CHUNK = render_select_list(
    {
        name: render_each(
            f"coalesce($c, {_CHUNK_MEAN}, 0)::{_get_downcast_type(name)}", [name]
        )
        for name in OUTPUT_TRAINING_FEATURES
        if name in _IMPUTED_COLUMNS
    }
)
BUILD_FEATURES_BY_CHUNK = f"""
    WITH cleaned AS (
        SELECT * REPLACE (
            {render_each("coalesce($c, 10) AS $c", CODE_COLUMNS)},
            {render_each(f"coalesce($c, {_CHUNK_MEAN}) AS $c", MEAN_COLUMNS)})
        FROM {valid_offers_sql(chunked("train_offers"))})
    SELECT seq, orderid, uid, basicroomid, roomid, orderlabel, {_IMPUTE_AND_CAST_BY_CHUNK}, chunk_no
    FROM (
        SELECT *, {render_select_list(_DERIVED).replace("PARTITION BY", "PARTITION BY chunk_no,")}
        FROM cleaned)"""

_OFFER_FEATURES = render_select_list(
    {
        name: f"({sql})::{_get_downcast_type(name)}"
        for name, sql in OFFER_FEATURE_EXPRESSIONS.items()
    }
)

FEATURE_TABLE_WRITE = (
    f"WITH {_CLEANED} SELECT seq, orderid, {_OFFER_FEATURES} FROM train_cleaned"
)

FEATURE_TABLE_REUSE = f"""
    WITH {_CLEANED}
    SELECT 'train' AS dataset, seq, orderid, true AS reused, {_OFFER_FEATURES} FROM train_cleaned
    UNION ALL
    SELECT 'test', seq, orderid,
        NOT EXISTS (
            SELECT 1 FROM train_kept a FULL JOIN test_kept b USING (seq, orderid)
            WHERE a.seq IS NULL OR b.seq IS NULL),
        {_OFFER_FEATURES}
    FROM {impute_sql("test_kept", "test_kept")}"""

MERGE_OFFER_STATS = f"""
    SELECT basicroomid, roomid, count(*) AS basic_room_size,
        max(room_30days_ordnumratio) AS max_ordnumratio,
        max(room_30days_realratio) AS max_realratio,
        IF(count(DISTINCT alone) = 2, 'updated', max(alone)) AS outcome
    FROM (
        SELECT *, 'kept' AS alone FROM {nan_to_null_sql("train_offers")}
        UNION ALL BY NAME
        SELECT *, 'inserted' AS alone FROM {nan_to_null_sql("test_offers")})
    GROUP BY basicroomid, roomid"""
