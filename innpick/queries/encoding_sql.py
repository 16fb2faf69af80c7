"""DuckDB reference SQL for the encoding queries."""

from __future__ import annotations

from innpick.operators.encoding import COLUMN_PAIRS, INPUT_COLUMNS
from innpick.queries.common_sql import render_each, parse_id_sql

_CODES = render_each("coalesce($c, 10) AS $c", INPUT_COLUMNS)
_TRAIN = f"""(
    SELECT seq, (coalesce({parse_id_sql("orderid")}, 0) % 2)::INT AS fold,
        (orderlabel IS NOT DISTINCT FROM 1)::INT AS booked, {_CODES}
    FROM train_offers)"""

_PAIR_MATCH_CONDITION = (
    "t.roomtag_{i} = o.roomtag_{i} AND t.roomservice_{j} = o.roomservice_{j}"
)
_CROSS_CODE = "t.roomtag_{i}::BIGINT * 10 + t.roomservice_{j}"
_CODE_NAME = "roomtag_service_{i}_{j}"
_RATE_NAME = "roomtag_service_{i}_{j}_tri_ratio"


def _render_per_pair(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(i=i, j=j) for i, j in COLUMN_PAIRS)


_PAIR_COUNTS = """
    SELECT {i} AS tag_no, {j} AS service_no, roomtag_{i} AS tag_code,
        roomservice_{j} AS service_code, count(*) AS n_rows, sum(booked)::BIGINT AS n_booked,
        avg(booked) AS rate
    FROM train GROUP BY tag_code, service_code"""
TARGET_RATE_FIT = (
    f"WITH train AS {_TRAIN} {_render_per_pair(_PAIR_COUNTS, ' UNION ALL ')}"
)

_IN_SAMPLE_ENCODING = f"""{_CROSS_CODE} AS {_CODE_NAME},
    avg(booked) OVER (PARTITION BY roomtag_{{i}}, roomservice_{{j}}) AS {_RATE_NAME}"""
ENCODE_TRAINING_OFFERS = (
    f"SELECT seq, {_render_per_pair(_IN_SAMPLE_ENCODING)} FROM {_TRAIN} t"
)

_LOOKUP_ENCODING = f"""(SELECT max({_CROSS_CODE}) FROM train t WHERE {_PAIR_MATCH_CONDITION}) AS {_CODE_NAME},
    (SELECT avg(booked) FROM train t WHERE {_PAIR_MATCH_CONDITION}) AS {_RATE_NAME}"""
ENCODE_TEST_OFFERS = f"""
    WITH train AS {_TRAIN}
    SELECT seq, {_render_per_pair(_LOOKUP_ENCODING)} FROM (SELECT seq, {_CODES} FROM test_offers) o"""

_OUT_OF_FOLD_RATE = f"""
    (SELECT avg(booked) FROM train t WHERE {_PAIR_MATCH_CONDITION} AND t.fold = 1 - o.fold) AS {_RATE_NAME}"""
TARGET_RATE_OUT_OF_FOLD = f"""
    WITH train AS {_TRAIN} SELECT seq, fold, {_render_per_pair(_OUT_OF_FOLD_RATE)} FROM train o"""
