"""DuckDB reference SQL for the room selection and submission queries."""

from __future__ import annotations

from innpick.queries.common_sql import (
    SCORE_DESC_ORDER,
    SCORE_NAN_AS_NULL,
    parse_id_sql,
    nan_to_null_sql,
)

_IS_PICK = f"row_number() OVER (PARTITION BY orderid ORDER BY {SCORE_DESC_ORDER}) = 1"
_PREFIXED_IDS = "'ORDER_' || orderid AS orderid, 'ROOM_' || roomid AS predict_roomid"
_DISTINCT_SCORES = "(SELECT DISTINCT * FROM offer_scores)"

RULE_BASED_PREDICTION = f"""
    WITH scores AS (
        SELECT seq, {parse_id_sql("orderid")} AS orderid, {parse_id_sql("roomid")} AS roomid,
            returnvalue - price_deduct AS score
        FROM {nan_to_null_sql("test_offers")})
    SELECT {_PREFIXED_IDS}, score FROM (
        SELECT * FROM scores WHERE orderid IS NOT NULL AND roomid IS NOT NULL QUALIFY {_IS_PICK})"""

PICK_TOP1 = (
    f"SELECT seq, orderid, roomid, ({_IS_PICK})::INT AS picked FROM {_DISTINCT_SCORES}"
)

WRITE_SUBMISSION = (
    f"SELECT {_PREFIXED_IDS} FROM (SELECT * FROM offer_scores QUALIFY {_IS_PICK})"
)

REPAIR_SUBMISSION = """
    SELECT orderid, arg_min(predict_roomid, seq) AS predict_roomid
    FROM draft_picks GROUP BY orderid"""

RESUME_SUBMISSION = f"""
    SELECT orderid, seq, batch_no, roomid, {SCORE_NAN_AS_NULL} AS score,
        count(*) OVER (PARTITION BY orderid) AS n_offers,
        count(DISTINCT batch_no) OVER (PARTITION BY orderid) AS n_batches
    FROM {_DISTINCT_SCORES} QUALIFY {_IS_PICK}"""

UPSERT_SUBMISSION = f"""
    SELECT orderid, coalesce(fresh.predict_roomid, old.predict_roomid) AS predict_roomid,
        old.predict_roomid AS previous_roomid,
        CASE WHEN old.orderid IS NULL THEN 'inserted'
            WHEN fresh.orderid IS NULL THEN 'kept'
            WHEN fresh.predict_roomid <> old.predict_roomid THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM ({REPAIR_SUBMISSION}) old FULL JOIN ({WRITE_SUBMISSION}) fresh USING (orderid)"""

UNCOVERED_ORDERS = """
    SELECT DISTINCT seq, batch_no, orderid, roomid FROM offer_scores
    WHERE 'ORDER_' || orderid NOT IN (SELECT orderid FROM draft_picks)"""

DUPLICATE_PICKS = """
    SELECT orderid, count(*) AS n_rows, count(DISTINCT predict_roomid) AS n_rooms,
        min(seq) AS first_seq, max(seq) AS last_seq
    FROM draft_picks GROUP BY orderid HAVING count(*) > 1"""

VALIDATE_SUBMISSION = f"""
    WITH offered AS (SELECT DISTINCT {_PREFIXED_IDS} FROM offer_scores)
    SELECT DISTINCT orderid, 'missing' AS problem, 0::BIGINT AS n_picks
    FROM offered ANTI JOIN draft_picks USING (orderid)
    UNION ALL
    SELECT orderid, 'unknown_order', count(*)
    FROM draft_picks ANTI JOIN offered USING (orderid) GROUP BY orderid
    UNION ALL
    SELECT orderid, 'repeated', count(*) FROM draft_picks GROUP BY orderid HAVING count(*) > 1
    UNION ALL
    SELECT orderid, 'room_not_offered', count(*)
    FROM draft_picks ANTI JOIN offered USING (orderid, predict_roomid)
    WHERE orderid IN (SELECT orderid FROM offered) GROUP BY orderid"""
