"""DuckDB reference SQL that computes the final streaming results from the full tables."""

from __future__ import annotations

from innpick.queries.common_sql import (
    SCORE_DESC_ORDER,
    SCORE_NAN_AS_NULL,
    TRAIN_OFFERS,
    render_each,
    impute_sql,
    valid_offers_sql,
)
from innpick.queries.encoding_sql import TARGET_RATE_FIT
from innpick.queries.metrics_sql import HIT_RATES
from innpick.queries.overview import OUTPUT_UNLABELLED_COLUMNS

STREAM_CLEAN_OFFERS = f"""
    SELECT {render_each("$c", OUTPUT_UNLABELLED_COLUMNS)}
    FROM {impute_sql(valid_offers_sql("test_offers"), valid_offers_sql("train_offers"))}"""

STREAM_USER_PRICE_STATS = f"""
    SELECT uid, count(*) AS n_rows, count(price_deduct) AS n_priced, min(price_deduct) AS min_price,
        max(price_deduct) AS max_price, avg(price_deduct) AS avg_price
    FROM {TRAIN_OFFERS} GROUP BY uid"""

STREAM_TARGET_RATES = TARGET_RATE_FIT

STREAM_PICK_TOP1 = f"""
    SELECT orderid, seq, roomid, {SCORE_NAN_AS_NULL} AS score,
        max(scored_at) OVER (PARTITION BY orderid) AS last_scored_at
    FROM offer_scores
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY {SCORE_DESC_ORDER}) = 1"""

STREAM_SESSION_PICKS = f"""
    WITH gaps AS (
        SELECT *, scored_at > lag(scored_at) OVER (PARTITION BY orderid ORDER BY scored_at, seq)
            + INTERVAL 30 MINUTES AS after_gap
        FROM (SELECT DISTINCT * FROM offer_scores)),
    sessions AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY orderid ORDER BY scored_at, seq)
            AS session_no
        FROM gaps)
    SELECT orderid, min(scored_at) OVER burst AS first_scored_at,
        max(scored_at) OVER burst AS last_scored_at, count(*) OVER burst AS n_offers,
        roomid, {SCORE_NAN_AS_NULL} AS score
    FROM sessions
    WINDOW burst AS (PARTITION BY orderid, session_no)
    QUALIFY row_number() OVER (burst ORDER BY {SCORE_DESC_ORDER}) = 1"""

STREAM_HIT_RATE = HIT_RATES
