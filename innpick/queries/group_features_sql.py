"""DuckDB reference SQL for the group feature queries."""

from __future__ import annotations

from innpick.queries.common_sql import CHUNKED_OFFERS, TRAIN_OFFERS, render_select_list

_USER = "OVER (PARTITION BY uid)"
_ORDER = "OVER (PARTITION BY orderid)"
_TYPE = "OVER (PARTITION BY basicroomid)"
_ORDER_TYPE = "OVER (PARTITION BY orderid, basicroomid)"
_DISCOUNT = "returnvalue / nullif(price_deduct, 0)"


def _diff_from_max_sql(expr: str, window: str) -> str:
    return f"max({expr}) {window} - {expr}"


_USER_SPREAD = {
    f"price_diff_order{stat}": f"price_deduct - {stat}(price_deduct) {_USER}"
    for stat in ("min", "max", "avg")
}
_ORDER_GAP = {
    "diff_order_max_comment": _diff_from_max_sql("basic_comment_ratio", _ORDER),
    "diff_order_max_comment_week": _diff_from_max_sql(
        "basic_week_ordernum_ratio", _ORDER
    ),
    "diff_order_max_comment_3day": _diff_from_max_sql(
        "basic_recent3_ordernum_ratio", _ORDER
    ),
    "diff_order_max_basic_30day": _diff_from_max_sql(
        "basic_30days_ordnumratio", _ORDER
    ),
    "diff_order_max_basic_real": _diff_from_max_sql("basic_30days_realratio", _ORDER),
    "diff_order_max_room_30day": _diff_from_max_sql("room_30days_ordnumratio", _ORDER),
    "diff_order_max_room_real": _diff_from_max_sql("room_30days_realratio", _ORDER),
}
_FREQUENCY = {"basic_room_size": "count(*) OVER (PARTITION BY basicroomid, roomid)"}
_TYPE_GAP = {
    "basic_max_comment_30day": f"max(room_30days_ordnumratio) {_TYPE}",
    "basic_max_real": f"max(room_30days_realratio) {_TYPE}",
    "diff_basic_max_comment_30day": _diff_from_max_sql(
        "room_30days_ordnumratio", _TYPE
    ),
    "diff_basic_max_real": _diff_from_max_sql("room_30days_realratio", _TYPE),
}
_BEST_OFFER_GAP = {
    "basic_size": f"count(*) {_ORDER_TYPE}",
    "basic_max_return": f"max(returnvalue) {_ORDER_TYPE}",
    "basic_min_price": f"min(price_deduct) {_ORDER_TYPE}",
    "basic_max_return_ratio": f"max({_DISCOUNT}) {_ORDER_TYPE}",
    "diff_basic_max_return": _diff_from_max_sql("returnvalue", _ORDER_TYPE),
    "diff_basic_min_price": f"price_deduct - min(price_deduct) {_ORDER_TYPE}",
    "diff_basic_max_return_ratio": _diff_from_max_sql(_DISCOUNT, _ORDER_TYPE),
}

OFFER_FEATURE_EXPRESSIONS = {**_ORDER_GAP, **_FREQUENCY, **_TYPE_GAP, **_BEST_OFFER_GAP}
GROUP_FEATURE_EXPRESSIONS = {**_USER_SPREAD, **OFFER_FEATURE_EXPRESSIONS}

USER_PRICE_SPREAD = (
    f"SELECT seq, {render_select_list(_USER_SPREAD)} FROM {TRAIN_OFFERS}"
)
ORDER_POPULARITY_GAP = (
    f"SELECT seq, {render_select_list(_ORDER_GAP)} FROM {TRAIN_OFFERS}"
)
OFFER_FREQUENCY = f"SELECT seq, {render_select_list(_FREQUENCY)} FROM {TRAIN_OFFERS}"
TYPE_POPULARITY_GAP = f"SELECT seq, {render_select_list(_TYPE_GAP)} FROM {TRAIN_OFFERS}"
BEST_OFFER_GAP = (
    f"SELECT seq, {render_select_list(_BEST_OFFER_GAP)} FROM {TRAIN_OFFERS}"
)

GROUP_EXTREME_FLAGS = f"""
    SELECT seq,
        coalesce(price_deduct = min(price_deduct) {_ORDER}, false)::INT AS is_min_price_deduct,
        coalesce(price_deduct = max(price_deduct) {_ORDER}, false)::INT AS is_max_price_deduct,
        coalesce(returnvalue = max(returnvalue) {_ORDER}, false)::INT AS is_max_returnvalue
    FROM {TRAIN_OFFERS}"""

GROUP_FEATURES_BY_CHUNK = f"""
    SELECT seq, chunk_no,
        price_deduct - min(price_deduct) OVER (PARTITION BY chunk_no, uid) AS price_diff_ordermin,
        count(*) OVER (PARTITION BY chunk_no, orderid, basicroomid) AS basic_size,
        count(*) OVER (PARTITION BY chunk_no, basicroomid, roomid) AS basic_room_size,
        {_diff_from_max_sql("room_30days_realratio", "OVER (PARTITION BY chunk_no, basicroomid)")}
            AS diff_basic_max_real,
        count(DISTINCT chunk_no) {_ORDER} > 1 AS split_order
    FROM {CHUNKED_OFFERS}"""
