"""DuckDB reference SQL for the row-level feature queries."""

from __future__ import annotations

from collections.abc import Mapping

from innpick.queries.common_sql import TRAIN_OFFERS, render_select_list
from innpick.schema import HORIZONS, LAST_ORDER_CODES, LAST_ORDER_IDS

# Per service, maps each code to the code group used in its ratio column name.
_LIFETIME_CODES = {
    2: {1: "1"},
    3: {1: "123", 2: "123", 3: "123"},
    4: {0: "0", 1: "1", 2: "2", 3: "3", 4: "4", 5: "5"},
    5: {1: "1", 3: "345", 4: "345", 5: "345"},
    6: {0: "0", 1: "1", 2: "2"},
    7: {0: "0"},
    8: {1: "1"},
}
_HORIZON_CODES = {
    3: {1: "123", 2: "123", 3: "123"},
    4: {0: "0", 2: "2", 3: "3", 4: "4", 5: "5"},
    7: {0: "0", 1: "1"},
}


def _in_range_sql(suffix: str) -> str:
    predicate = f"price_deduct BETWEEN user_minprice{suffix} AND user_maxprice{suffix}"
    return f"coalesce({predicate}, false)::INT"


def _service_ratio_sql(
    service: int, code_groups: Mapping[int, str], suffix: str
) -> str:
    cases = " ".join(
        f"WHEN {code} THEN user_roomservice_{service}_{code_group}ratio{suffix}"
        for code, code_group in code_groups.items()
    )
    return f"CASE roomservice_{service} {cases} ELSE 0 END"


_PRICE_IN_RANGE = {
    "in_price_all": _in_range_sql(""),
    **{f"in_price_{h}": _in_range_sql(f"_{h}") for h in HORIZONS},
    "discount_ratio": "returnvalue / nullif(price_deduct, 0)",
}
_SAME_AS_LAST = {
    f"is_last_{name}": f"coalesce({name} = {name}_lastord, false)::INT"
    for name in (*LAST_ORDER_IDS, *LAST_ORDER_CODES)
}
_LIFETIME = {
    f"user_roomservice_{service}_ratio_all": _service_ratio_sql(
        service, code_groups, ""
    )
    for service, code_groups in _LIFETIME_CODES.items()
}
_BY_HORIZON = {
    f"user_roomservice_{service}_ratio_{h}": _service_ratio_sql(
        service, code_groups, f"_{h}"
    )
    for h in HORIZONS
    for service, code_groups in _HORIZON_CODES.items()
}
_DEAL = {
    "diff_deal_price": "price_deduct - user_avgdealprice",
    "diff_holiday_price": "price_deduct - user_avgdealpriceholiday",
    "diff_workday_price": "price_deduct - user_avgdealpriceworkday",
    "diff_star_price": "price_deduct - user_avgprice_star",
    "diff_return_promotion": "returnvalue - user_avgpromotion",
}
_BEYOND_DEVIATION = "abs(price_deduct - user_avgprice) - user_stdprice"
_PROFILE = {
    "price_diff_useravg": "price_deduct - user_avgprice",
    "price_diff_usermax": "price_deduct - user_maxprice",
    "price_diff_usermin": "price_deduct - user_minprice",
    "price_diff_usercv": "price_deduct / nullif(user_cvprice, 0)",
    "is_diff_price_std": f"(-50 < {_BEYOND_DEVIATION} AND {_BEYOND_DEVIATION} < 0)::INT",
}
_HORIZON = {
    f"diff_{stat}price_{h}": f"price_deduct - user_{stat}price_{h}"
    for h in HORIZONS
    for stat in ("avg", "med", "min", "max")
}
_LAST_ORDER = {
    "last_diff_return": "returnvalue - return_lastord",
    "last_diff_price": "price_deduct - price_last_lastord",
    "last_diff_hotel_price": "price_deduct - hotel_minprice_lastord",
    "last_diff_basicroom_price": "price_deduct - basic_minprice_lastord",
    "last_diff_basicroomprice": "price_deduct - basic_minprice_lastord",
}

ROW_FEATURE_EXPRESSIONS = {
    **_PRICE_IN_RANGE,
    **_SAME_AS_LAST,
    **_LIFETIME,
    **_BY_HORIZON,
    **_DEAL,
    **_PROFILE,
    **_HORIZON,
    **_LAST_ORDER,
}

PRICE_IN_RANGE = (
    f"SELECT seq, {render_select_list(_PRICE_IN_RANGE)} FROM {TRAIN_OFFERS}"
)
SAME_AS_LAST_ORDER = (
    f"SELECT seq, {render_select_list(_SAME_AS_LAST)} FROM {TRAIN_OFFERS}"
)
PREFERENCE_LIFETIME = f"SELECT seq, {render_select_list(_LIFETIME)} FROM {TRAIN_OFFERS}"
PREFERENCE_BY_HORIZON = (
    f"SELECT seq, {render_select_list(_BY_HORIZON)} FROM {TRAIN_OFFERS}"
)
DEAL_PRICE_DELTAS = f"SELECT seq, {render_select_list(_DEAL)} FROM {TRAIN_OFFERS}"
PROFILE_PRICE_DELTAS = f"SELECT seq, {render_select_list(_PROFILE)} FROM {TRAIN_OFFERS}"
HORIZON_PRICE_DELTAS = f"SELECT seq, {render_select_list(_HORIZON)} FROM {TRAIN_OFFERS}"
LAST_ORDER_DELTAS = f"SELECT seq, {render_select_list(_LAST_ORDER)} FROM {TRAIN_OFFERS}"
