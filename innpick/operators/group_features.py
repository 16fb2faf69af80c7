"""Define the 22 features that compare an offer with others for the same user, order or room type.

Missing values must be null, not NaN. Aggregates skip nulls; a null input gives a null difference.
"""

from __future__ import annotations

from innpick.functions.expressions import flag
from innpick.functions.row_features import ratio
from innpick.operators.grouping import GroupFeatures
from innpick.schema import (
    ORDER,
    POPULARITY_RATIOS,
    PRICE,
    REBATE,
    ROOM,
    ROOM_TYPE,
    USER,
)

GROUP_FEATURE_INPUTS = (ORDER, USER, ROOM_TYPE, ROOM, PRICE, REBATE, *POPULARITY_RATIOS)

# Despite the column names, these compare with all prices shown to the user, across orders.
USER_PRICE_SPREAD = GroupFeatures(
    keys=(USER,),
    statistics={f"_{stat}": f"{stat}({PRICE})" for stat in ("min", "max", "avg")},
    features={
        f"price_diff_order{stat}": f"{PRICE} - _{stat}"
        for stat in ("min", "max", "avg")
    },
)

# Maps each feature name suffix to its popularity ratio column.
_ORDER_GAPS = {
    "comment": "basic_comment_ratio",
    "comment_week": "basic_week_ordernum_ratio",
    "comment_3day": "basic_recent3_ordernum_ratio",
    "basic_30day": "basic_30days_ordnumratio",
    "basic_real": "basic_30days_realratio",
    "room_30day": "room_30days_ordnumratio",
    "room_real": "room_30days_realratio",
}
ORDER_POPULARITY_GAP = GroupFeatures(
    keys=(ORDER,),
    statistics={
        f"_max_{suffix}": f"max({column})" for suffix, column in _ORDER_GAPS.items()
    },
    features={
        f"diff_order_max_{suffix}": f"_max_{suffix} - {column}"
        for suffix, column in _ORDER_GAPS.items()
    },
)

OFFER_COUNT = "basic_room_size"
OFFER_FREQUENCY = GroupFeatures(
    keys=(ROOM_TYPE, ROOM),
    statistics={"_n_shown": "count(*)"},
    features={OFFER_COUNT: "_n_shown"},
)

TYPE_POPULARITY_GAP = GroupFeatures(
    keys=(ROOM_TYPE,),
    statistics={
        "_max_ordered": "max(room_30days_ordnumratio)",
        "_max_stayed": "max(room_30days_realratio)",
    },
    features={
        "basic_max_comment_30day": "_max_ordered",
        "basic_max_real": "_max_stayed",
        "diff_basic_max_comment_30day": "_max_ordered - room_30days_ordnumratio",
        "diff_basic_max_real": "_max_stayed - room_30days_realratio",
    },
)

BEST_OFFER_GAP = GroupFeatures(
    keys=(ORDER, ROOM_TYPE),
    statistics={
        "_n_offers": "count(*)",
        "_best_rebate": f"max({REBATE})",
        "_best_price": f"min({PRICE})",
        "_best_discount": f"max({ratio(REBATE, PRICE)})",
    },
    features={
        "basic_size": "_n_offers",
        "basic_max_return": "_best_rebate",
        "basic_min_price": "_best_price",
        "basic_max_return_ratio": "_best_discount",
        "diff_basic_max_return": f"_best_rebate - {REBATE}",
        "diff_basic_min_price": f"{PRICE} - _best_price",
        "diff_basic_max_return_ratio": f"_best_discount - {ratio(REBATE, PRICE)}",
    },
)

# For analysis only; not used as model features.
ORDER_EXTREME_FLAGS = GroupFeatures(
    keys=(ORDER,),
    statistics={
        "_lowest": f"min({PRICE})",
        "_highest": f"max({PRICE})",
        "_most": f"max({REBATE})",
    },
    features={
        f"is_min_{PRICE}": flag(f"{PRICE} = _lowest"),
        f"is_max_{PRICE}": flag(f"{PRICE} = _highest"),
        f"is_max_{REBATE}": flag(f"{REBATE} = _most"),
    },
)

OFFER_FEATURE_FAMILIES = (
    ORDER_POPULARITY_GAP,
    OFFER_FREQUENCY,
    TYPE_POPULARITY_GAP,
    BEST_OFFER_GAP,
)
MODEL_FEATURE_FAMILIES = (USER_PRICE_SPREAD, *OFFER_FEATURE_FAMILIES)

OFFER_FEATURES = tuple(
    name for family in OFFER_FEATURE_FAMILIES for name in family.features
)
GROUP_FEATURES = tuple(
    name for family in MODEL_FEATURE_FAMILIES for name in family.features
)
