"""The 63 row-level offer features, grouped into ``{name: SQL expression}`` mappings.

They compare the offer with the user history columns on the same row. Missing values must be null,
not NaN. The same expressions apply to raw and cleaned rows, in both batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import groupby

from innpick.functions.expressions import flag
from innpick.schema import (
    HORIZON_RATIO_CODES,
    HORIZON_STATISTICS,
    HORIZONS,
    LAST_ORDER_CODES,
    LAST_ORDER_IDS,
    LIFETIME_RATIO_CODES,
    PRICE,
    REBATE,
)


def within(value: str, low: str, high: str) -> str:
    """Return SQL that is 1 if ``low <= value <= high``, and 0 if not or if any operand is null."""
    return flag(f"{value} >= {low} AND {value} <= {high}")


def ratio(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields null, not infinity or an error, for a zero divisor."""
    return f"try_divide({dividend}, {divisor})"


def build_difference_exprs(value: str, baselines: Mapping[str, str]) -> dict[str, str]:
    """Map each feature name to SQL that subtracts its baseline column from ``value``."""
    return {name: f"{value} - {baseline}" for name, baseline in baselines.items()}


def near_band_edge(value: str, centre: str, radius: str, width: float = 50) -> str:
    """Flag values inside ``centre ± radius`` by less than ``width``; null if any input is null."""
    signed_distance = f"(abs({value} - {centre}) - {radius})"
    return f"CAST({signed_distance} > -{width} AND {signed_distance} < 0 AS INT)"


def build_preference_exprs(
    ratio_codes: Iterable[str], horizon: str | None = None
) -> dict[str, str]:
    """Build one expression per service for the fraction of past bookings with this offer's code.

    Each ratio column's name lists the codes it covers. A code with no ratio column yields 0.
    """
    suffix = f"_{horizon}" if horizon else ""
    features = {}
    for service, pairs in groupby(
        (entry.split("_") for entry in ratio_codes), lambda pair: pair[0]
    ):
        branches = " ".join(
            f"WHEN roomservice_{service} IN ({', '.join(codes)})"
            f" THEN user_roomservice_{service}_{codes}ratio{suffix}"
            for _, codes in pairs
        )
        name = f"user_roomservice_{service}_ratio_{horizon or 'all'}"
        features[name] = f"CASE {branches} ELSE 0D END"
    return features


PRICE_RANGE_FLAGS = {
    "in_price_all": within(PRICE, "user_minprice", "user_maxprice"),
    **{
        f"in_price_{h}": within(PRICE, f"user_minprice_{h}", f"user_maxprice_{h}")
        for h in HORIZONS
    },
}

DISCOUNT = {"discount_ratio": ratio(REBATE, PRICE)}

SAME_AS_LAST_ORDER = {
    f"is_last_{name}": flag(f"{name} = {name}_lastord")
    for name in (*LAST_ORDER_IDS, *LAST_ORDER_CODES)
}

LIFETIME_PREFERENCES = build_preference_exprs(LIFETIME_RATIO_CODES)

HORIZON_PREFERENCES = {
    name: sql
    for horizon in HORIZONS
    for name, sql in build_preference_exprs(HORIZON_RATIO_CODES, horizon).items()
}

DEAL_PRICE_DELTAS = {
    **build_difference_exprs(
        PRICE,
        {
            "diff_deal_price": "user_avgdealprice",
            "diff_holiday_price": "user_avgdealpriceholiday",
            "diff_workday_price": "user_avgdealpriceworkday",
            "diff_star_price": "user_avgprice_star",
        },
    ),
    **build_difference_exprs(REBATE, {"diff_return_promotion": "user_avgpromotion"}),
}

PROFILE_PRICE_DELTAS = {
    **build_difference_exprs(
        PRICE, {f"price_diff_user{s}": f"user_{s}price" for s in ("avg", "max", "min")}
    ),
    "price_diff_usercv": ratio(PRICE, "user_cvprice"),
    "is_diff_price_std": near_band_edge(PRICE, "user_avgprice", "user_stdprice"),
}

HORIZON_PRICE_DELTAS = build_difference_exprs(
    PRICE,
    {
        f"diff_{s}price_{h}": f"user_{s}price_{h}"
        for h in HORIZONS
        for s in HORIZON_STATISTICS
    },
)

# The last two features are identical; consumers of the feature table use both names.
LAST_ORDER_DELTAS = {
    **build_difference_exprs(REBATE, {"last_diff_return": "return_lastord"}),
    **build_difference_exprs(
        PRICE,
        {
            "last_diff_price": "price_last_lastord",
            "last_diff_hotel_price": "hotel_minprice_lastord",
            "last_diff_basicroom_price": "basic_minprice_lastord",
            "last_diff_basicroomprice": "basic_minprice_lastord",
        },
    ),
}

ROW_FEATURES = {
    **PRICE_RANGE_FLAGS,
    **DISCOUNT,
    **SAME_AS_LAST_ORDER,
    **LIFETIME_PREFERENCES,
    **HORIZON_PREFERENCES,
    **DEAL_PRICE_DELTAS,
    **PROFILE_PRICE_DELTAS,
    **HORIZON_PRICE_DELTAS,
    **LAST_ORDER_DELTAS,
}

# Row features that are binary (0 or 1) after imputation.
ROW_FLAGS = (*PRICE_RANGE_FLAGS, *SAME_AS_LAST_ORDER, "is_diff_price_std")
