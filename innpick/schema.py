"""Schema definitions and validation for the offer data.

Each order has several offers (``roomid``), grouped by room type (``basicroomid``), one of which is
booked. Spark does not guarantee row order, so every table records arrival order in ``seq``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

SEQ = "seq"
ORDER = "orderid"
USER = "uid"
ROOM_TYPE = "basicroomid"
ROOM = "roomid"
LABEL = "orderlabel"
PRICE = "price_deduct"
REBATE = "returnvalue"
SCORE = "score"

# SQL predicates on the label. Nulls and values other than 0 or 1 match neither.
BOOKED = f"{LABEL} <=> 1"
LABELLED = f"{LABEL} IN (0, 1)"

HORIZONS = ("1week", "1month", "3month")
HORIZON_STATISTICS = ("avg", "med", "min", "max")

# Sentinel value for an unknown service or tag code.
UNKNOWN_CODE = 10

# Ratios of a user's past bookings: "5_345" is the fraction where service 5 had code 3, 4 or 5.
LIFETIME_RATIO_CODES = (
    "2_1 3_123 4_0 4_1 4_2 4_3 4_4 4_5 5_1 5_345 6_0 6_1 6_2 7_0 8_1".split()
)
HORIZON_RATIO_CODES = "3_123 4_0 4_2 4_3 4_4 4_5 7_0 7_1".split()

# Offer attributes with a "<name>_lastord" column holding the value from the user's last booking.
LAST_ORDER_IDS = (ROOM, ROOM_TYPE)
LAST_ORDER_CODES = (
    "rank",
    "star",
    *(f"roomservice_{service}" for service in (2, 3, 4, 5, 6, 8)),
    *(f"roomtag_{tag}" for tag in (2, 3, 4, 5, 6)),
)

POPULARITY_RATIOS = (
    "basic_comment_ratio",
    "basic_week_ordernum_ratio",
    "basic_recent3_ordernum_ratio",
    "basic_30days_ordnumratio",
    "basic_30days_realratio",
    "room_30days_ordnumratio",
    "room_30days_realratio",
)
LAST_ORDER_AMOUNTS = (
    "return_lastord",
    "price_last_lastord",
    "hotel_minprice_lastord",
    "basic_minprice_lastord",
)
DEAL_AVERAGES = (
    "user_avgdealprice",
    "user_avgdealpriceholiday",
    "user_avgdealpriceworkday",
    "user_avgprice_star",
    "user_avgpromotion",
)
KEY_COLUMNS = (ORDER, USER, ROOM_TYPE, ROOM)


def _of_type(sql_type: str, columns: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(columns, sql_type)


OFFER_TYPES = {
    **_of_type("string", KEY_COLUMNS),
    LABEL: "int",
    **_of_type("double", (PRICE, REBATE)),
    **_of_type("int", ("rank", "star")),
    **_of_type("int", (f"roomservice_{service}" for service in range(1, 9))),
    **_of_type("int", (f"roomtag_{tag}" for tag in range(1, 7))),
    **_of_type("double", POPULARITY_RATIOS),
    **_of_type("string", (f"{name}_lastord" for name in LAST_ORDER_IDS)),
    **_of_type("int", (f"{name}_lastord" for name in LAST_ORDER_CODES)),
    **_of_type("double", LAST_ORDER_AMOUNTS),
    **_of_type(
        "double", (f"user_{stat}price" for stat in ("min", "max", "avg", "std", "cv"))
    ),
    **_of_type("double", DEAL_AVERAGES),
    **_of_type(
        "double", (f"user_{s}price_{h}" for h in HORIZONS for s in HORIZON_STATISTICS)
    ),
    **_of_type(
        "double", (f"user_roomservice_{code}ratio" for code in LIFETIME_RATIO_CODES)
    ),
    **_of_type(
        "double",
        (
            f"user_roomservice_{code}ratio_{h}"
            for h in HORIZONS
            for code in HORIZON_RATIO_CODES
        ),
    ),
}
UNLABELLED_OFFER_TYPES = {
    name: dtype for name, dtype in OFFER_TYPES.items() if name != LABEL
}

ID_COLUMNS = tuple(name for name, dtype in OFFER_TYPES.items() if dtype == "string")
VALUE_COLUMNS = tuple(name for name in UNLABELLED_OFFER_TYPES if name not in ID_COLUMNS)

TABLE_TYPES = {
    "train_offers": {SEQ: "bigint", **OFFER_TYPES},
    "test_offers": {SEQ: "bigint", **UNLABELLED_OFFER_TYPES},
    "offer_lines": {SEQ: "bigint", "file_name": "string", "line": "string"},
    "offer_scores": {
        SEQ: "bigint",
        "batch_no": "int",
        "scored_at": "timestamp_ntz",
        ORDER: "bigint",
        ROOM: "bigint",
        SCORE: "double",
    },
    "holdout_scores": {
        SEQ: "bigint",
        "trial_no": "int",
        ORDER: "bigint",
        SCORE: "double",
        LABEL: "int",
    },
    "draft_picks": {SEQ: "bigint", ORDER: "string", "predict_roomid": "string"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise :class:`SchemaError` listing any ``columns`` missing from ``df``."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise SchemaError(f"{context}: missing columns {', '.join(missing)}")


def require_types(
    df: DataFrame, expected_types: Mapping[str, str], context: str
) -> None:
    """Raise :class:`SchemaError` unless ``df`` has every expected column with the correct type."""
    require_columns(df, expected_types, context)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    ]
    if mismatches:
        raise SchemaError(f"{context}: {'; '.join(mismatches)}")
